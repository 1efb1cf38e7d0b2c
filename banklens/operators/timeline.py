"""Event ordering on the per-user timeline: rank, predecessor, gap and transition label.

Semantics. Events of a user are ordered by ``created_date``; events at one instant
share a rank (1 + the number of the user's earlier events). The predecessor of an
event is the single event at the latest earlier instant; when several events share
that instant there is no predecessor, and the event counts as following nothing.

Plan. A per-user window would send all events of one user to one task, and one
customer can hold a large share of all rows. Instead the work runs on *instants*
(one row per user and time, with counts per event class), and each user's instants
are cut into fixed time buckets:

1. ``events -> instants``: a grouped count on (user, time); identical copies
   collapse map-side, however many there are.
2. Inside each (user, bucket) a window numbers the instants and reads the previous
   instant with ``lag``; the same window gives the bucket's size and last instant.
3. A per-bucket summary (event count, last instant) is small: at most one row per
   user and bucket, bounded by the time span, not by the row count. A per-user
   window over it gives each bucket the events before it and the last instant of
   the previous non-empty bucket.
4. The rows of 3 are the first instants of their buckets, so with those of 2 every
   instant has its predecessor. Only the rank needs a join of 2 and 3 on (user, bucket).

Per-event output (``transitions``) joins events back to instants on (user, bucket, time).
Aggregates that only need counts per label (engagement, churn, reports) read the
instants directly and never expand them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from banklens.functions.dates import elapsed_hours, hour_index, hours_between

# Transition labels, in the order the rules are tried.
CREATION = "creation_of_account"
TXN_AFTER_NOTIF = "1_transaction_after_notif"
TXN_AFTER_CREATION = "transaction_after_creation"
NOTIF_AFTER_CREATION = "notif_after_creation"
TXN_AFTER_TXN = "transaction_after_transaction"
CONSECUTIVE_NOTIF = "consecutive_notif"

#: Four weeks: most customers have a few events in a bucket, and the busiest ones still spread over many.
DEFAULT_BUCKET_MINUTES = 4 * 7 * 24 * 60

# Event classes by (has reason, has type); instants count their events per class.
EVENT_CLASSES = {
    "n_plain": (False, False),
    "n_typed": (False, True),
    "n_noted": (True, False),
    "n_both": (True, True),
}


def transition_label(
    has_type: Column, has_reason: Column, prev_has_type: Column, prev_has_reason: Column
) -> Column:
    """Label of an event given what it and its predecessor carry; first match wins.

    A missing predecessor counts as having neither a reason nor a type.
    """
    prev_none = ~prev_has_type & ~prev_has_reason
    return (
        F.when(~has_reason & ~has_type, CREATION)
        .when(has_type & prev_has_reason, TXN_AFTER_NOTIF)
        .when(~has_reason & prev_none, TXN_AFTER_CREATION)
        .when(has_reason & prev_none, NOTIF_AFTER_CREATION)
        .when(has_type & ~prev_has_reason, TXN_AFTER_TXN)
        .when(has_reason & prev_has_reason, CONSECUTIVE_NOTIF)
    )


def event_instants(events: DataFrame, *more: str) -> DataFrame:
    """One row per (user_id, created_date) with event counts per class, and with the columns in ``more``.

    ``only_type`` and ``only_reason`` hold the values of the instant's event when it
    has exactly one; they are meaningless otherwise.
    """
    has_type = F.col("transactions_type").isNotNull()
    has_reason = F.col("reason").isNotNull()

    def count_class(reason: bool, typ: bool) -> Column:
        cond = (has_reason if reason else ~has_reason) & (has_type if typ else ~has_type)
        return F.count_if(cond)

    return events.groupBy("user_id", *more, "created_date").agg(
        F.count(F.lit(1)).alias("events"),
        *[count_class(r, t).alias(name) for name, (r, t) in EVENT_CLASSES.items()],
        F.max("transactions_type").alias("only_type"),
        F.max("reason").alias("only_reason"),
    )


GAP_MODES = {"boundaries": hours_between, "elapsed": elapsed_hours}


def _time_bucket(minutes: int) -> Column:
    minute = hour_index(F.col("created_date")) * 60 + F.minute("created_date")
    return F.floor(minute / minutes)


def link_instants(
    instants: DataFrame, bucket_minutes: int = DEFAULT_BUCKET_MINUTES, gap_mode: str = "boundaries", ranked: bool = True
) -> DataFrame:
    """Attach rank and predecessor to every instant without a per-user window.

    Adds ``event_rank``, ``has_predecessor``, ``prev_created_date``,
    ``prev_transactions_type``, ``prev_reason`` and ``hours_since_last_activity``.
    ``gap_mode`` counts hour boundaries crossed (``"boundaries"``, the default) or
    whole elapsed hours (``"elapsed"``). Without ``ranked`` there is no ``event_rank``,
    which saves a join of all instants.
    """
    gap = GAP_MODES[gap_mode]
    keyed = instants if "_bucket" in instants.columns else instants.withColumn("_bucket", _time_bucket(bucket_minutes))

    by_time = Window.partitionBy("user_id", "_bucket").orderBy("created_date")
    whole = by_time.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    carried = {"_prev_ts": "created_date", "_prev_events": "events", "_prev_type": "only_type", "_prev_reason": "only_reason"}
    # Columns of their own, not a struct: so both readers below need the same ones and share one shuffle.
    local = keyed.select(
        "*",
        F.row_number().over(by_time).alias("_no"),
        F.sum("events").over(by_time.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
        F.sum("events").over(whole).alias("_bucket_events"),
        *[F.lag(column).over(by_time).alias(name) for name, column in carried.items()],
        *[F.last(column).over(whole).alias(f"_last{name}") for name, column in carried.items()],
    )

    # The first instant of each bucket follows the last one of the bucket before it, so
    # the per-user window runs on one row per bucket.
    by_bucket = Window.partitionBy("user_id").orderBy("_bucket")
    before = F.sum("_bucket_events").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1))
    heads = local.filter(F.col("_no") == 1).withColumns(
        {"_before_bucket": F.coalesce(before, F.lit(0)), **{name: F.lag(f"_last{name}").over(by_bucket) for name in carried}}
    )
    if ranked:
        heads = heads.select("user_id", "_bucket", "_before_bucket", *[F.col(name).alias(f"_head{name}") for name in carried])
        joined = local.join(heads, ["user_id", "_bucket"]).withColumns(
            {name: F.when(F.col("_no") == 1, F.col(f"_head{name}")).otherwise(F.col(name)) for name in carried}
        )
        rank = [(F.col("_before_bucket") + F.coalesce(F.col("_before"), F.lit(0)) + 1).cast("int").alias("event_rank")]
    else:
        columns = [*instants.columns, *carried]
        joined = heads.select(columns).unionByName(local.filter(F.col("_no") > 1).select(columns))
        joined = joined.filter(F.col("user_id").isNotNull() & F.col("created_date").isNotNull())  # as the join does
        rank = []
    has_pred = F.coalesce(F.col("_prev_events") == 1, F.lit(False))
    linked = joined.select(
        *instants.columns,
        *rank,
        has_pred.alias("has_predecessor"),
        F.when(has_pred, F.col("_prev_ts")).alias("prev_created_date"),
        F.when(has_pred, F.col("_prev_type")).alias("prev_transactions_type"),
        F.when(has_pred, F.col("_prev_reason")).alias("prev_reason"),
    )
    return linked.withColumn(
        "hours_since_last_activity",
        F.when(
            F.col("has_predecessor"), gap(F.col("created_date"), F.col("prev_created_date"))
        ),
    )


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Deals out ``rows`` by ``keys`` to the session's number of partitions.

    Rows of a few bytes need this before a step that holds them in memory: partitions merged
    by their size in bytes would have very many of them.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def follow_instants(events: DataFrame, bucket_minutes: int = DEFAULT_BUCKET_MINUTES) -> DataFrame:
    """What each instant of ``events`` follows, among all events and among those without a reason.

    Keeps the counts per event class and adds ``after_type`` and ``after_reason`` (what the
    single event before it carries), ``hours_since_last_activity``, ``unreasoned`` (events
    without a reason) and ``hours_since_last_unreasoned``. The orderings are those of
    :func:`link_instants` over all events and over those without a reason alone.

    All events are shuffled once, without their texts: their (user, bucket) holds for the
    counts and for both orderings.
    """
    flags = events.select(
        "user_id",
        "created_date",
        _time_bucket(bucket_minutes).alias("_bucket"),
        F.col("transactions_type").isNotNull().alias("_type"),
        F.col("reason").isNotNull().alias("_reason"),
    )
    classes = list(EVENT_CLASSES)
    counts = [F.count_if((F.col("_reason") == reason) & (F.col("_type") == typ)).alias(name) for name, (reason, typ) in EVENT_CLASSES.items()]
    keyed = spread(flags, "user_id", "_bucket").groupBy("user_id", "_bucket", "created_date").agg(*counts)
    by_time = Window.partitionBy("user_id", "_bucket").orderBy("created_date")
    earlier = by_time.rowsBetween(Window.unboundedPreceding, -1)
    whole = by_time.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    unreasoned = F.col("n_plain") + F.col("n_typed")
    single = (unreasoned + F.col("n_noted") + F.col("n_both")) == 1
    typed, noted = F.col("n_typed") + F.col("n_both") > 0, F.col("n_noted") + F.col("n_both") > 0
    event = F.struct(F.when(single, F.col("created_date")).alias("at"), (single & typed).alias("type"), (single & noted).alias("reason"))
    plain = F.when(unreasoned > 0, F.struct(F.when(unreasoned == 1, F.col("created_date")).alias("at")))
    local = keyed.select(
        "*",
        F.lag(event).over(by_time).alias("_event"),
        F.last(plain, ignorenulls=True).over(earlier).alias("_plain"),
        F.last(event).over(whole).alias("_last_event"),
        F.last(plain, ignorenulls=True).over(whole).alias("_last_plain"),
    )

    # The first instant of a bucket and its first one without a reason follow an earlier
    # bucket, so the per-user window runs on at most two rows of each bucket.
    first, first_plain = F.col("_event").isNull(), F.col("_plain").isNull() & (unreasoned > 0)
    by_user = Window.partitionBy("user_id").orderBy("created_date")
    before = F.last(F.when(first_plain, F.col("_last_plain")), ignorenulls=True).over(by_user.rowsBetween(Window.unboundedPreceding, -1))
    heads = local.filter(first | first_plain).withColumns(
        {"_event": F.coalesce("_event", F.lag("_last_event").over(by_user)), "_plain": F.coalesce("_plain", before)}
    )
    columns = ["user_id", "created_date", *classes, "_event", "_plain"]
    joined = heads.select(columns).unionByName(local.filter(~(first | first_plain)).select(columns))
    return joined.filter(F.col("user_id").isNotNull() & F.col("created_date").isNotNull()).select(
        "user_id",
        "created_date",
        *classes,
        F.coalesce("_event.type", F.lit(False)).alias("after_type"),
        F.coalesce("_event.reason", F.lit(False)).alias("after_reason"),
        hours_between(F.col("created_date"), F.col("_event.at")).alias("hours_since_last_activity"),
        unreasoned.alias("unreasoned"),
        F.when(unreasoned > 0, hours_between(F.col("created_date"), F.col("_plain.at"))).alias("hours_since_last_unreasoned"),
    )


def linked_timeline(events: DataFrame, bucket_minutes: int = DEFAULT_BUCKET_MINUTES, ranked: bool = True) -> DataFrame:
    """Instants of ``events`` with predecessor and, if ``ranked``, rank."""
    return link_instants(event_instants(events), bucket_minutes, ranked=ranked)


def _prev_flags() -> tuple[Column, Column]:
    return F.col("prev_transactions_type").isNotNull(), F.col("prev_reason").isNotNull()


def label_counts(linked: DataFrame, labels: tuple[str, ...]) -> DataFrame:
    """Add one column ``n_<label>`` per label: the instant's events carrying that label.

    ``linked`` comes from :func:`link_instants` or :func:`follow_instants`. Every event of an instant shares the predecessor, so the label only varies with
    the event's class; the count is the sum of the class counts labelled so.
    """
    prev_type, prev_reason = (F.col("after_type"), F.col("after_reason")) if "after_type" in linked.columns else _prev_flags()
    cols = []
    for label in labels:
        total = F.lit(0).cast("bigint")
        for name, (reason, typ) in EVENT_CLASSES.items():
            this = transition_label(F.lit(typ), F.lit(reason), prev_type, prev_reason)
            total = total + F.when(this == label, F.col(name)).otherwise(0)
        cols.append(total.alias(f"n_{label}"))
    return linked.select("*", *cols)


def transitions(events: DataFrame, bucket_minutes: int = DEFAULT_BUCKET_MINUTES) -> DataFrame:
    """Per-event view: rank, predecessor, hours since the previous event and label.

    ``events`` needs ``user_id``, ``created_date``, ``transactions_type`` and
    ``reason``. They are dealt out by user and time bucket once, for their instants and
    for the join with them.
    """
    columns = ["user_id", "created_date", "transactions_type", "reason"]
    events = spread(events.select(*columns, _time_bucket(bucket_minutes).alias("_bucket")), "user_id", "_bucket")
    linked = link_instants(event_instants(events, "_bucket"), bucket_minutes).select(
        "user_id",
        "_bucket",
        "created_date",
        "event_rank",
        "prev_created_date",
        "prev_transactions_type",
        "prev_reason",
    )
    joined = events.join(linked.hint("merge"), ["user_id", "_bucket", "created_date"])
    prev_type, prev_reason = _prev_flags()
    label = transition_label(
        F.col("transactions_type").isNotNull(), F.col("reason").isNotNull(), prev_type, prev_reason
    )
    return joined.select(
        "user_id",
        "created_date",
        "transactions_type",
        "reason",
        "event_rank",
        "prev_created_date",
        "prev_transactions_type",
        "prev_reason",
        hours_between(F.col("created_date"), F.col("prev_created_date")).alias("hours_since_last_activity"),
        label.alias("description"),
    )


TIMELINE_TRANSITIONS_SQL = """
WITH ev AS (
  SELECT user_id, created_date, NULL::VARCHAR AS transactions_type, NULL::VARCHAR AS reason FROM users
  UNION ALL SELECT user_id, created_date, transactions_type, NULL FROM transactions
  UNION ALL SELECT user_id, created_date, NULL, reason FROM notifications
),
ranked AS (SELECT *, RANK() OVER (PARTITION BY user_id ORDER BY created_date) AS event_rank FROM ev),
prev AS (
  SELECT user_id, event_rank + 1 AS next_rank, COUNT(*) AS n,
         MAX(created_date) AS pc, MAX(transactions_type) AS pt, MAX(reason) AS pr
  FROM ranked GROUP BY user_id, event_rank
),
paired AS (
  SELECT r.*, CASE WHEN p.n = 1 THEN p.pc END AS prev_created_date,
         CASE WHEN p.n = 1 THEN p.pt END AS prev_transactions_type,
         CASE WHEN p.n = 1 THEN p.pr END AS prev_reason
  FROM ranked r LEFT JOIN prev p ON p.user_id = r.user_id AND p.next_rank = r.event_rank
)
SELECT user_id, created_date, transactions_type, reason, CAST(event_rank AS INTEGER) AS event_rank,
  prev_created_date, prev_transactions_type, prev_reason,
  date_diff('hour', date_trunc('hour', prev_created_date), date_trunc('hour', created_date))
    AS hours_since_last_activity,
  CASE
    WHEN reason IS NULL AND transactions_type IS NULL THEN 'creation_of_account'
    WHEN transactions_type IS NOT NULL AND prev_reason IS NOT NULL THEN '1_transaction_after_notif'
    WHEN reason IS NULL AND prev_reason IS NULL AND prev_transactions_type IS NULL
      THEN 'transaction_after_creation'
    WHEN reason IS NOT NULL AND prev_reason IS NULL AND prev_transactions_type IS NULL
      THEN 'notif_after_creation'
    WHEN transactions_type IS NOT NULL AND prev_reason IS NULL THEN 'transaction_after_transaction'
    WHEN reason IS NOT NULL AND prev_reason IS NOT NULL THEN 'consecutive_notif'
  END AS description
FROM paired
"""
