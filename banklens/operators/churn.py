"""Personal churn threshold and churn labels.

Each user's threshold comes from the spacing of their own sign-up and transaction
events: the larger of the gap at the 80th-percentile position and the mean gap.
A user is churned when the last completed transaction plus that threshold falls on
or before the cutoff.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from banklens.functions.dates import months_between_calendar
from banklens.functions.numeric import ratio, round_half_away_int
from banklens.operators.inputs import build_timeline
from banklens.operators.timeline import DEFAULT_BUCKET_MINUTES, linked_timeline

AS_OF = dt.date(2019, 5, 16)
CUTOFF = dt.date(2019, 5, 1)


def churn_events(users: DataFrame, transactions: DataFrame, notifications: DataFrame) -> DataFrame:
    """Timeline events without a notification reason: sign-ups, transactions of any
    state and notifications whose reason is NULL."""
    return build_timeline(users, transactions, notifications).filter(F.col("reason").isNull())


def churn_threshold(events: DataFrame, bucket_minutes: int = DEFAULT_BUCKET_MINUTES) -> DataFrame:
    """Per-user event count, 80th-percentile gap, mean gap and threshold, in days.

    Gaps are hours from the predecessor (NULL without one). With ``n`` events, the
    percentile gap is the one at position ``n - floor(n/5)`` of the gaps sorted
    ascending with NULLs first; it is 0 when ``n < 4`` or that gap is NULL.

    Everything is read off one per-user histogram of gap values (user, gap, count;
    NULL gaps form their own entry, sorted first) with a running count, so its size
    is bounded by the number of distinct gaps of a user, never by their row count.
    """
    return threshold_from_linked(linked_timeline(events, bucket_minutes, ranked=False))


def threshold_from_linked(linked: DataFrame) -> DataFrame:
    """:func:`churn_threshold` from already linked instants of the churn events."""
    return threshold_from_gaps(gap_histogram(linked))


def gap_histogram(linked: DataFrame, **keys: Column) -> DataFrame:
    """How many events of a user follow their predecessor by each gap, counted apart for each value of ``keys``."""
    gap = F.col("hours_since_last_activity").alias("gap")
    return linked.groupBy("user_id", gap, *(c.alias(name) for name, c in keys.items())).agg(F.sum("events").alias("_cnt"))


def threshold_from_gaps(histogram: DataFrame) -> DataFrame:
    """:func:`churn_threshold` from :func:`gap_histogram`."""
    per_user = Window.partitionBy("user_id")
    ordered = per_user.orderBy(F.col("gap").asc_nulls_first())
    positioned = histogram.select(
        "user_id",
        "gap",
        "_cnt",
        F.sum("_cnt").over(ordered.rowsBetween(Window.unboundedPreceding, 0)).alias("_upto"),
        F.sum("_cnt").over(per_user).alias("_n"),
    ).withColumn("_k", F.col("_n") - F.floor(F.col("_n") / 5))
    at_k = (F.col("_upto") >= F.col("_k")) & (F.col("_upto") - F.col("_cnt") < F.col("_k"))
    has_gap = F.col("gap").isNotNull()
    stats = positioned.groupBy("user_id").agg(
        F.max("_n").alias("n"),
        F.max(F.when(at_k, F.col("gap"))).alias("_p80_gap"),
        F.sum(F.when(has_gap, F.col("gap") * F.col("_cnt"))).alias("_gap_sum"),
        F.sum(F.when(has_gap, F.col("_cnt"))).alias("_gap_count"),
    )
    p80 = (
        F.when(F.col("n") < 4, F.lit(0.0))
        .when(F.col("_p80_gap").isNull(), F.lit(0.0))
        .otherwise(F.col("_p80_gap") / 24.0)
    )
    mean = ratio(F.col("_gap_sum"), F.col("_gap_count")) / 24.0
    return stats.select(
        "user_id",
        F.col("n").cast("bigint").alias("events"),
        p80.alias("p80_days"),
        mean.alias("mean_days"),
    ).withColumn(
        "threshold_days",
        F.when(F.col("mean_days").isNull(), F.lit(None).cast("double"))
        .when(F.col("p80_days") > F.col("mean_days"), F.col("p80_days"))
        .otherwise(F.col("mean_days")),
    )


def churn_labels(
    threshold: DataFrame,
    profile: DataFrame,
    users: DataFrame,
    as_of: dt.date | Column = AS_OF,
    cutoff: dt.date | Column = CUTOFF,
) -> DataFrame:
    """Churn date, time to churn and label per user of ``threshold``.

    ``profile`` supplies ``last_action_date`` and ``cohort`` and ``users`` the
    sign-up time; both are NULL for user ids absent from users. ``as_of`` and
    ``cutoff`` are dates, or columns when every row carries its own.
    """
    as_of = as_of if isinstance(as_of, Column) else F.lit(as_of)
    cutoff = cutoff if isinstance(cutoff, Column) else F.lit(cutoff)
    base = threshold.join(
        profile.select("user_id", "last_action_date", "cohort"), "user_id", "left"
    ).join(users.select("user_id", "created_date"), "user_id", "left")
    churned_date = F.date_add(F.col("last_action_date"), round_half_away_int(F.col("threshold_days")))
    signup = F.to_date("created_date")
    cutoff_lit = cutoff
    dated = base.withColumn("churned_date", churned_date)
    days = F.datediff(F.col("churned_date"), signup)
    month = (
        F.when(F.col("churned_date").isNull(), F.lit(0))
        .when(F.col("churned_date") > cutoff_lit, F.lit(None))
        .otherwise(months_between_calendar(F.col("churned_date"), signup))
    )
    day = (
        F.when(days == 0, F.lit(1))
        .when(F.col("churned_date") > cutoff_lit, F.lit(None))
        .otherwise(days)
    )
    labelled = dated.withColumn("month_when_churned", month.cast("int")).withColumn(
        "day_when_churned", day.cast("int")
    )
    return labelled.select(
        "user_id",
        F.col("p80_days").alias("_80th_percentile"),
        F.col("mean_days").alias("avg_day_between_transaction"),
        F.datediff(as_of, F.col("last_action_date")).alias("days_since_last_transaction"),
        "churned_date",
        "created_date",
        "last_action_date",
        "month_when_churned",
        "day_when_churned",
        "cohort",
        F.col("day_when_churned").isNotNull().cast("int").alias("churned"),
    )


CHURN_THRESHOLD_SQL = """
WITH ev AS (
  SELECT user_id, created_date FROM users
  UNION ALL SELECT user_id, created_date FROM transactions
  UNION ALL SELECT user_id, created_date FROM notifications WHERE reason IS NULL
),
ranked AS (SELECT *, RANK() OVER (PARTITION BY user_id ORDER BY created_date) AS rk FROM ev),
prev AS (
  SELECT user_id, rk + 1 AS next_rk, COUNT(*) AS n, MAX(created_date) AS pc
  FROM ranked GROUP BY user_id, rk
),
gaps AS (
  SELECT r.user_id,
         CASE WHEN p.n = 1 THEN date_diff('hour', date_trunc('hour', p.pc), date_trunc('hour', r.created_date)) END AS gap
  FROM ranked r LEFT JOIN prev p ON p.user_id = r.user_id AND p.next_rk = r.rk
),
ordered AS (
  SELECT user_id, gap,
         ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY gap ASC NULLS FIRST) AS pos,
         COUNT(*) OVER (PARTITION BY user_id) AS n
  FROM gaps
),
agg AS (
  SELECT user_id, MAX(n) AS n,
         MAX(CASE WHEN pos = n - n // 5 THEN gap END) AS pgap,
         AVG(gap) AS mean_gap
  FROM ordered GROUP BY user_id
)
SELECT user_id, n AS events,
       CASE WHEN n < 4 OR pgap IS NULL THEN 0.0 ELSE pgap / 24.0 END AS p80_days,
       mean_gap / 24.0 AS mean_days,
       CASE WHEN mean_gap IS NULL THEN NULL
            WHEN (CASE WHEN n < 4 OR pgap IS NULL THEN 0.0 ELSE pgap / 24.0 END) > mean_gap / 24.0
              THEN (CASE WHEN n < 4 OR pgap IS NULL THEN 0.0 ELSE pgap / 24.0 END)
            ELSE mean_gap / 24.0 END AS threshold_days
FROM agg
"""


def churn_labels_sql(threshold_sql: str, profile_sql: str, as_of: str = "2019-05-16", cutoff: str = "2019-05-01") -> str:
    """Reference SQL of :func:`churn_labels` over SQL text of its two inputs."""
    return f"""
WITH th AS ({threshold_sql}), prof AS ({profile_sql}),
base AS (
  SELECT th.*, p.last_action_date, p.cohort, u.created_date,
         p.last_action_date + CAST(round(th.threshold_days) AS INTEGER) AS churned_date
  FROM th LEFT JOIN prof p ON p.user_id = th.user_id LEFT JOIN users u ON u.user_id = th.user_id
),
lab AS (
  SELECT *,
    CASE WHEN churned_date IS NULL THEN 0
         WHEN churned_date > DATE '{cutoff}' THEN NULL
         ELSE (year(churned_date) - year(created_date)) * 12 + month(churned_date) - month(created_date) END
      AS month_when_churned,
    CASE WHEN date_diff('day', CAST(created_date AS DATE), churned_date) = 0 THEN 1
         WHEN churned_date > DATE '{cutoff}' THEN NULL
         ELSE date_diff('day', CAST(created_date AS DATE), churned_date) END AS day_when_churned
  FROM base
)
SELECT user_id, p80_days AS _80th_percentile, mean_days AS avg_day_between_transaction,
       date_diff('day', last_action_date, DATE '{as_of}') AS days_since_last_transaction,
       churned_date, created_date, last_action_date, month_when_churned, day_when_churned, cohort,
       CASE WHEN day_when_churned IS NOT NULL THEN 1 ELSE 0 END AS churned
FROM lab
"""
