"""The user-settings change feed: latest state, versioned history, plan moves and
account closures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from banklens.functions.dates import hour_index

SETTINGS = (
    "plan",
    "user_settings_crypto_unlocked",
    "attributes_notifications_marketing_push",
    "attributes_notifications_marketing_email",
    "num_contacts",
)


def distinct_changes(changes: DataFrame) -> DataFrame:
    """The feed with identical repeated deliveries counted once."""
    return changes.dropDuplicates()


def latest_changes(changes: DataFrame) -> DataFrame:
    """Each user's winning change: latest ``changed_at``, ties to the larger ``change_id``.

    A grouped ``max_by`` keeps one row per user without sorting a user's changes.
    """
    order = F.struct("changed_at", "change_id")
    value = F.struct("change_id", "changed_at", "op", *SETTINGS)
    return (
        changes.groupBy("user_id")
        .agg(F.max_by(value, order).alias("_c"))
        .select("user_id", "_c.*")
    )


def closed_users(changes: DataFrame) -> DataFrame:
    """User ids whose latest change closes the account."""
    return latest_changes(changes).filter(F.col("op") == "DELETE").select("user_id")


def apply_user_changes(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Users after the change feed: closures removed, settings from the latest update.

    Applying the feed twice, or in pieces, gives the same table, since only each
    user's latest change matters and the merge is keyed by ``user_id``.
    """
    latest = latest_changes(changes).select(
        "user_id", F.col("op").alias("_op"), *[F.col(c).alias(f"_new_{c}") for c in SETTINGS]
    )
    merged = users.join(latest, "user_id", "left").filter(
        F.col("_op").isNull() | (F.col("_op") != "DELETE")
    )
    updated = F.col("_op") == "UPDATE"
    return merged.select(
        *[
            F.when(updated, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in SETTINGS else F.col(c)
            for c in users.columns
        ]
    )


def user_settings_history(users: DataFrame, changes: DataFrame, bucket_hours: int = 24) -> DataFrame:
    """Versions of each user's settings with validity intervals.

    Version 0 is the sign-up state; each UPDATE starts a version; a DELETE ends the
    running version without starting one. Events are ordered by (time, change id).

    No per-user window is used: inside each (user, time bucket) a window numbers
    the versions and reads the next event, and a per-bucket summary (version count
    and first event time, one row per user and bucket) carries the versions before
    the bucket and the first event of the next bucket.
    """
    feed = distinct_changes(changes).join(users.select("user_id"), "user_id", "left_semi")
    signup = users.select(
        "user_id",
        F.lit(None).cast("bigint").alias("change_id"),
        F.col("created_date").alias("valid_from"),
        F.lit("UPDATE").alias("op"),
        *SETTINGS,
    )
    updates = feed.select("user_id", "change_id", F.col("changed_at").alias("valid_from"), "op", *SETTINGS)
    is_version = F.col("op") != "DELETE"
    events = signup.unionByName(updates).withColumn(
        "_bucket", F.floor(hour_index(F.col("valid_from")) / bucket_hours)
    )
    in_bucket = Window.partitionBy("user_id", "_bucket").orderBy(
        F.col("valid_from").asc(), F.col("change_id").asc_nulls_first()
    )
    local = events.select(
        "*",
        F.sum(is_version.cast("int")).over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)).alias("_no"),
        F.lead("valid_from").over(in_bucket).alias("_next_here"),
    )
    summary = events.groupBy("user_id", "_bucket").agg(
        F.count_if(is_version).alias("_versions"), F.min("valid_from").alias("_first")
    )
    by_bucket = Window.partitionBy("user_id").orderBy("_bucket")
    carried = summary.select(
        "user_id",
        "_bucket",
        F.coalesce(
            F.sum("_versions").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_before"),
        F.lead("_first").over(by_bucket).alias("_next_bucket"),
    )
    versions = local.filter(is_version).join(carried, ["user_id", "_bucket"], "inner")
    valid_to = F.coalesce(F.col("_next_here"), F.col("_next_bucket"))
    return versions.select(
        "user_id",
        (F.col("_before") + F.col("_no") - 1).cast("int").alias("version"),
        "change_id",
        "valid_from",
        valid_to.alias("valid_to"),
        *SETTINGS,
        valid_to.isNull().cast("int").alias("is_current"),
    )


def plan_transition_counts(history: DataFrame) -> DataFrame:
    """Counts of moves between plans: each version paired with the one before it.

    The pairing is an equi-join on (user, version - 1), which spreads one user's
    versions over many partitions; NULL plans compare as a value of their own.
    """
    before = history.select("user_id", (F.col("version") + 1).alias("version"), F.col("plan").alias("from_plan"))
    pairs = history.select("user_id", "version", F.col("plan").alias("to_plan")).join(
        before, ["user_id", "version"], "inner"
    )
    moved = pairs.filter(~F.col("from_plan").eqNullSafe(F.col("to_plan")))
    return moved.groupBy("from_plan", "to_plan").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("user_id").alias("users")
    )


def erased_row_counts(closed: DataFrame, **tables: DataFrame) -> DataFrame:
    """Per closed user, the rows of each table that carry the user's id."""
    out = closed
    for name, df in tables.items():
        counts = df.groupBy("user_id").agg(F.count(F.lit(1)).alias(f"{name}_rows"))
        out = out.join(counts, "user_id", "left")
    return out.select(
        "user_id", *[F.coalesce(F.col(f"{name}_rows"), F.lit(0)).cast("bigint").alias(f"{name}_rows") for name in tables]
    )


def without_users(df: DataFrame, closed: DataFrame) -> DataFrame:
    """Rows of ``df`` whose user id is not closed."""
    return df.join(closed, "user_id", "left_anti")


USER_SETTINGS_HISTORY_SQL = """
WITH feed AS (SELECT DISTINCT * FROM user_changes WHERE user_id IN (SELECT user_id FROM users)),
ev AS (
  SELECT user_id, NULL::BIGINT AS change_id, created_date AS valid_from, 'UPDATE' AS op, plan,
         user_settings_crypto_unlocked, attributes_notifications_marketing_push,
         attributes_notifications_marketing_email, num_contacts FROM users
  UNION ALL
  SELECT user_id, change_id, changed_at, op, plan, user_settings_crypto_unlocked,
         attributes_notifications_marketing_push, attributes_notifications_marketing_email, num_contacts FROM feed
),
nx AS (SELECT *, LEAD(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from, change_id NULLS FIRST) AS valid_to FROM ev)
SELECT user_id,
       CAST(ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY valid_from, change_id NULLS FIRST) - 1 AS INTEGER) AS version,
       change_id, valid_from, valid_to, plan, user_settings_crypto_unlocked, attributes_notifications_marketing_push,
       attributes_notifications_marketing_email, num_contacts,
       CASE WHEN valid_to IS NULL THEN 1 ELSE 0 END AS is_current
FROM nx WHERE op <> 'DELETE'
"""

APPLY_USER_CHANGES_SQL = """
WITH feed AS (SELECT DISTINCT * FROM user_changes),
latest AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY changed_at DESC, change_id DESC) AS rn FROM feed)
  WHERE rn = 1
)
SELECT u.user_id, u.birth_year, u.country, u.city, u.created_date,
  CASE WHEN l.op = 'UPDATE' THEN l.user_settings_crypto_unlocked ELSE u.user_settings_crypto_unlocked END AS user_settings_crypto_unlocked,
  CASE WHEN l.op = 'UPDATE' THEN l.plan ELSE u.plan END AS plan,
  CASE WHEN l.op = 'UPDATE' THEN l.attributes_notifications_marketing_push ELSE u.attributes_notifications_marketing_push END
    AS attributes_notifications_marketing_push,
  CASE WHEN l.op = 'UPDATE' THEN l.attributes_notifications_marketing_email ELSE u.attributes_notifications_marketing_email END
    AS attributes_notifications_marketing_email,
  CASE WHEN l.op = 'UPDATE' THEN l.num_contacts ELSE u.num_contacts END AS num_contacts,
  u.num_referrals, u.num_successful_referrals
FROM users u LEFT JOIN latest l ON l.user_id = u.user_id
WHERE l.op IS NULL OR l.op <> 'DELETE'
"""


def plan_transition_counts_sql(history_sql: str) -> str:
    return f"""
WITH h AS ({history_sql}),
p AS (SELECT user_id, version, LAG(plan) OVER (PARTITION BY user_id ORDER BY version) AS from_plan, plan AS to_plan FROM h)
SELECT from_plan, to_plan, COUNT(*) AS transitions, COUNT(DISTINCT user_id) AS users
FROM p WHERE version >= 1 AND from_plan IS DISTINCT FROM to_plan GROUP BY 1, 2
"""


ERASE_CLOSED_ACCOUNTS_SQL = """
WITH feed AS (SELECT DISTINCT * FROM user_changes),
latest AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY changed_at DESC, change_id DESC) AS rn FROM feed)
  WHERE rn = 1
),
closed AS (SELECT user_id FROM latest WHERE op = 'DELETE')
SELECT c.user_id,
  (SELECT COUNT(*) FROM users x WHERE x.user_id = c.user_id) AS users_rows,
  (SELECT COUNT(*) FROM devices x WHERE x.user_id = c.user_id) AS devices_rows,
  (SELECT COUNT(*) FROM transactions x WHERE x.user_id = c.user_id) AS transactions_rows,
  (SELECT COUNT(*) FROM notifications x WHERE x.user_id = c.user_id) AS notifications_rows
FROM closed c
"""
