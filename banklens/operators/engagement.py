"""Engagement indicators: notification fatigue and receptiveness, plan tier,
transaction frequency and foreign merchant countries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from banklens.functions.bands import fatigue_points, plan_tier, receptiveness_points
from banklens.functions.numeric import ratio, rounded_quotient_2dp
from banklens.operators.timeline import (
    CONSECUTIVE_NOTIF,
    DEFAULT_BUCKET_MINUTES,
    TXN_AFTER_NOTIF,
    label_counts,
    linked_timeline,
)


def notification_response_metrics(
    events: DataFrame, threshold: DataFrame, bucket_minutes: int = DEFAULT_BUCKET_MINUTES
) -> DataFrame:
    """Per timeline user: ignored notifications, response time and usual gap, in hours.

    ``events`` is the full timeline and ``threshold`` the churn threshold. A
    notification directly after a notification counts as ignored (a lifetime
    total); the response time is the mean gap of transactions that directly follow
    a notification.
    """
    return response_metrics_from_linked(linked_timeline(events, bucket_minutes, ranked=False), threshold)


def response_metrics_from_linked(linked: DataFrame, threshold: DataFrame) -> DataFrame:
    """:func:`notification_response_metrics` from already linked full-timeline instants."""
    return response_metrics_from_sums(response_sums(linked), threshold)


def response_sums(linked: DataFrame, *more: Column, **keys: Column) -> DataFrame:
    """Ignored notifications and response hours of each user, summed apart for each value of ``keys``, with ``more`` sums."""
    labelled = label_counts(linked, (CONSECUTIVE_NOTIF, TXN_AFTER_NOTIF))
    follow = F.col(f"n_{TXN_AFTER_NOTIF}")
    gap = F.col("hours_since_last_activity")
    return labelled.groupBy("user_id", *(c.alias(name) for name, c in keys.items())).agg(
        F.sum(f"n_{CONSECUTIVE_NOTIF}").alias("ignored_notifications"),
        F.sum(F.when(gap.isNotNull(), follow * gap)).alias("_resp_sum"),
        F.sum(F.when(gap.isNotNull(), follow)).alias("_resp_count"),
        *more,
    )


def gaps_and_responses(followed: DataFrame) -> DataFrame:
    """The gap histogram of the churn threshold and the response sums in one table, from :func:`follow_instants`.

    One row per user and gap between events without a reason (``_cnt`` of them). What has
    no such gap shares the row with a NULL gap.
    """
    return response_sums(followed, F.sum("unreasoned").alias("_cnt"), gap=F.col("hours_since_last_unreasoned"))


def response_metrics_from_sums(sums: DataFrame, threshold: DataFrame) -> DataFrame:
    """:func:`notification_response_metrics` from :func:`response_sums`, summed by any further keys."""
    columns = ("ignored_notifications", "_resp_sum", "_resp_count")
    per_user = sums.groupBy("user_id").agg(*(F.sum(c).alias(c) for c in columns))
    joined = per_user.join(threshold.select("user_id", "mean_days"), "user_id", "left")
    response = ratio(F.col("_resp_sum"), F.col("_resp_count"))
    usual = F.col("mean_days") * 24.0
    return joined.select(
        "user_id",
        F.col("ignored_notifications").cast("bigint").alias("ignored_notifications"),
        response.alias("response_hours"),
        usual.alias("usual_gap_hours"),
        (usual - response).alias("receptiveness_hours"),
    )


RESPONSE_HOURS = 24


def first_responses(moments: DataFrame, within_hours: int = RESPONSE_HOURS) -> DataFrame:
    """For each notification the customer's first transaction after it, if within ``within_hours``.

    ``moments`` holds notifications (with a ``reason``) and transactions (without), each at
    an instant ``at`` and under the ``day`` of the notifications it belongs to. Read backwards
    in time, the latest transaction passed is the first one after a notification;
    notifications come first among equal instants, as a response must be later.
    """
    backwards = Window.partitionBy("user_id", "day").orderBy(F.desc("at"), F.desc_nulls_last("reason"))
    paid_at = F.when(F.col("reason").isNull(), F.col("at"))
    after = F.last(paid_at, ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    in_time = F.col("after") <= F.col("at") + F.make_dt_interval(hours=F.lit(within_hours))
    return (
        moments.withColumn("after", after)
        .filter(F.col("reason").isNotNull())
        .select("user_id", "day", "reason", F.col("at").alias("notified_at"), F.when(in_time, F.col("after")).alias("responded_at"))
    )


def engagement_kpis(
    metrics: DataFrame, profile: DataFrame, foreign_countries: DataFrame
) -> DataFrame:
    """Seven indicators per timeline user.

    ``metrics`` is :func:`notification_response_metrics` (one row per timeline
    user), ``profile`` the user profile and ``foreign_countries`` the distinct
    foreign merchant country count.
    """
    joined = metrics.join(
        profile.select("user_id", "days_sub_last", "nb_transactions", "plan"), "user_id", "left"
    ).join(foreign_countries, "user_id", "left")
    return joined.select(
        "user_id",
        fatigue_points(F.col("ignored_notifications")).alias("consecutive_notification"),
        receptiveness_points(F.col("receptiveness_hours")).alias("receptive_notif_in_hours"),
        F.col("days_sub_last").alias("life_time_in_days"),
        plan_tier(F.col("plan")).alias("type_of_card"),
        "nb_transactions",
        rounded_quotient_2dp(F.col("nb_transactions"), F.col("days_sub_last")).alias(
            "nb_trans_life_time"
        ),
        "nb_international_country",
    )


NOTIFICATION_RESPONSE_METRICS_SQL = """
WITH ev AS (
  SELECT user_id, created_date, NULL::VARCHAR AS transactions_type, NULL::VARCHAR AS reason FROM users
  UNION ALL SELECT user_id, created_date, transactions_type, NULL FROM transactions
  UNION ALL SELECT user_id, created_date, NULL, reason FROM notifications
),
ranked AS (SELECT *, RANK() OVER (PARTITION BY user_id ORDER BY created_date) AS rk FROM ev),
prev AS (
  SELECT user_id, rk + 1 AS next_rk, COUNT(*) AS n, MAX(created_date) AS pc,
         MAX(transactions_type) AS pt, MAX(reason) AS pr
  FROM ranked GROUP BY user_id, rk
),
paired AS (
  SELECT r.user_id, r.transactions_type, r.reason,
         CASE WHEN p.n = 1 THEN p.pr END AS prev_reason,
         CASE WHEN p.n = 1 THEN date_diff('hour', date_trunc('hour', p.pc), date_trunc('hour', r.created_date)) END AS gap
  FROM ranked r LEFT JOIN prev p ON p.user_id = r.user_id AND p.next_rk = r.rk
),
cev AS (
  SELECT user_id, created_date FROM users
  UNION ALL SELECT user_id, created_date FROM transactions
  UNION ALL SELECT user_id, created_date FROM notifications WHERE reason IS NULL
),
cranked AS (SELECT *, RANK() OVER (PARTITION BY user_id ORDER BY created_date) AS rk FROM cev),
cprev AS (SELECT user_id, rk + 1 AS next_rk, COUNT(*) AS n, MAX(created_date) AS pc FROM cranked GROUP BY user_id, rk),
cgaps AS (
  SELECT r.user_id,
         CASE WHEN p.n = 1 THEN date_diff('hour', date_trunc('hour', p.pc), date_trunc('hour', r.created_date)) END AS gap
  FROM cranked r LEFT JOIN cprev p ON p.user_id = r.user_id AND p.next_rk = r.rk
),
usual AS (SELECT user_id, AVG(gap) / 24.0 * 24.0 AS usual_gap_hours FROM cgaps GROUP BY user_id),
per_user AS (
  SELECT user_id,
    SUM(CASE WHEN reason IS NOT NULL AND transactions_type IS NULL AND prev_reason IS NOT NULL THEN 1 ELSE 0 END)
      AS ignored_notifications,
    AVG(CASE WHEN transactions_type IS NOT NULL AND prev_reason IS NOT NULL THEN gap END) AS response_hours
  FROM paired GROUP BY user_id
)
SELECT p.user_id, p.ignored_notifications, p.response_hours, u.usual_gap_hours,
       u.usual_gap_hours - p.response_hours AS receptiveness_hours
FROM per_user p LEFT JOIN usual u ON u.user_id = p.user_id
"""


def engagement_kpis_sql(metrics_sql: str, profile_sql: str, foreign_sql: str) -> str:
    """Reference SQL of :func:`engagement_kpis` over SQL text of its three inputs."""
    return f"""
WITH m AS ({metrics_sql}), p AS ({profile_sql}), f AS ({foreign_sql})
SELECT m.user_id,
  CASE m.ignored_notifications WHEN 0 THEN 5 WHEN 1 THEN 1 WHEN 2 THEN 0 WHEN 3 THEN -2 ELSE -5 END
    AS consecutive_notification,
  CASE WHEN m.receptiveness_hours < -168 THEN -5 WHEN m.receptiveness_hours < -24 THEN -3
       WHEN m.receptiveness_hours <= 24 THEN 1 WHEN m.receptiveness_hours <= 168 THEN 3
       WHEN m.receptiveness_hours > 168 THEN 5 END AS receptive_notif_in_hours,
  p.days_sub_last AS life_time_in_days,
  CASE WHEN p.plan = 'STANDARD' THEN 1
       WHEN p.plan IN ('PREMIUM', 'PREMIUM_OFFER', 'PREMIUM_FREE') THEN 2
       WHEN p.plan IN ('METAL', 'METAL_FREE') THEN 3 END AS type_of_card,
  p.nb_transactions,
  CASE WHEN p.days_sub_last <> 0 THEN
    sign(p.nb_transactions) * sign(p.days_sub_last)
      * ((abs(p.nb_transactions) * 200 + abs(p.days_sub_last)) // (abs(p.days_sub_last) * 2)) / 100.0
  END AS nb_trans_life_time,
  f.nb_international_country
FROM m LEFT JOIN p ON p.user_id = m.user_id LEFT JOIN f ON f.user_id = m.user_id
"""

#: Notifications and transactions that arrive over 72 hours late are left out.
NOTIFICATION_RESPONSES_SQL = """
WITH sent AS (
  SELECT DISTINCT user_id, reason, created_date AS notified_at FROM notifications
  WHERE status = 'SENT' AND reason IS NOT NULL AND ingested_at <= created_date + INTERVAL 72 HOUR
), paid AS (
  SELECT DISTINCT user_id, created_date AS paid_at FROM transactions
  WHERE transactions_state = 'COMPLETED' AND ingested_at <= created_date + INTERVAL 72 HOUR
)
SELECT s.user_id, s.reason, s.notified_at, MIN(p.paid_at) AS responded_at
FROM sent s LEFT JOIN paid p
  ON p.user_id = s.user_id AND p.paid_at > s.notified_at AND p.paid_at <= s.notified_at + INTERVAL 24 HOUR
GROUP BY s.user_id, s.reason, s.notified_at
"""
