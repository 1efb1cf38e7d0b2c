"""Business reports over the raw tables and the lifecycle products.

Every report aggregates before it joins, and any ranking within a group that can
grow with the data (customers of a country, scores of all users) is done in two
steps over salted or bucketed sub-groups, so no single task holds a whole group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from banklens.functions.dates import month_start, months_between_calendar
from banklens.functions.numeric import money_sum, ratio, round_half_away_int
from banklens.operators.spend import completed
from banklens.sources.storage import materialize

DATA_END_MONTH = dt.date(2019, 5, 1)


def top_k_per_group(
    df: DataFrame,
    group: str,
    order: list[Column],
    k: int,
    rank_name: str = "rank",
    salt_key: str | None = None,
    salts: int = 64,
) -> DataFrame:
    """Exact top ``k`` rows of each group under a total order, with their position.

    Rows are first ranked inside (group, salt) sub-groups and only each sub-group's
    top ``k`` survive; the final ranking sees at most ``salts * k`` rows per group.
    The order must be total (end with a unique key) for the result to be exact.
    """
    if salt_key is None:
        candidates = df
    else:
        salt = F.pmod(F.xxhash64(F.col(salt_key)), F.lit(salts))
        local = Window.partitionBy(group, "_salt").orderBy(*order)
        candidates = (
            df.withColumn("_salt", salt)
            .withColumn("_local", F.row_number().over(local))
            .filter(F.col("_local") <= k)
            .drop("_salt", "_local")
        )
    final = Window.partitionBy(group).orderBy(*order)
    return candidates.withColumn(rank_name, F.row_number().over(final)).filter(F.col(rank_name) <= k)


def referral_conversion_by_cohort(users: DataFrame) -> DataFrame:
    return (
        users.groupBy(month_start(F.col("created_date")).alias("cohort"))
        .agg(
            F.count(F.lit(1)).alias("users"),
            F.sum("num_referrals").cast("bigint").alias("referrals"),
            F.sum("num_successful_referrals").cast("bigint").alias("successful_referrals"),
            F.count_if(F.col("num_referrals") > 0).alias("referring_users"),
        )
        .select(
            "cohort",
            "users",
            "referrals",
            "successful_referrals",
            ratio(F.col("successful_referrals"), F.col("referrals")).alias("conversion"),
            "referring_users",
        )
    )


def activation_by_cohort(profile: DataFrame) -> DataFrame:
    first = F.col("days_sub_first")
    return (
        profile.groupBy("cohort")
        .agg(
            F.count(F.lit(1)).alias("users"),
            F.count("first_action_date").alias("activated"),
            F.count_if((first >= 0) & (first <= 7)).alias("activated_within_7_days"),
            F.avg(first.cast("double")).alias("mean_days_to_first"),
        )
        .select(
            "cohort",
            "users",
            "activated",
            "activated_within_7_days",
            "mean_days_to_first",
            ratio(F.col("activated"), F.col("users")).alias("activation_rate"),
        )
    )


def top_spenders_by_country(transactions: DataFrame, users: DataFrame, k: int = 10) -> DataFrame:
    spend = completed(transactions).groupBy("user_id").agg(F.sum("amount_usd").alias("spend"))
    ranked_input = spend.filter(F.col("spend").isNotNull()).join(
        users.filter(F.col("country").isNotNull()).select("user_id", "country"), "user_id", "inner"
    )
    top = top_k_per_group(
        ranked_input, "country", [F.col("spend").desc(), F.col("user_id").asc()], k, salt_key="user_id"
    )
    return top.select("country", F.col("rank").cast("int").alias("rank"), "user_id", "spend")


def top_merchant_countries_by_home_country(by_country: DataFrame, k: int = 5) -> DataFrame:
    """``by_country`` is the spend pre-summed per (user, merchant country)."""
    counts = (
        by_country.filter((F.col("is_international") == 1) & F.col("home_country").isNotNull())
        .groupBy("home_country", "ea_merchant_country")
        .agg(F.sum("rows").alias("transactions"), money_sum("amount_usd").alias("amount"))
    )
    top = top_k_per_group(
        counts, "home_country", [F.col("transactions").desc(), F.col("ea_merchant_country").asc()], k
    )
    return top.select(
        "home_country", F.col("rank").cast("int").alias("rank"), "ea_merchant_country", "transactions", "amount"
    )


def declined_rate_by_merchant_country(transactions: DataFrame) -> DataFrame:
    state = F.col("transactions_state")
    return (
        transactions.filter(state.isNotNull())
        .groupBy("ea_merchant_country")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(state == "DECLINED").alias("declined"),
            F.count_if(state == "COMPLETED").alias("completed"),
        )
        .withColumn("declined_rate", ratio(F.col("declined"), F.col("attempts")))
    )


def transaction_state_mix(transactions: DataFrame) -> DataFrame:
    return transactions.groupBy("transactions_type", "transactions_state").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("transaction_id").alias("distinct_transactions"),
        F.sum("amount_usd").alias("amount"),
    )


def user_monthly_spend(transactions: DataFrame) -> DataFrame:
    return completed(transactions).groupBy("user_id", month_start(F.col("created_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount_usd").alias("amount"),
        F.count_distinct("transactions_type").alias("distinct_types"),
    )


def rolling_30d_spend(transactions: DataFrame, days: int = 30) -> DataFrame:
    """Trailing ``days``-day completed count and spend on each day a user transacts.

    Rows are first summed per (user, day); the per-user range window then runs on
    at most one row per calendar day of the user, bounded by the time span.
    """
    daily = (
        completed(transactions)
        .groupBy("user_id", F.to_date("created_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("amount_usd").alias("_amt"))
        .withColumn("_ord", F.datediff(F.col("day"), F.lit(dt.date(1970, 1, 1))))
    )
    trailing = Window.partitionBy("user_id").orderBy("_ord").rangeBetween(-(days - 1), 0)
    return daily.select(
        "user_id",
        "day",
        F.sum("_n").over(trailing).alias("rolling_count"),
        F.sum("_amt").over(trailing).cast("decimal(28,2)").alias("rolling_amount"),
    )


def _active_days_with_previous(transactions: DataFrame) -> DataFrame:
    days = completed(transactions).select("user_id", F.to_date("created_date").alias("day")).distinct()
    by_day = Window.partitionBy("user_id").orderBy("day")
    return days.withColumn("prev_day", F.lag("day").over(by_day)).withColumn(
        "gap_days", F.datediff(F.col("day"), F.col("prev_day"))
    )


def inactivity_episodes(transactions: DataFrame, min_gap_days: int = 30) -> DataFrame:
    return (
        _active_days_with_previous(transactions)
        .filter(F.col("gap_days") > min_gap_days)
        .select(
            "user_id",
            F.col("prev_day").alias("gap_start"),
            F.col("day").alias("gap_end"),
            F.col("gap_days").cast("int").alias("gap_days"),
        )
    )


def silent_churn_returns(transactions: DataFrame, threshold: DataFrame) -> DataFrame:
    limits = threshold.filter(F.col("threshold_days").isNotNull()).select(
        "user_id", "threshold_days", round_half_away_int(F.col("threshold_days")).alias("_limit")
    )
    gaps = _active_days_with_previous(transactions).filter(F.col("gap_days").isNotNull())
    return (
        gaps.join(limits, "user_id", "inner")
        .filter(F.col("gap_days") > F.col("_limit"))
        .groupBy("user_id", "threshold_days")
        .agg(
            F.count(F.lit(1)).alias("returns"),
            F.max("gap_days").cast("int").alias("longest_gap_days"),
        )
        .select("user_id", "threshold_days", "returns", "longest_gap_days")
    )


def churn_rate_by_cohort(churn: DataFrame) -> DataFrame:
    return (
        churn.filter(F.col("cohort").isNotNull())
        .groupBy("cohort")
        .agg(F.count(F.lit(1)).alias("users"), F.count_if(F.col("churned") == 1).alias("churned_users"))
        .withColumn("churn_rate", ratio(F.col("churned_users"), F.col("users")))
    )


SEGMENT_TYPES = ("country", "generation", "plan", "devices_type")


def churn_rate_by_segment(churn: DataFrame, profile: DataFrame) -> DataFrame:
    """Churn rate per value of each segment column, all in one aggregation.

    Each user row is unpivoted into one row per segment type, so the four
    breakdowns share a single shuffle.
    """
    joined = churn.select("user_id", "churned").join(
        profile.select("user_id", *SEGMENT_TYPES), "user_id", "inner"
    )
    stacked = joined.select(
        "churned",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("segment_type"), F.col(c).cast("string").alias("segment_value"))
                    for c in SEGMENT_TYPES
                ]
            )
        ).alias("s"),
    ).select("s.segment_type", "s.segment_value", "churned")
    return (
        stacked.groupBy("segment_type", "segment_value")
        .agg(F.count(F.lit(1)).alias("users"), F.count_if(F.col("churned") == 1).alias("churned_users"))
        .withColumn("churn_rate", ratio(F.col("churned_users"), F.col("users")))
    )


def cohort_retention(
    users: DataFrame, transactions: DataFrame, last_month: dt.date = DATA_END_MONTH
) -> DataFrame:
    """Share of each sign-up cohort active in each month from sign-up to ``last_month``.

    Completed transactions are reduced to distinct (user, month) pairs before the
    join with users, so a heavy user contributes one row per month.
    """
    cohorts = users.select("user_id", month_start(F.col("created_date")).alias("cohort"))
    active = (
        completed(transactions)
        .select("user_id", month_start(F.col("created_date")).alias("month"))
        .distinct()
        .join(cohorts, "user_id", "inner")
        .filter(F.col("month") >= F.col("cohort"))
        .groupBy("cohort", months_between_calendar(F.col("month"), F.col("cohort")).alias("month_offset"))
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    last = F.lit(last_month)
    grid = (
        cohorts.filter(F.col("cohort") <= last)
        .groupBy("cohort")
        .agg(F.count(F.lit(1)).alias("cohort_size"))
        .withColumn(
            "month_offset",
            F.explode(F.sequence(F.lit(0), months_between_calendar(last, F.col("cohort")))),
        )
    )
    return (
        grid.join(active, ["cohort", "month_offset"], "left")
        .select(
            "cohort",
            F.col("month_offset").cast("int").alias("month_offset"),
            "cohort_size",
            F.coalesce(F.col("active_users"), F.lit(0)).cast("bigint").alias("active_users"),
        )
        .withColumn("retention", ratio(F.col("active_users"), F.col("cohort_size")))
    )


def monthly_active_users(transactions: DataFrame) -> DataFrame:
    return completed(transactions).groupBy(month_start(F.col("created_date")).alias("month")).agg(
        F.count_distinct("user_id").alias("active_users"),
        F.count(F.lit(1)).alias("completed_count"),
        F.sum("amount_usd").alias("completed_amount"),
    )


def monthly_spend_by_merchant_country(by_month: DataFrame) -> DataFrame:
    """``by_month`` is tagged spend pre-summed per (user, merchant country, month)."""
    return by_month.groupBy("month", "ea_merchant_country").agg(
        F.sum("rows").alias("transactions"),
        money_sum("amount_usd").alias("total_amount"),
        money_sum("national_amount").alias("national_amount"),
        money_sum("international_amount").alias("international_amount"),
    )


def cross_border_share_by_home_country(tagged: DataFrame) -> DataFrame:
    return (
        tagged.groupBy("home_country")
        .agg(
            F.count_distinct("user_id").alias("users"),
            money_sum("national_amount").alias("national_amount"),
            money_sum("international_amount").alias("international_amount"),
        )
        .withColumn(
            "international_share",
            ratio(F.col("international_amount"), F.col("national_amount") + F.col("international_amount")),
        )
    )


def engagement_by_segment(score: DataFrame) -> DataFrame:
    s = F.col("engagement_score")
    return score.groupBy("generation", "devices_type").agg(
        F.count(F.lit(1)).alias("users"),
        F.count(s).alias("scored_users"),
        F.avg(s).alias("mean_score"),
        F.min(s).alias("min_score"),
        F.max(s).alias("max_score"),
    )


def score_deciles(score: DataFrame, buckets_per_unit: int = 1000) -> DataFrame:
    """Decile of each non-NULL score: 1 + floor(10 x lower / n), ties sharing a decile.

    ``lower`` (users with a strictly lower score) is counted without a global sort:
    scores are cut into fine value buckets, bucket sizes are prefix-summed (a small
    table), and ranks are taken inside each bucket only.
    """
    scored = score.filter(F.col("engagement_score").isNotNull()).select("user_id", "engagement_score")
    # Customers with one score share a rank, so each distinct score is ranked once.
    scores = scored.groupBy("engagement_score").agg(F.count("*").alias("_n"))
    scores = scores.withColumn("_b", F.floor(F.col("engagement_score") * buckets_per_unit))
    # At most 100 x buckets_per_unit + 1 buckets exist whatever the row count, so the
    # prefix sum over them is a small single-task step and safe to broadcast.
    sizes = scores.groupBy("_b").agg(F.sum("_n").alias("_size"))

    def earlier(window: Window, column: str) -> Column:
        return F.coalesce(F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    prefix = sizes.select("_b", earlier(Window.orderBy("_b"), "_size").alias("_before"))
    lower = F.col("_before") + earlier(Window.partitionBy("_b").orderBy("engagement_score"), "_n")
    n = scored.select(F.count(F.lit(1))).scalar()
    deciles = scores.join(F.broadcast(prefix), "_b").select(
        "engagement_score", (F.floor(lower * 10 / n) + 1).cast("int").alias("decile")
    )
    return scored.join(materialize(deciles, "deciles"), "engagement_score").select("user_id", "engagement_score", "decile")


def notification_channel_summary(notifications: DataFrame) -> DataFrame:
    status = F.col("status")
    return (
        notifications.groupBy("channel")
        .agg(
            F.count_if(status == "SENT").alias("sent"),
            F.count_if(status == "FAILED").alias("failed"),
            F.count_distinct(F.when(status == "SENT", F.col("user_id"))).alias("reached_users"),
        )
        .select(
            "channel",
            "sent",
            "failed",
            ratio(F.col("failed"), F.col("sent") + F.col("failed")).alias("failure_rate"),
            "reached_users",
        )
    )


def cohort_engagement_trend(score: DataFrame, churn: DataFrame) -> DataFrame:
    joined = score.select("user_id", "engagement_score").join(
        churn.select("user_id", "churned", "cohort"), "user_id", "inner"
    )
    return (
        joined.filter(F.col("cohort").isNotNull())
        .groupBy("cohort")
        .agg(
            F.count(F.lit(1)).alias("users"),
            F.avg("engagement_score").alias("mean_score"),
            F.count_if(F.col("churned") == 1).alias("_churned"),
        )
        .select("cohort", "users", "mean_score", ratio(F.col("_churned"), F.col("users")).alias("churned_share"))
    )


def optin_engagement_summary(profile: DataFrame, score: DataFrame, churn: DataFrame) -> DataFrame:
    push = "attributes_notifications_marketing_push"
    email = "attributes_notifications_marketing_email"
    joined = (
        profile.select("user_id", push, email, "notif_count")
        .join(score.select("user_id", "engagement_score"), "user_id", "left")
        .join(churn.select("user_id", "churned"), "user_id", "left")
    )
    return (
        joined.groupBy(push, email)
        .agg(
            F.count(F.lit(1)).alias("users"),
            F.avg("engagement_score").alias("mean_score"),
            F.count_if(F.col("churned") == 1).alias("_churned"),
            F.avg(F.coalesce(F.col("notif_count"), F.lit(0)).cast("double")).alias("mean_notif_count"),
        )
        .select(
            push,
            email,
            "users",
            "mean_score",
            ratio(F.col("_churned"), F.col("users")).alias("churn_rate"),
            "mean_notif_count",
        )
    )


def device_mix_by_country(users_devices: DataFrame) -> DataFrame:
    counts = users_devices.groupBy("country", "devices_type").agg(F.count(F.lit(1)).alias("users"))
    per_country = Window.partitionBy("country")
    return counts.withColumn("share", F.col("users") / F.sum("users").over(per_country))


# Reference SQL (DuckDB) for the reports over raw tables.
REFERRAL_CONVERSION_BY_COHORT_SQL = """
SELECT CAST(date_trunc('month', created_date) AS DATE) AS cohort, COUNT(*) AS users,
       SUM(num_referrals) AS referrals, SUM(num_successful_referrals) AS successful_referrals,
       CAST(SUM(num_successful_referrals) AS DOUBLE) / NULLIF(SUM(num_referrals), 0) AS conversion,
       COUNT(*) FILTER (WHERE num_referrals > 0) AS referring_users
FROM users GROUP BY 1
"""

TOP_SPENDERS_BY_COUNTRY_SQL = """
WITH s AS (
  SELECT user_id, SUM(amount_usd) AS spend FROM transactions
  WHERE transactions_state = 'COMPLETED' GROUP BY user_id
), r AS (
  SELECT u.country, s.user_id, s.spend,
         ROW_NUMBER() OVER (PARTITION BY u.country ORDER BY s.spend DESC, s.user_id ASC) AS rank
  FROM s JOIN users u ON u.user_id = s.user_id
  WHERE u.country IS NOT NULL AND s.spend IS NOT NULL
)
SELECT country, CAST(rank AS INTEGER) AS rank, user_id, spend FROM r WHERE rank <= 10
"""

DECLINED_RATE_BY_MERCHANT_COUNTRY_SQL = """
SELECT ea_merchant_country, COUNT(*) AS attempts,
       COUNT(*) FILTER (WHERE transactions_state = 'DECLINED') AS declined,
       COUNT(*) FILTER (WHERE transactions_state = 'COMPLETED') AS completed,
       COUNT(*) FILTER (WHERE transactions_state = 'DECLINED') / COUNT(*) AS declined_rate
FROM transactions WHERE transactions_state IS NOT NULL GROUP BY 1
"""

TRANSACTION_STATE_MIX_SQL = """
SELECT transactions_type, transactions_state, COUNT(*) AS rows,
       COUNT(DISTINCT transaction_id) AS distinct_transactions, SUM(amount_usd) AS amount
FROM transactions GROUP BY 1, 2
"""

USER_MONTHLY_SPEND_SQL = """
SELECT user_id, CAST(date_trunc('month', created_date) AS DATE) AS month, COUNT(*) AS transactions,
       SUM(amount_usd) AS amount, COUNT(DISTINCT transactions_type) AS distinct_types
FROM transactions WHERE transactions_state = 'COMPLETED' GROUP BY 1, 2
"""

ROLLING_30D_SPEND_SQL = """
WITH c AS (SELECT user_id, CAST(created_date AS DATE) AS day, amount_usd FROM transactions
           WHERE transactions_state = 'COMPLETED'),
d AS (SELECT DISTINCT user_id, day FROM c)
SELECT d.user_id, d.day, COUNT(*) AS rolling_count, SUM(c.amount_usd) AS rolling_amount
FROM d JOIN c ON c.user_id = d.user_id AND c.day BETWEEN d.day - INTERVAL 29 DAY AND d.day
GROUP BY 1, 2
"""

INACTIVITY_EPISODES_SQL = """
WITH d AS (SELECT DISTINCT user_id, CAST(created_date AS DATE) AS day FROM transactions
           WHERE transactions_state = 'COMPLETED'),
p AS (SELECT user_id, day, LAG(day) OVER (PARTITION BY user_id ORDER BY day) AS prev FROM d)
SELECT user_id, prev AS gap_start, day AS gap_end, CAST(date_diff('day', prev, day) AS INTEGER) AS gap_days
FROM p WHERE date_diff('day', prev, day) > 30
"""

COHORT_RETENTION_SQL = """
WITH u AS (SELECT user_id, CAST(date_trunc('month', created_date) AS DATE) AS cohort FROM users),
sizes AS (SELECT cohort, COUNT(*) AS cohort_size FROM u GROUP BY cohort),
grid AS (
  SELECT cohort, cohort_size, CAST(o AS INTEGER) AS month_offset FROM sizes,
  range(0, (2019 - year(cohort)) * 12 + 5 - month(cohort) + 1) t(o)
),
act AS (
  SELECT u.cohort, (year(m) - year(u.cohort)) * 12 + month(m) - month(u.cohort) AS month_offset,
         COUNT(DISTINCT t.user_id) AS active_users
  FROM (SELECT DISTINCT user_id, CAST(date_trunc('month', created_date) AS DATE) AS m FROM transactions
        WHERE transactions_state = 'COMPLETED') t
  JOIN u ON u.user_id = t.user_id WHERE t.m >= u.cohort GROUP BY 1, 2
)
SELECT g.cohort, g.month_offset, g.cohort_size, COALESCE(a.active_users, 0) AS active_users,
       COALESCE(a.active_users, 0) / g.cohort_size AS retention
FROM grid g LEFT JOIN act a ON a.cohort = g.cohort AND a.month_offset = g.month_offset
"""

MONTHLY_ACTIVE_USERS_SQL = """
SELECT CAST(date_trunc('month', created_date) AS DATE) AS month, COUNT(DISTINCT user_id) AS active_users,
       COUNT(*) AS completed_count, SUM(amount_usd) AS completed_amount
FROM transactions WHERE transactions_state = 'COMPLETED' GROUP BY 1
"""

MONTHLY_SPEND_BY_MERCHANT_COUNTRY_SQL = """
SELECT CAST(date_trunc('month', t.created_date) AS DATE) AS month, t.ea_merchant_country,
       COUNT(*) AS transactions, SUM(t.amount_usd) AS total_amount,
       SUM(CASE WHEN c.alpha_2_code = u.country THEN t.amount_usd ELSE 0 END) AS national_amount,
       SUM(CASE WHEN c.alpha_2_code = u.country THEN 0 ELSE t.amount_usd END) AS international_amount
FROM transactions t JOIN country_code c ON t.ea_merchant_country = c.alpha_3_code
LEFT JOIN users u ON u.user_id = t.user_id
WHERE t.transactions_state = 'COMPLETED' GROUP BY 1, 2
"""

CROSS_BORDER_SHARE_BY_HOME_COUNTRY_SQL = """
WITH t AS (
  SELECT t.user_id, u.country AS home_country,
         CASE WHEN c.alpha_2_code = u.country THEN t.amount_usd ELSE 0 END AS nat,
         CASE WHEN c.alpha_2_code = u.country THEN 0 ELSE t.amount_usd END AS intl
  FROM transactions t JOIN country_code c ON t.ea_merchant_country = c.alpha_3_code
  LEFT JOIN users u ON u.user_id = t.user_id WHERE t.transactions_state = 'COMPLETED'
)
SELECT home_country, COUNT(DISTINCT user_id) AS users, SUM(nat) AS national_amount,
       SUM(intl) AS international_amount,
       CAST(SUM(intl) AS DOUBLE) / NULLIF(CAST(SUM(nat) + SUM(intl) AS DOUBLE), 0) AS international_share
FROM t GROUP BY 1
"""

TOP_MERCHANT_COUNTRIES_BY_HOME_COUNTRY_SQL = """
WITH t AS (
  SELECT u.country AS home_country, t.ea_merchant_country, t.amount_usd
  FROM transactions t JOIN country_code c ON t.ea_merchant_country = c.alpha_3_code
  JOIN users u ON u.user_id = t.user_id
  WHERE t.transactions_state = 'COMPLETED' AND u.country IS NOT NULL
    AND c.alpha_2_code IS DISTINCT FROM u.country
), g AS (
  SELECT home_country, ea_merchant_country, COUNT(*) AS transactions, SUM(amount_usd) AS amount
  FROM t GROUP BY 1, 2
), r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY home_country ORDER BY transactions DESC, ea_merchant_country) AS rank
  FROM g
)
SELECT home_country, CAST(rank AS INTEGER) AS rank, ea_merchant_country, transactions, amount FROM r WHERE rank <= 5
"""

NOTIFICATION_CHANNEL_SUMMARY_SQL = """
SELECT channel, COUNT(*) FILTER (WHERE status = 'SENT') AS sent,
       COUNT(*) FILTER (WHERE status = 'FAILED') AS failed,
       CAST(COUNT(*) FILTER (WHERE status = 'FAILED') AS DOUBLE)
         / NULLIF(COUNT(*) FILTER (WHERE status IN ('SENT', 'FAILED')), 0) AS failure_rate,
       COUNT(DISTINCT user_id) FILTER (WHERE status = 'SENT') AS reached_users
FROM notifications GROUP BY 1
"""

DEVICE_MIX_BY_COUNTRY_SQL = """
WITH d AS (SELECT user_id, MAX(devices_type) AS devices_type FROM devices GROUP BY user_id),
g AS (SELECT u.country, d.devices_type, COUNT(*) AS users FROM users u LEFT JOIN d ON d.user_id = u.user_id
      GROUP BY 1, 2)
SELECT country, devices_type, users, users / SUM(users) OVER (PARTITION BY country) AS share FROM g
"""


def activation_by_cohort_sql(profile_sql: str) -> str:
    return f"""
WITH p AS ({profile_sql})
SELECT cohort, COUNT(*) AS users, COUNT(first_action_date) AS activated,
       COUNT(*) FILTER (WHERE days_sub_first BETWEEN 0 AND 7) AS activated_within_7_days,
       AVG(days_sub_first) AS mean_days_to_first, COUNT(first_action_date) / COUNT(*) AS activation_rate
FROM p GROUP BY cohort
"""


def silent_churn_returns_sql(threshold_sql: str) -> str:
    return f"""
WITH th AS ({threshold_sql}),
d AS (SELECT DISTINCT user_id, CAST(created_date AS DATE) AS day FROM transactions
      WHERE transactions_state = 'COMPLETED'),
p AS (SELECT user_id, day, date_diff('day', LAG(day) OVER (PARTITION BY user_id ORDER BY day), day) AS gap FROM d)
SELECT p.user_id, th.threshold_days, COUNT(*) AS returns, CAST(MAX(p.gap) AS INTEGER) AS longest_gap_days
FROM p JOIN th ON th.user_id = p.user_id
WHERE th.threshold_days IS NOT NULL AND p.gap > round(th.threshold_days)
GROUP BY 1, 2
"""


def churn_rate_by_cohort_sql(churn_sql: str) -> str:
    return f"""
WITH c AS ({churn_sql})
SELECT cohort, COUNT(*) AS users, COUNT(*) FILTER (WHERE churned = 1) AS churned_users,
       COUNT(*) FILTER (WHERE churned = 1) / COUNT(*) AS churn_rate
FROM c WHERE cohort IS NOT NULL GROUP BY cohort
"""


def churn_rate_by_segment_sql(churn_sql: str, profile_sql: str) -> str:
    parts = " UNION ALL ".join(
        f"SELECT '{c}' AS segment_type, CAST(p.{c} AS VARCHAR) AS segment_value, c.churned "
        f"FROM c JOIN p ON p.user_id = c.user_id"
        for c in SEGMENT_TYPES
    )
    return f"""
WITH c AS ({churn_sql}), p AS ({profile_sql}), s AS ({parts})
SELECT segment_type, segment_value, COUNT(*) AS users, COUNT(*) FILTER (WHERE churned = 1) AS churned_users,
       COUNT(*) FILTER (WHERE churned = 1) / COUNT(*) AS churn_rate
FROM s GROUP BY 1, 2
"""


def engagement_by_segment_sql(score_sql: str) -> str:
    return f"""
WITH s AS ({score_sql})
SELECT generation, devices_type, COUNT(*) AS users, COUNT(engagement_score) AS scored_users,
       AVG(engagement_score) AS mean_score, MIN(engagement_score) AS min_score, MAX(engagement_score) AS max_score
FROM s GROUP BY 1, 2
"""


def engagement_score_deciles_sql(score_sql: str) -> str:
    return f"""
WITH s AS (SELECT user_id, engagement_score FROM ({score_sql}) WHERE engagement_score IS NOT NULL)
SELECT user_id, engagement_score,
       CAST(1 + floor(10 * (RANK() OVER (ORDER BY engagement_score) - 1) / (SELECT COUNT(*) FROM s)) AS INTEGER)
         AS decile
FROM s
"""


def cohort_engagement_trend_sql(score_sql: str, churn_sql: str) -> str:
    return f"""
WITH s AS ({score_sql}), c AS ({churn_sql})
SELECT c.cohort, COUNT(*) AS users, AVG(s.engagement_score) AS mean_score,
       COUNT(*) FILTER (WHERE c.churned = 1) / COUNT(*) AS churned_share
FROM s JOIN c ON c.user_id = s.user_id WHERE c.cohort IS NOT NULL GROUP BY 1
"""


def optin_engagement_summary_sql(profile_sql: str, score_sql: str, churn_sql: str) -> str:
    return f"""
WITH p AS ({profile_sql}), s AS ({score_sql}), c AS ({churn_sql})
SELECT p.attributes_notifications_marketing_push, p.attributes_notifications_marketing_email,
       COUNT(*) AS users, AVG(s.engagement_score) AS mean_score,
       COUNT(*) FILTER (WHERE c.churned = 1) / COUNT(*) AS churn_rate,
       AVG(COALESCE(p.notif_count, 0)) AS mean_notif_count
FROM p LEFT JOIN s ON s.user_id = p.user_id LEFT JOIN c ON c.user_id = p.user_id
GROUP BY 1, 2
"""
