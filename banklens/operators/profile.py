"""The per-customer profile: demographics, cohort, completed activity and reach."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from banklens.functions.bands import generation
from banklens.functions.dates import month_start
from banklens.operators.spend import completed

AGE_YEAR = 2023

PROFILE_COLUMNS = (
    "user_id",
    "age",
    "generation",
    "country",
    "city",
    "subscription_date",
    "cohort",
    "first_action_date",
    "last_action_date",
    "days_sub_first",
    "days_sub_last",
    "user_settings_crypto_unlocked",
    "plan",
    "attributes_notifications_marketing_push",
    "attributes_notifications_marketing_email",
    "num_contacts",
    "num_referrals",
    "num_successful_referrals",
    "devices_type",
    "nb_transactions",
    "avg_amount_usd_completed",
    "ratio_international",
    "notif_count",
)


def activity_summary(transactions: DataFrame) -> DataFrame:
    """First and last date, count and mean amount of each user's completed transactions.

    Repeated rows each count. The mean is the exact decimal sum over the count of
    non-NULL amounts, taken as a double.
    """
    day = F.to_date("created_date")
    return (
        completed(transactions)
        .groupBy("user_id")
        .agg(
            F.min(day).alias("first_action_date"),
            F.max(day).alias("last_action_date"),
            F.count(F.lit(1)).alias("nb_transactions"),
            (F.sum("amount_usd").cast("double") / F.count("amount_usd")).alias(
                "avg_amount_usd_completed"
            ),
        )
    )


def activity_dates(users: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per users row: sign-up cohort and last completed transaction date.

    The two profile columns that churn labelling needs, without the rest of the
    profile's joins.
    """
    last = activity_summary(transactions).select("user_id", "last_action_date")
    return users.select("user_id", signup_cohort(F.col("created_date")).alias("cohort")).join(
        last, "user_id", "left"
    )


def notification_count(notifications: DataFrame) -> DataFrame:
    """Notification rows per user, any status."""
    return notifications.groupBy("user_id").agg(F.count(F.lit(1)).alias("notif_count"))


def signup_cohort(created_date) -> F.Column:
    """First day of the sign-up month."""
    return month_start(created_date)


def user_profile(
    users_devices: DataFrame,
    transactions: DataFrame,
    notifications: DataFrame,
    spend: DataFrame,
    age_year: int = AGE_YEAR,
) -> DataFrame:
    """One profile row per users row.

    ``users_devices`` is the users table with ``devices_type`` (one row per user),
    ``spend`` is the spend split. Every per-user input is aggregated before the
    joins, so each join is one-to-one on ``user_id``.
    """
    activity = activity_summary(transactions)
    notes = notification_count(notifications)
    shares = spend.select("user_id", "ratio_international")
    joined = (
        users_devices.join(activity, "user_id", "left")
        .join(notes, "user_id", "left")
        .join(shares, "user_id", "left")
    )
    subscription = F.to_date("created_date")
    return joined.select(
        "user_id",
        (F.lit(age_year) - F.col("birth_year")).cast("int").alias("age"),
        generation(F.col("birth_year")).alias("generation"),
        "country",
        "city",
        subscription.alias("subscription_date"),
        signup_cohort(F.col("created_date")).alias("cohort"),
        "first_action_date",
        "last_action_date",
        F.datediff("first_action_date", subscription).alias("days_sub_first"),
        F.datediff("last_action_date", subscription).alias("days_sub_last"),
        "user_settings_crypto_unlocked",
        "plan",
        "attributes_notifications_marketing_push",
        "attributes_notifications_marketing_email",
        "num_contacts",
        "num_referrals",
        "num_successful_referrals",
        "devices_type",
        "nb_transactions",
        "avg_amount_usd_completed",
        "ratio_international",
        "notif_count",
    )


USER_PROFILE_SQL = """
WITH dev AS (SELECT user_id, MAX(devices_type) AS devices_type FROM devices GROUP BY user_id),
act AS (
  SELECT user_id, MIN(CAST(created_date AS DATE)) AS first_action_date,
         MAX(CAST(created_date AS DATE)) AS last_action_date,
         COUNT(*) AS nb_transactions,
         CAST(SUM(amount_usd) AS DOUBLE) / COUNT(amount_usd) AS avg_amount_usd_completed
  FROM transactions WHERE transactions_state = 'COMPLETED' GROUP BY user_id
),
note AS (SELECT user_id, COUNT(*) AS notif_count FROM notifications GROUP BY user_id),
tagged AS (
  SELECT t.user_id, t.amount_usd,
         CASE WHEN c.alpha_2_code = u.country THEN 0 ELSE 1 END AS intl
  FROM transactions t
  JOIN country_code c ON t.ea_merchant_country = c.alpha_3_code
  LEFT JOIN users u ON u.user_id = t.user_id
  WHERE t.transactions_state = 'COMPLETED'
),
spend AS (
  SELECT user_id,
         CAST(SUM(CASE WHEN intl = 1 THEN amount_usd ELSE 0 END) AS DOUBLE)
           / NULLIF(CAST(SUM(amount_usd) AS DOUBLE), 0) AS ratio_international
  FROM tagged GROUP BY user_id
)
SELECT u.user_id, 2023 - u.birth_year AS age,
  CASE WHEN u.birth_year IS NULL THEN NULL
       WHEN u.birth_year <= 1945 THEN 'Silent Generation'
       WHEN u.birth_year <= 1964 THEN 'Baby-boomers'
       WHEN u.birth_year <= 1980 THEN 'Generation X'
       WHEN u.birth_year <= 1996 THEN 'Generation Y'
       WHEN u.birth_year <= 2010 THEN 'Generation Z'
       ELSE 'Generation Alpha' END AS generation,
  u.country, u.city, CAST(u.created_date AS DATE) AS subscription_date,
  CAST(date_trunc('month', u.created_date) AS DATE) AS cohort,
  a.first_action_date, a.last_action_date,
  date_diff('day', CAST(u.created_date AS DATE), a.first_action_date) AS days_sub_first,
  date_diff('day', CAST(u.created_date AS DATE), a.last_action_date) AS days_sub_last,
  u.user_settings_crypto_unlocked, u.plan, u.attributes_notifications_marketing_push,
  u.attributes_notifications_marketing_email, u.num_contacts, u.num_referrals,
  u.num_successful_referrals, d.devices_type, a.nb_transactions, a.avg_amount_usd_completed,
  s.ratio_international, n.notif_count
FROM users u
LEFT JOIN dev d ON d.user_id = u.user_id
LEFT JOIN act a ON a.user_id = u.user_id
LEFT JOIN note n ON n.user_id = u.user_id
LEFT JOIN spend s ON s.user_id = u.user_id
"""
