"""Domestic versus international spend.

A completed transaction counts when its merchant country code equals a lookup
alpha-3 code exactly; it is national when the code's alpha-2 equals the owner's
home country and international otherwise (also for a missing user or home).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from banklens.functions.numeric import money_sum, ratio

COMPLETED = "COMPLETED"


def completed(transactions: DataFrame) -> DataFrame:
    """Transactions whose state is exactly ``COMPLETED``."""
    return transactions.filter(F.col("transactions_state") == COMPLETED)


def country_lookup(country_code: DataFrame) -> DataFrame:
    """The alpha-3 to alpha-2 lookup, marked for broadcast.

    The lookup holds one row per ISO country, a set bounded by the number of
    countries in the world, so broadcasting it never grows with the data.
    """
    return F.broadcast(
        country_code.select(
            F.col("alpha_3_code").alias("_alpha_3"), F.col("alpha_2_code").alias("merchant_alpha_2")
        )
    )


def cross_border_transactions(
    transactions: DataFrame, users: DataFrame, country_code: DataFrame, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Completed transactions at known merchant countries, tagged national or international.

    ``keep`` names further transaction columns to carry along (for example
    ``created_date`` for monthly reports).
    """
    tagged = (
        completed(transactions)
        .filter(F.col("ea_merchant_country").isNotNull())
        .select("transaction_id", "user_id", "amount_usd", "ea_merchant_country", *keep)
        .join(country_lookup(country_code), F.col("ea_merchant_country") == F.col("_alpha_3"), "inner")
        .join(users.select("user_id", F.col("country").alias("home_country")), "user_id", "left")
    )
    is_international = F.when(F.col("merchant_alpha_2") == F.col("home_country"), 0).otherwise(1)
    zero = F.lit(0).cast("decimal(18,2)")
    return (
        tagged.withColumn("is_international", is_international.cast("int"))
        .withColumn(
            "national_amount",
            F.when(F.col("is_international") == 0, F.col("amount_usd")).otherwise(zero),
        )
        .withColumn(
            "international_amount",
            F.when(F.col("is_international") == 1, F.col("amount_usd")).otherwise(zero),
        )
        .select(
            "transaction_id",
            "user_id",
            "amount_usd",
            "home_country",
            "ea_merchant_country",
            "merchant_alpha_2",
            "is_international",
            "national_amount",
            "international_amount",
            *keep,
        )
    )


def spend_by_merchant_country(
    transactions: DataFrame, users: DataFrame, country_code: DataFrame, keys: dict | None = None
) -> DataFrame:
    """Tagged completed spend pre-summed per (user, merchant country).

    Same columns as :func:`cross_border_transactions` minus ``transaction_id``,
    plus ``rows`` and one column per extra grouping key (``keys`` maps a name to
    a column expression, for example the month of ``created_date``). Summing before the join with users is exact (decimal sums,
    NULL amounts skipped either way) and shrinks a heavy customer's rows to at
    most one per country, so the users join never sees a skewed key.
    """
    keys = keys or {}
    summed = (
        completed(transactions)
        .filter(F.col("ea_merchant_country").isNotNull())
        .join(country_lookup(country_code), F.col("ea_merchant_country") == F.col("_alpha_3"), "inner")
        .groupBy("user_id", "ea_merchant_country", "merchant_alpha_2", *[c.alias(n) for n, c in keys.items()])
        .agg(F.sum("amount_usd").alias("amount_usd"), F.count(F.lit(1)).alias("rows"))
    )
    return tag_summed_spend(summed, users, tuple(keys))


def tag_summed_spend(summed: DataFrame, users: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Spend summed per customer and merchant country, tagged against the customers' home countries."""
    summed = summed.join(users.select("user_id", F.col("country").alias("home_country")), "user_id", "left")
    is_international = F.when(F.col("merchant_alpha_2") == F.col("home_country"), 0).otherwise(1)
    zero = F.lit(0).cast("decimal(28,2)")
    return summed.withColumn("is_international", is_international.cast("int")).select(
        "user_id",
        *keys,
        "amount_usd",
        "rows",
        "home_country",
        "ea_merchant_country",
        "merchant_alpha_2",
        "is_international",
        F.when(F.col("is_international") == 0, F.col("amount_usd")).otherwise(zero).alias("national_amount"),
        F.when(F.col("is_international") == 1, F.col("amount_usd")).otherwise(zero).alias("international_amount"),
    )


def spend_shares(tagged: DataFrame) -> DataFrame:
    """Per-user sums of international, national and all tagged spend, with shares.

    ``tagged`` is row-level (:func:`cross_border_transactions`) or pre-summed
    (:func:`spend_by_merchant_country`); the sums are the same.
    """
    sums = tagged.groupBy("user_id").agg(
        money_sum("international_amount").alias("international_amount"),
        money_sum("national_amount").alias("national_amount"),
        money_sum("amount_usd").alias("global_amount"),
    )
    return sums.select(
        "user_id",
        "international_amount",
        "national_amount",
        "global_amount",
        ratio(F.col("international_amount"), F.col("global_amount")).alias("ratio_international"),
        ratio(F.col("national_amount"), F.col("global_amount")).alias("ratio_national"),
    )


def spend_split(transactions: DataFrame, users: DataFrame, country_code: DataFrame) -> DataFrame:
    """Domestic and international completed spend per user, with each part's share."""
    return spend_shares(spend_by_merchant_country(transactions, users, country_code))


def foreign_country_count(tagged: DataFrame) -> DataFrame:
    """Distinct foreign merchant countries per user with at least one tagged row."""
    return tagged.groupBy("user_id").agg(
        F.count_distinct(
            F.when(F.col("is_international") == 1, F.col("ea_merchant_country"))
        ).alias("nb_international_country")
    )


SPEND_SPLIT_SQL = """
WITH tagged AS (
  SELECT t.user_id, t.amount_usd,
         CASE WHEN c.alpha_2_code = u.country THEN 0 ELSE 1 END AS intl
  FROM transactions t
  JOIN country_code c ON t.ea_merchant_country = c.alpha_3_code
  LEFT JOIN users u ON u.user_id = t.user_id
  WHERE t.transactions_state = 'COMPLETED'
), sums AS (
  SELECT user_id,
         SUM(CASE WHEN intl = 1 THEN amount_usd ELSE 0 END) AS international_amount,
         SUM(CASE WHEN intl = 0 THEN amount_usd ELSE 0 END) AS national_amount,
         SUM(amount_usd) AS global_amount
  FROM tagged GROUP BY user_id
)
SELECT user_id, international_amount, national_amount, global_amount,
       CAST(international_amount AS DOUBLE) / NULLIF(CAST(global_amount AS DOUBLE), 0) AS ratio_international,
       CAST(national_amount AS DOUBLE) / NULLIF(CAST(global_amount AS DOUBLE), 0) AS ratio_national
FROM sums
"""

CROSS_BORDER_TRANSACTIONS_SQL = """
SELECT t.transaction_id, t.user_id, t.amount_usd, u.country AS home_country,
       t.ea_merchant_country, c.alpha_2_code AS merchant_alpha_2,
       CASE WHEN c.alpha_2_code = u.country THEN 0 ELSE 1 END AS is_international,
       CASE WHEN c.alpha_2_code = u.country THEN t.amount_usd ELSE 0.00 END AS national_amount,
       CASE WHEN c.alpha_2_code = u.country THEN 0.00 ELSE t.amount_usd END AS international_amount
FROM transactions t
JOIN country_code c ON t.ea_merchant_country = c.alpha_3_code
LEFT JOIN users u ON u.user_id = t.user_id
WHERE t.transactions_state = 'COMPLETED'
"""

FOREIGN_COUNTRY_COUNT_SQL = """
SELECT t.user_id,
       COUNT(DISTINCT CASE WHEN c.alpha_2_code = u.country THEN NULL ELSE t.ea_merchant_country END)
         AS nb_international_country
FROM transactions t
JOIN country_code c ON t.ea_merchant_country = c.alpha_3_code
LEFT JOIN users u ON u.user_id = t.user_id
WHERE t.transactions_state = 'COMPLETED'
GROUP BY t.user_id
"""
