"""Campaign audiences, and checks of labels and scores against what customers did next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from banklens.functions.numeric import ratio
from banklens.operators.spend import completed

CHANNEL_FLAGS = {"PUSH": "attributes_notifications_marketing_push", "EMAIL": "attributes_notifications_marketing_email"}

PLAN_TIERS = {1: ("STANDARD",), 2: ("PREMIUM", "PREMIUM_OFFER", "PREMIUM_FREE"), 3: ("METAL", "METAL_FREE")}


def winback_audience(current_users: DataFrame, churn_labels: DataFrame, scores: DataFrame) -> DataFrame:
    """Churned customers with an open account, one row per channel that they permit.

    ``current_users`` has the latest settings. A flag that is NULL is no permission.
    """
    permitted = F.array_compact(F.array(*[F.when(F.col(flag) == 1, F.lit(channel)) for channel, flag in CHANNEL_FLAGS.items()]))
    churned = churn_labels.where("churned = 1").select("user_id", "days_since_last_transaction")
    return (
        current_users.select("user_id", F.explode(permitted).alias("channel"))
        .join(churned, "user_id")
        .join(scores.select("user_id", "engagement_score"), "user_id", "left")
        .select("user_id", "channel", "days_since_last_transaction", "engagement_score")
    )


def churn_label_accuracy(label_history: DataFrame, transactions: DataFrame, last_cutoff: dt.date = dt.date(2019, 4, 1)) -> DataFrame:
    """Past churn labels against the 30 days that follow two weeks after each cutoff.

    Completed transactions are reduced to one row per customer and day before they meet
    the labels.
    """
    labels = label_history.where((F.col("cutoff") <= F.lit(last_cutoff)) & F.col("churned_date").isNotNull())
    labels = labels.select("cutoff", "user_id", "churned", F.date_add("cutoff", 15).alias("as_of"))
    days = completed(transactions).select("user_id", F.to_date("created_date").alias("day")).distinct()
    later = F.col("day").between(F.col("as_of"), F.date_add("as_of", 29))
    returned = labels.join(days, "user_id").where(later).select("cutoff", "user_id", F.lit(True).alias("active")).distinct()
    judged = labels.join(returned, ["cutoff", "user_id"], "left").withColumn("active", F.coalesce("active", F.lit(False)))
    churned, active = F.col("churned") == 1, F.col("active")
    counts = judged.groupBy("cutoff").agg(
        F.count_if(churned & ~active).alias("churned_silent"),
        F.count_if(churned & active).alias("churned_active"),
        F.count_if(~churned & ~active).alias("kept_silent"),
        F.count_if(~churned & active).alias("kept_active"),
    )
    hits = F.col("churned_silent")
    return counts.withColumns(
        {"precision": ratio(hits, hits + F.col("churned_active")), "recall": ratio(hits, hits + F.col("kept_silent"))}
    )


def engagement_score_backtest(deciles: DataFrame, transactions: DataFrame, start: dt.date, days: int = 30) -> DataFrame:
    """Per score decile: how many customers transact in the ``days`` from ``start``, and what they spend."""
    day = F.to_date("created_date")
    later = completed(transactions).where((day >= F.lit(start)) & (day < F.date_add(F.lit(start), days)))
    spend = later.groupBy("user_id").agg(F.coalesce(F.sum("amount_usd").cast("double"), F.lit(0.0)).alias("spend"))
    joined = deciles.join(spend, "user_id", "left")
    return joined.groupBy("decile").agg(
        F.count("*").alias("users"),
        F.avg("engagement_score").alias("mean_score"),
        F.count("spend").alias("active_users"),
        (F.count("spend") / F.count("*")).alias("active_share"),
        F.avg(F.coalesce("spend", F.lit(0.0))).alias("mean_spend"),
    )


def _tier(plan: Column) -> Column:
    tier = F.lit(None).cast("int")
    for number, plans in PLAN_TIERS.items():
        tier = F.when(plan.isin(*plans), F.lit(number)).otherwise(tier)
    return tier


def spend_around_tier_change(
    settings_history: DataFrame, users: DataFrame, transactions: DataFrame, days: int = 30, data_end: dt.datetime = dt.datetime(2019, 5, 16)
) -> DataFrame:
    """Mean completed spend before and after customers move from one plan tier to another.

    A move counts when the ``days`` before it lie after sign-up and those after it before
    ``data_end``. Transactions are summed per customer and second before they meet the moves.
    """
    span = F.make_dt_interval(days=F.lit(days))
    versions = settings_history.select("user_id", "version", "valid_from", _tier(F.col("plan")).alias("to_tier"))
    earlier = versions.select("user_id", (F.col("version") + 1).alias("version"), F.col("to_tier").alias("from_tier"))
    moves = versions.join(earlier, ["user_id", "version"]).where("from_tier != to_tier").join(
        users.select("user_id", F.col("created_date").alias("signup")), "user_id"
    )
    at = F.col("valid_from")
    moves = moves.where((at - span >= F.col("signup")) & (at + span <= F.lit(data_end).cast("timestamp_ntz")))
    moves = moves.select("user_id", "version", "from_tier", "to_tier", "valid_from")
    spend = completed(transactions).join(moves.select("user_id").distinct(), "user_id", "left_semi")
    spend = spend.groupBy("user_id", "created_date").agg(F.sum("amount_usd").cast("double").alias("amount"))
    near = moves.join(spend, "user_id").where((F.col("created_date") >= at - span) & (F.col("created_date") < at + span))
    sums = near.groupBy("user_id", "version").agg(
        F.sum(F.when(F.col("created_date") < at, F.col("amount"))).alias("before"),
        F.sum(F.when(F.col("created_date") >= at, F.col("amount"))).alias("after"),
    )
    return moves.join(sums, ["user_id", "version"], "left").groupBy("from_tier", "to_tier").agg(
        F.count("*").alias("moves"),
        F.count_distinct("user_id").alias("users"),
        F.avg(F.coalesce("before", F.lit(0.0))).alias("mean_spend_before"),
        F.avg(F.coalesce("after", F.lit(0.0))).alias("mean_spend_after"),
    )
