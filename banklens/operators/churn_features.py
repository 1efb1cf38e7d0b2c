"""What was known of each customer at past dates, to train and compare churn models without hindsight."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from banklens.functions.numeric import MONEY_TOTAL, money_sum
from banklens.operators.spend import completed

SHORT, LONG = 30, 90


def churn_feature_history(
    users: DataFrame, transactions: DataFrame, notifications: DataFrame, user_changes: DataFrame, cutoffs: list[dt.date]
) -> DataFrame:
    """One row per cutoff and customer with an open account, from rows created and arrived before it.

    Rows are first summed per customer, day and first cutoff that knows them. Recent
    activity then goes to the few cutoffs within ``LONG`` days, and of everything older only
    the latest date and the latest settings change are handed on. ``silent_next_30d`` is the
    outcome, from all rows whenever they arrived.
    """
    dates = F.array(*[F.lit(c) for c in sorted(cutoffs)])

    def first_after(*times: str) -> Column:
        """The first cutoff that lies after all of ``times``; NULL after the last one."""
        after = F.filter(dates, lambda c: reduce(Column.__and__, [F.col(t) < c.cast("timestamp_ntz") for t in times]))
        return F.get(after, F.lit(0)).alias("known")

    def recent(c: Column) -> Column:
        return (c >= F.col("known")) & (F.col("day") >= F.date_sub(c, LONG))

    def later(c: Column) -> Column:
        return c >= F.col("known")

    def at(df: DataFrame, which) -> DataFrame:
        return df.withColumn("cutoff", F.explode(F.filter(dates, which)))

    day = F.to_date("created_date").alias("day")
    done, key = completed(transactions), ["cutoff", "user_id"]
    daily = done.groupBy("user_id", day, first_after("created_date", "ingested_at")).agg(F.count("*").alias("n"), F.sum("amount_usd").alias("spend"))
    short = F.col("day") >= F.date_sub("cutoff", SHORT)
    activity = at(daily, recent).groupBy(key).agg(
        F.sum(F.when(short, F.col("n"))).alias("transactions_30d"), F.sum("n").alias("transactions_90d"), money_sum("spend").alias("spend_90d")
    )
    last = at(daily.groupBy("user_id", "known").agg(F.max("day").alias("day")), later).groupBy(key).agg(F.max("day").alias("last_day"))

    sent = notifications.filter(F.col("status") == "SENT").groupBy("user_id", day, first_after("created_date", "ingested_at")).agg(F.count("*").alias("n"))
    sent = at(sent, recent).filter(short).groupBy(key).agg(F.sum("n").alias("notifications_30d"))

    change = F.max(F.struct("changed_at", "change_id", "op", "plan")).alias("change")
    changes = user_changes.groupBy("user_id", first_after("changed_at", "ingested_at")).agg(change)
    changes = at(changes, later).groupBy(key).agg(F.max("change").alias("change"))

    active_days = done.select("user_id", day).distinct()
    back = at(active_days, lambda c: (c <= F.col("day")) & (F.col("day") < F.date_add(c, SHORT))).select(*key, F.lit(0).alias("silent")).distinct()

    known = users.select("user_id", F.col("plan").alias("first_plan"), F.to_date("created_date").alias("since"), first_after("created_date"))
    rows = at(known, later)
    for facts in (activity, last, sent, changes, back):
        rows = rows.join(facts, key, "left")
    plan = F.when(F.col("change").isNull(), F.col("first_plan")).otherwise(F.col("change.plan"))
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("transactions_30d", "transactions_90d", "notifications_30d")]
    return rows.filter(F.coalesce(F.col("change.op") != "DELETE", F.lit(True))).select(
        *key, plan.alias("plan"), F.datediff("cutoff", "since").alias("days_since_signup"), F.datediff("cutoff", "last_day").alias("days_since_last"),
        *counts[:2], F.coalesce("spend_90d", F.lit(0)).cast(MONEY_TOTAL).alias("spend_90d"), counts[2], F.coalesce("silent", F.lit(1)).alias("silent_next_30d"),
    )


CHURN_FEATURE_HISTORY_SQL = """
WITH cutoffs AS (SELECT CAST(unnest(range(DATE '2018-02-01', DATE '2019-04-02', INTERVAL 1 MONTH)) AS DATE) AS cutoff),
done AS (SELECT * FROM transactions WHERE transactions_state = 'COMPLETED'),
tx AS (
  SELECT cutoff, user_id, MAX(CAST(created_date AS DATE)) AS last_day,
         COUNT(*) FILTER (WHERE created_date >= cutoff - INTERVAL 30 DAY) AS n30,
         COUNT(*) FILTER (WHERE created_date >= cutoff - INTERVAL 90 DAY) AS n90,
         SUM(amount_usd) FILTER (WHERE created_date >= cutoff - INTERVAL 90 DAY) AS s90
  FROM cutoffs JOIN done ON created_date < cutoff AND ingested_at < cutoff GROUP BY 1, 2
), nt AS (
  SELECT cutoff, user_id, COUNT(*) AS n FROM cutoffs JOIN notifications
    ON created_date < cutoff AND ingested_at < cutoff AND created_date >= cutoff - INTERVAL 30 DAY AND status = 'SENT' GROUP BY 1, 2
), ch AS (
  SELECT cutoff, user_id, op, plan FROM cutoffs JOIN user_changes ON changed_at < cutoff AND ingested_at < cutoff
  QUALIFY ROW_NUMBER() OVER (PARTITION BY cutoff, user_id ORDER BY changed_at DESC, change_id DESC) = 1
), nx AS (
  SELECT DISTINCT cutoff, user_id FROM cutoffs JOIN done ON created_date >= cutoff AND created_date < cutoff + INTERVAL 30 DAY
)
SELECT c.cutoff, u.user_id, CASE WHEN ch.user_id IS NULL THEN u.plan ELSE ch.plan END AS plan,
       date_diff('day', CAST(u.created_date AS DATE), c.cutoff) AS days_since_signup, date_diff('day', tx.last_day, c.cutoff) AS days_since_last,
       COALESCE(n30, 0) AS transactions_30d, COALESCE(n90, 0) AS transactions_90d, COALESCE(s90, 0) AS spend_90d,
       COALESCE(nt.n, 0) AS notifications_30d, CASE WHEN nx.user_id IS NULL THEN 1 ELSE 0 END AS silent_next_30d
FROM cutoffs c JOIN users u ON u.created_date < c.cutoff
LEFT JOIN tx ON tx.cutoff = c.cutoff AND tx.user_id = u.user_id LEFT JOIN nt ON nt.cutoff = c.cutoff AND nt.user_id = u.user_id
LEFT JOIN ch ON ch.cutoff = c.cutoff AND ch.user_id = u.user_id LEFT JOIN nx ON nx.cutoff = c.cutoff AND nx.user_id = u.user_id
WHERE ch.op IS NULL OR ch.op <> 'DELETE'
"""
