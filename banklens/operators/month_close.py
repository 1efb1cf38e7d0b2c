"""Month-end figures: when they are complete, and what moved them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from banklens.functions.dates import month_start, months_between_calendar
from banklens.functions.numeric import MONEY_TOTAL, money_sum
from banklens.operators.reports import user_monthly_spend
from banklens.operators.spend import completed

LAST_DAY = 30


def month_end_completeness(transactions: DataFrame, last_day: int = LAST_DAY) -> DataFrame:
    """Each month's completed figures as known on each of the ``last_day`` days after its end.

    A row counts from the first midnight after it arrived. Rows are summed per month and
    day of arrival first, customers by their earliest arrival; only these sums, at most one
    for each day, are added up over the days.
    """
    month = month_start(F.col("created_date"))
    after = F.datediff("ingested_at", F.add_months(month, 1)) + 1
    arrived = completed(transactions).select("user_id", "amount_usd", month.alias("month"), F.least(F.greatest(after, F.lit(0)), F.lit(last_day + 1)).alias("since"))
    zero = F.lit(0).cast("bigint")
    users = arrived.groupBy("month", "user_id").agg(F.min("since").alias("since")).groupBy("month", "since").agg(F.count("*").alias("users"))
    rows = arrived.groupBy("month", "since").agg(F.count("*").alias("n"), F.sum("amount_usd").alias("amount"))
    sums = rows.withColumn("users", zero).unionByName(users.select("month", "since", zero.alias("n"), F.lit(None).cast("decimal(28,2)").alias("amount"), "users"))
    days = F.explode(F.sequence(F.lit(0), F.lit(last_day))).alias("days_after")
    known = F.col("since") <= F.col("days_after")
    return sums.select("*", days).groupBy("month", "days_after").agg(
        F.sum(F.when(known, F.col("users")).otherwise(0)).alias("active_users"),
        F.sum(F.when(known, F.col("n")).otherwise(0)).alias("completed_count"),
        F.coalesce(money_sum(F.when(known, F.col("amount"))), F.lit(0).cast(MONEY_TOTAL)).alias("completed_amount"),
        (F.sum(F.when(known, F.col("n")).otherwise(0)) / F.sum("n")).alias("completeness"),
    )


def monthly_spend_bridge(transactions: DataFrame) -> DataFrame:
    """Each month's change in completed spend, by what its customers did since the month before.

    A customer is new, returning, growing, shrinking, steady or lost. Windows run over one
    row per customer and month.
    """
    months = user_monthly_spend(transactions).select("user_id", "month", F.coalesce("amount", F.lit(0)).cast(MONEY_TOTAL).alias("spend"))
    last = months.select(F.max("month")).scalar()
    in_order = Window.partitionBy("user_id").orderBy("month")
    seen = months.select("*", F.lag(F.struct("month", "spend")).over(in_order).alias("before"), F.lead("month").over(in_order).alias("following"))
    joined = months_between_calendar(F.col("month"), F.col("before.month")) == 1
    change = F.col("spend") - F.when(joined, F.col("before.spend")).otherwise(0)
    movement = (
        F.when(F.col("before").isNull(), "new").when(~joined, "returning").when(change > 0, "growing").when(change < 0, "shrinking").otherwise("steady")
    )
    present = seen.select("month", movement.alias("movement"), change.alias("change"))
    next_month = F.add_months("month", 1)
    left = (F.col("following").isNull() | (F.col("following") > next_month)) & (next_month <= last)
    lost = seen.filter(left).select(next_month.alias("month"), F.lit("lost").alias("movement"), (-F.col("spend")).alias("change"))
    return present.unionByName(lost).groupBy("month", "movement").agg(F.count("*").alias("users"), money_sum("change").alias("spend_change"))


MONTH_END_COMPLETENESS_SQL = """
WITH done AS (
  SELECT *, CAST(date_trunc('month', created_date) AS DATE) AS month FROM transactions WHERE transactions_state = 'COMPLETED'
), days AS (
  SELECT m.month, CAST(d.days_after AS INTEGER) AS days_after
  FROM (SELECT DISTINCT month FROM done) m CROSS JOIN (SELECT unnest(range(0, 31)) AS days_after) d
)
SELECT month, days_after, COUNT(DISTINCT user_id) FILTER (WHERE known) AS active_users,
       COUNT(*) FILTER (WHERE known) AS completed_count, COALESCE(SUM(amount_usd) FILTER (WHERE known), 0) AS completed_amount,
       COUNT(*) FILTER (WHERE known) / COUNT(*) AS completeness
FROM (
  SELECT d.month, d.days_after, t.user_id, t.amount_usd, t.ingested_at < d.month + INTERVAL 1 MONTH + to_days(d.days_after) AS known
  FROM days d JOIN done t ON t.month = d.month
)
GROUP BY 1, 2
"""

MONTHLY_SPEND_BRIDGE_SQL = """
WITH spend AS (
  SELECT user_id, CAST(date_trunc('month', created_date) AS DATE) AS month, COALESCE(SUM(amount_usd), 0) AS amount
  FROM transactions WHERE transactions_state = 'COMPLETED' GROUP BY 1, 2
), pairs AS (
  SELECT month, user_id, amount AS now, NULL AS before FROM spend
  UNION ALL
  SELECT CAST(month + INTERVAL 1 MONTH AS DATE), user_id, NULL, amount FROM spend
), both_months AS (
  SELECT month, user_id, MAX(now) AS now, MAX(before) AS before FROM pairs
  WHERE month <= (SELECT MAX(month) FROM spend) GROUP BY 1, 2
), moved AS (
  SELECT b.*, CASE WHEN now IS NULL THEN 'lost'
                   WHEN before IS NULL AND b.month = f.first_month THEN 'new' WHEN before IS NULL THEN 'returning'
                   WHEN now > before THEN 'growing' WHEN now < before THEN 'shrinking' ELSE 'steady' END AS movement
  FROM both_months b JOIN (SELECT user_id, MIN(month) AS first_month FROM spend GROUP BY 1) f USING (user_id)
)
SELECT month, movement, COUNT(*) AS users, SUM(COALESCE(now, 0) - COALESCE(before, 0)) AS spend_change FROM moved GROUP BY 1, 2
"""
