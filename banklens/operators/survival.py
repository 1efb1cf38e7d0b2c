"""Kaplan-Meier survival of customers from sign-up to churn, per sign-up cohort."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from banklens.operators.churn import CUTOFF


def survival_curve_by_cohort(churn: DataFrame, cutoff: dt.date = CUTOFF) -> DataFrame:
    """One row per cohort and distinct churn time ``t`` (days from sign-up).

    Churned users have their event at ``day_when_churned``; everyone else is
    censored at the cutoff. Users are first counted per (cohort, time), so the
    per-cohort windows run on at most one row per distinct day.
    """
    signup = F.to_date("created_date")
    population = churn.filter(F.col("cohort").isNotNull() & (signup <= F.lit(cutoff)))
    event = F.col("churned") == 1
    time = F.when(event, F.col("day_when_churned")).otherwise(F.datediff(F.lit(cutoff), signup))
    counts = population.groupBy("cohort", time.alias("t")).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(event).alias("events")
    )
    later_first = Window.partitionBy("cohort").orderBy(F.col("t").desc()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    at_risk = counts.withColumn("at_risk", F.sum("_n").over(later_first)).filter(F.col("events") > 0)
    factor = 1.0 - F.col("events") / F.col("at_risk")
    earlier_first = Window.partitionBy("cohort").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    factors = at_risk.withColumn("_f", F.collect_list(factor).over(earlier_first))
    return factors.select(
        "cohort",
        F.col("t").cast("int").alias("t"),
        F.col("at_risk").cast("bigint").alias("at_risk"),
        F.col("events").cast("bigint").alias("events"),
        F.aggregate("_f", F.lit(1.0), lambda acc, x: acc * x).alias("survival"),
    )


def survival_curve_by_cohort_sql(churn_sql: str, cutoff: str = "2019-05-01") -> str:
    return f"""
WITH c AS ({churn_sql}),
p AS (
  SELECT cohort, churned = 1 AS ev,
         CASE WHEN churned = 1 THEN day_when_churned
              ELSE date_diff('day', CAST(created_date AS DATE), DATE '{cutoff}') END AS t
  FROM c WHERE cohort IS NOT NULL AND CAST(created_date AS DATE) <= DATE '{cutoff}'
),
g AS (SELECT cohort, t, COUNT(*) AS n, COUNT(*) FILTER (WHERE ev) AS events FROM p GROUP BY 1, 2),
r AS (SELECT *, SUM(n) OVER (PARTITION BY cohort ORDER BY t DESC ROWS UNBOUNDED PRECEDING) AS at_risk FROM g)
SELECT cohort, CAST(t AS INTEGER) AS t, at_risk, events,
       product(1.0 - events / at_risk) OVER (PARTITION BY cohort ORDER BY t ROWS UNBOUNDED PRECEDING) AS survival
FROM r WHERE events > 0
"""
