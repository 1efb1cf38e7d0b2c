"""The 0-100 engagement score: standardize four indicators, sum, rescale.

Population statistics are one-row aggregates used as scalar subqueries: Spark
evaluates each once, merges those over the same relation, and folds the result
into the per-row expression, so no join or single-partition window is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Scored indicators; a NULL value of the first three scores 0, a NULL plan tier
# leaves the whole score undefined.
SCORED_FEATURES: Sequence[str] = (
    "consecutive_notification",
    "receptive_notif_in_hours",
    "nb_trans_life_time",
    "type_of_card",
)
NULL_AS_ZERO: Sequence[str] = ("consecutive_notification", "receptive_notif_in_hours", "nb_trans_life_time")

SEGMENT_COLUMNS = (
    "country",
    "generation",
    "cohort",
    "user_settings_crypto_unlocked",
    "num_contacts",
    "devices_type",
    "ratio_international",
)


def feature_stats(kpis: DataFrame, features: Sequence[str] = SCORED_FEATURES) -> DataFrame:
    """One row per feature: non-NULL count, mean and sample standard deviation."""
    one_row = kpis.agg(
        *[
            F.struct(
                F.lit(c).alias("feature"),
                F.count(c).alias("non_null"),
                F.avg(F.col(c).cast("double")).alias("mean"),
                F.stddev_samp(F.col(c).cast("double")).alias("stddev"),
            ).alias(f"_s{i}")
            for i, c in enumerate(features)
        ]
    )
    return one_row.select(
        F.explode(F.array(*[F.col(f"_s{i}") for i in range(len(features))])).alias("s")
    ).select("s.feature", "s.non_null", "s.mean", "s.stddev")


def _zscore(column: str, mean: float | None, sd: float | None, null_as_zero: bool) -> Column:
    """Standardized ``column``; 0 throughout when the values do not vary."""
    x = F.col(column).cast("double")
    standardized = (x - F.lit(mean)) / F.lit(sd) if sd else F.lit(0.0)
    return F.when(x.isNull(), F.lit(0.0) if null_as_zero else F.lit(None).cast("double")).otherwise(standardized)


def engagement_zscores(
    kpis: DataFrame,
    features: Sequence[str] = SCORED_FEATURES,
    null_as_zero: Sequence[str] = NULL_AS_ZERO,
) -> DataFrame:
    """Per-user z-scores of the scored indicators and their unscaled sum.

    The population statistics are computed first, in one pass, and enter the plan as numbers.
    """
    stats = {r["feature"]: r for r in feature_stats(kpis, features).collect()}
    scores = [_zscore(c, stats[c]["mean"], stats[c]["stddev"], c in null_as_zero).alias(f"{c}_score") for c in features]
    raw = None
    for c in features:
        raw = F.col(f"{c}_score") if raw is None else raw + F.col(f"{c}_score")
    return kpis.select("user_id", *scores).withColumn("raw_score", raw)


def min_max_scale(df: DataFrame, column: str, scale: float = 100.0) -> Column:
    """``(x - min) / (max - min) * scale`` over non-NULL values; NULL when max equals min."""
    lo, hi = df.agg(F.min(column), F.max(column)).first()
    return (F.col(column) - F.lit(lo)) / F.lit(hi - lo) * scale if lo != hi else F.lit(None).cast("double")


def engagement_score(kpis: DataFrame, profile: DataFrame) -> DataFrame:
    """Composite 0-100 score per KPI row, with segment attributes from the profile."""
    z = engagement_zscores(kpis)
    scored = z.select("user_id", min_max_scale(z, "raw_score").alias("engagement_score"))
    return scored.join(profile.select("user_id", *SEGMENT_COLUMNS), "user_id", "left").select(
        "user_id", "engagement_score", *SEGMENT_COLUMNS
    )


def engagement_score_sql(kpis_sql: str, profile_sql: str) -> str:
    """Reference SQL of :func:`engagement_score` over SQL text of its inputs."""
    def z(c: str, null_value: str) -> str:
        return (
            f"CASE WHEN k.{c} IS NULL THEN {null_value} "
            f"WHEN s.sd_{c} IS NULL OR s.sd_{c} = 0 THEN 0.0 "
            f"ELSE (k.{c} - s.m_{c}) / s.sd_{c} END"
        )

    stats = ", ".join(
        f"AVG({c}) AS m_{c}, STDDEV_SAMP({c}) AS sd_{c}" for c in SCORED_FEATURES
    )
    raw = " + ".join(
        f"({z(c, '0.0' if c in NULL_AS_ZERO else 'NULL')})" for c in SCORED_FEATURES
    )
    return f"""
WITH k AS ({kpis_sql}), p AS ({profile_sql}),
s AS (SELECT {stats} FROM k),
r AS (SELECT k.user_id, {raw} AS raw_score FROM k, s),
mm AS (SELECT MIN(raw_score) AS lo, MAX(raw_score) AS hi FROM r)
SELECT r.user_id,
  CASE WHEN mm.hi <> mm.lo THEN (r.raw_score - mm.lo) / (mm.hi - mm.lo) * 100 END AS engagement_score,
  p.country, p.generation, p.cohort, p.user_settings_crypto_unlocked, p.num_contacts,
  p.devices_type, p.ratio_international
FROM r CROSS JOIN mm LEFT JOIN p ON p.user_id = r.user_id
"""


def feature_stats_sql(kpis_sql: str) -> str:
    parts = " UNION ALL ".join(
        f"SELECT '{c}' AS feature, COUNT({c}) AS non_null, AVG({c}) AS mean, STDDEV_SAMP({c}) AS stddev FROM k"
        for c in SCORED_FEATURES
    )
    return f"WITH k AS ({kpis_sql}) {parts}"


def engagement_zscores_sql(kpis_sql: str) -> str:
    def z(c: str, null_value: str) -> str:
        return (
            f"CASE WHEN k.{c} IS NULL THEN {null_value} "
            f"WHEN s.sd_{c} IS NULL OR s.sd_{c} = 0 THEN 0.0 "
            f"ELSE (k.{c} - s.m_{c}) / s.sd_{c} END"
        )

    stats = ", ".join(f"AVG({c}) AS m_{c}, STDDEV_SAMP({c}) AS sd_{c}" for c in SCORED_FEATURES)
    cols = [(c, z(c, "0.0" if c in NULL_AS_ZERO else "NULL")) for c in SCORED_FEATURES]
    select = ", ".join(f"{expr} AS {c}_score" for c, expr in cols)
    raw = " + ".join(f"({expr})" for _, expr in cols)
    return f"WITH k AS ({kpis_sql}), s AS (SELECT {stats} FROM k) SELECT k.user_id, {select}, {raw} AS raw_score FROM k, s"
