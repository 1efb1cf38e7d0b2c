"""Business bands and mappings used by the profile and engagement products.

Each mapping is a plain parameter with the published default, so a caller can
re-band without touching the operators.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Generation by birth year: (label, last birth year of the band); the final band is open.
GENERATIONS: Sequence[tuple[str, int | None]] = (
    ("Silent Generation", 1945),
    ("Baby-boomers", 1964),
    ("Generation X", 1980),
    ("Generation Y", 1996),
    ("Generation Z", 2010),
    ("Generation Alpha", None),
)

# Plan name to card tier; any other plan, and NULL, has no tier.
PLAN_TIERS: Mapping[str, int] = {
    "STANDARD": 1,
    "PREMIUM": 2,
    "PREMIUM_OFFER": 2,
    "PREMIUM_FREE": 2,
    "METAL": 3,
    "METAL_FREE": 3,
}

# Points for the lifetime count of notifications that directly follow a notification:
# (count, points) for exact counts; counts above the last entry take FATIGUE_FLOOR.
FATIGUE_POINTS: Sequence[tuple[int, int]] = ((0, 5), (1, 1), (2, 0), (3, -2))
FATIGUE_FLOOR = -5

# Points for receptiveness d = usual gap in hours - response time in hours:
# d < -168 -> -5; -168 <= d < -24 -> -3; -24 <= d <= 24 -> 1; 24 < d <= 168 -> 3; d > 168 -> 5.
RECEPTIVENESS_EDGES = (-168, -24, 24, 168)
RECEPTIVENESS_POINTS = (-5, -3, 1, 3, 5)

# Paid plans, as used by the churn model's plan feature.
PAID_PLANS = ("PREMIUM", "PREMIUM_OFFER", "PREMIUM_FREE", "METAL", "METAL_FREE")


def generation(birth_year: Column, bands: Sequence[tuple[str, int | None]] = GENERATIONS) -> Column:
    """Generation label of a birth year; NULL for a NULL year."""
    expr = None
    for label, last_year in bands:
        cond = F.lit(True) if last_year is None else birth_year <= last_year
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.when(birth_year.isNull(), F.lit(None).cast("string")).otherwise(expr)


def plan_tier(plan: Column, tiers: Mapping[str, int] = PLAN_TIERS) -> Column:
    """Card tier of a plan name, compared case-sensitively; NULL when unknown."""
    by_tier: dict[int, list[str]] = {}
    for name, tier in tiers.items():
        by_tier.setdefault(tier, []).append(name)
    expr = None
    for tier, names in sorted(by_tier.items()):
        cond = plan.isin(*names)
        expr = F.when(cond, F.lit(tier)) if expr is None else expr.when(cond, F.lit(tier))
    return expr.otherwise(F.lit(None)).cast("int")


def fatigue_points(
    ignored: Column, points: Sequence[tuple[int, int]] = FATIGUE_POINTS, floor: int = FATIGUE_FLOOR
) -> Column:
    """Points for a lifetime count of ignored notifications."""
    expr = None
    for count, pts in points:
        expr = F.when(ignored == count, pts) if expr is None else expr.when(ignored == count, pts)
    return expr.otherwise(F.when(ignored.isNotNull(), floor)).cast("int")


def receptiveness_points(
    d: Column, edges: Sequence[float] = RECEPTIVENESS_EDGES, points: Sequence[int] = RECEPTIVENESS_POINTS
) -> Column:
    """Points for receptiveness ``d`` in hours; NULL stays NULL."""
    low_far, low_near, high_near, high_far = edges
    return (
        F.when(d < low_far, points[0])
        .when(d < low_near, points[1])
        .when(d <= high_near, points[2])
        .when(d <= high_far, points[3])
        .when(d > high_far, points[4])
        .cast("int")
    )
