"""The five published products and their intermediate steps, wired together.

:class:`Lifecycle` builds every step lazily from one :class:`Tables` view, so a
job that needs, say, the engagement score and the churn labels shares one logical
plan for the steps they have in common.
"""

from __future__ import annotations

import datetime as dt
import re
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from banklens.functions.dates import month_start
from banklens.operators import churn as churn_ops
from banklens.operators import engagement as engagement_ops
from banklens.operators import inputs, profile, scoring, spend, timeline
from banklens.sources.schemas import Tables
from banklens.sources.storage import materialize

PRODUCTS = ("spend_split", "user_profile", "churn_labels", "engagement_kpis", "engagement_score")


class Lifecycle:
    """Lazy DataFrames of every lifecycle step over one set of raw tables."""

    def __init__(
        self,
        tables: Tables,
        age_year: int = profile.AGE_YEAR,
        as_of: dt.date = churn_ops.AS_OF,
        cutoff: dt.date = churn_ops.CUTOFF,
        bucket_minutes: int = timeline.DEFAULT_BUCKET_MINUTES,
    ):
        self.tables = tables
        self.age_year = age_year
        self.as_of = as_of
        self.cutoff = cutoff
        self.bucket_minutes = bucket_minutes

    # Prepared inputs
    @cached_property
    def timeline(self) -> DataFrame:
        t = self.tables
        return inputs.build_timeline(t.users, t.transactions, t.notifications)

    @cached_property
    def users_with_devices(self) -> DataFrame:
        return inputs.users_with_devices(self.tables.users, self.tables.devices)

    @cached_property
    def transactions_with_devices(self) -> DataFrame:
        return inputs.transactions_with_devices(self.tables.transactions, self.tables.devices)

    # Spend
    @cached_property
    def cross_border_transactions(self) -> DataFrame:
        t = self.tables
        return spend.cross_border_transactions(t.transactions, t.users, t.country_code)

    @cached_property
    def monthly_spend_by_merchant_country(self) -> DataFrame:
        t = self.tables
        return spend.spend_by_merchant_country(
            t.transactions, t.users, t.country_code, keys={"month": month_start(F.col("created_date"))}
        )

    @cached_property
    def spend_by_merchant_country(self) -> DataFrame:
        t = self.tables
        return spend.spend_by_merchant_country(t.transactions, t.users, t.country_code)

    @cached_property
    def spend_split(self) -> DataFrame:
        return spend.spend_shares(self.spend_by_merchant_country)

    @cached_property
    def foreign_country_count(self) -> DataFrame:
        return spend.foreign_country_count(self.spend_by_merchant_country)

    # Profile
    @cached_property
    def user_profile(self) -> DataFrame:
        t = self.tables
        return profile.user_profile(
            self.users_with_devices, t.transactions, t.notifications, self.spend_split, self.age_year
        )

    # Timeline and churn
    @cached_property
    def transitions(self) -> DataFrame:
        return timeline.transitions(self.timeline, self.bucket_minutes)

    @cached_property
    def linked_instants(self) -> DataFrame:
        """Timeline instants with rank and predecessor, from counts that are written once.

        Both branches of the ordering read them, and without the cut each would aggregate
        all raw events again.
        """
        return timeline.link_instants(materialize(timeline.event_instants(self.timeline)), self.bucket_minutes)

    @cached_property
    def gaps_and_responses(self) -> DataFrame:
        """Per user and gap, all that the churn threshold and the response metrics need of the timeline.

        Written once to the checkpoint folder: both read it, and without the cut each
        would order all raw events again.
        """
        followed = timeline.follow_instants(self.timeline, self.bucket_minutes)
        return materialize(engagement_ops.gaps_and_responses(followed))

    @cached_property
    def churn_threshold(self) -> DataFrame:
        """One row per user, written too, as labels and indicators both read it."""
        return materialize(churn_ops.threshold_from_gaps(self.gaps_and_responses.where("_cnt > 0")))

    @cached_property
    def churn_labels(self) -> DataFrame:
        t = self.tables
        return churn_ops.churn_labels(
            self.churn_threshold,
            profile.activity_dates(t.users, t.transactions),
            t.users,
            self.as_of,
            self.cutoff,
        )

    # Engagement
    @cached_property
    def notification_response_metrics(self) -> DataFrame:
        return engagement_ops.response_metrics_from_sums(self.gaps_and_responses, self.churn_threshold)

    @cached_property
    def shared_profile(self) -> DataFrame:
        """The profile written to the checkpoint folder, for the scores and the indicators they need."""
        return materialize(self.user_profile)

    @cached_property
    def engagement_kpis(self) -> DataFrame:
        profile = self.__dict__.get("shared_profile", self.user_profile)
        return engagement_ops.engagement_kpis(self.notification_response_metrics, profile, self.foreign_country_count)

    @cached_property
    def scoring_kpis(self) -> DataFrame:
        """The KPIs written to the checkpoint folder: scoring reads them three times
        (statistics, range and rows), and the checkpoint keeps each read a scan."""
        return materialize(self.engagement_kpis)

    @cached_property
    def engagement_feature_stats(self) -> DataFrame:
        return scoring.feature_stats(self.scoring_kpis)

    @cached_property
    def engagement_zscores(self) -> DataFrame:
        return scoring.engagement_zscores(self.scoring_kpis)

    @cached_property
    def engagement_score(self) -> DataFrame:
        profile = self.shared_profile  # written first, so that the indicators read it too
        return scoring.engagement_score(self.scoring_kpis, profile)

    def product(self, name: str) -> DataFrame:
        if name not in PRODUCTS:
            raise KeyError(name)
        return getattr(self, name)

    def register_views(self, prefix: str = "") -> list[str]:
        """Publish the five products as temporary views for SQL users; returns the names."""
        names = []
        for name in PRODUCTS:
            self.product(name).createOrReplaceTempView(f"{prefix}{name}")
            names.append(f"{prefix}{name}")
        return names


def month_starts(first: dt.date, last: dt.date) -> list[dt.date]:
    """First days of every month from ``first`` through ``last``."""
    out, y, m = [], first.year, first.month
    while dt.date(y, m, 1) <= last:
        out.append(dt.date(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


HISTORY_FIRST_CUTOFF = dt.date(2018, 2, 1)
HISTORY_LAST_CUTOFF = dt.date(2019, 5, 1)
HISTORY_AS_OF_DAYS = 15


def churn_label_history(
    users: DataFrame,
    transactions: DataFrame,
    notifications: DataFrame,
    cutoffs: list[dt.date] | None = None,
    as_of_days: int = HISTORY_AS_OF_DAYS,
    bucket_minutes: int = timeline.DEFAULT_BUCKET_MINUTES,
) -> DataFrame:
    """Churn labels recomputed at each cutoff from the rows created before its as-of date.

    What precedes an event never depends on later ones, so the timeline is ordered once
    for all cutoffs. Each gap and each transaction is counted at the first cutoff that
    sees it, and only these per-user summaries (a count for each different gap, one date) are
    handed on to the later cutoffs. There the customer key becomes the pair (cutoff, user),
    and the label steps run on it exactly as on a plain user id.
    """
    cutoffs = sorted(cutoffs or month_starts(HISTORY_FIRST_CUTOFF, HISTORY_LAST_CUTOFF))
    all_cutoffs = F.array(*[F.lit(c) for c in cutoffs])
    seen_by = F.filter(all_cutoffs, lambda c: F.col("created_date") < F.date_add(c, as_of_days).cast("timestamp_ntz"))

    def at_each_cutoff(df: DataFrame, since: Column) -> DataFrame:
        """Copies ``df`` to every cutoff from ``since`` on.

        Spark takes the copies for as small as ``df``, so without the hint it would collect
        them in the driver to broadcast them to a join.
        """
        later = F.explode(F.filter(all_cutoffs, lambda c: c >= since))
        copied = df.withColumn("_cutoff", later)
        return copied.withColumn("user_id", F.struct(F.col("_cutoff").alias("cutoff"), F.col("user_id").alias("id"))).drop("_cutoff").hint("merge")

    first = F.get(seen_by, F.lit(0))
    linked = timeline.linked_timeline(churn_ops.churn_events(users, transactions, notifications), bucket_minutes, ranked=False)
    gaps = at_each_cutoff(churn_ops.gap_histogram(linked, first=first), F.col("first"))
    threshold = churn_ops.threshold_from_gaps(timeline.spread(gaps, "user_id").groupBy("user_id", "gap").agg(F.sum("_cnt").alias("_cnt")))

    last_day = F.max(F.to_date("created_date")).alias("last_action_date")
    last = spend.completed(transactions).groupBy("user_id", first.alias("first")).agg(last_day)
    last = at_each_cutoff(last, F.col("first")).groupBy("user_id").agg(F.max("last_action_date").alias("last_action_date"))
    u = at_each_cutoff(users.select("user_id", "created_date"), first)
    activity = u.select("user_id", profile.signup_cohort(F.col("created_date")).alias("cohort")).join(last, "user_id", "left")

    cutoff = F.col("user_id.cutoff")
    labels = churn_ops.churn_labels(threshold, activity, u, as_of=F.date_add(cutoff, as_of_days), cutoff=cutoff)
    present = labels.filter(F.col("created_date").isNotNull())
    return present.select(
        F.col("user_id.cutoff").alias("cutoff"),
        F.col("user_id.id").alias("user_id"),
        "churned_date",
        "days_since_last_transaction",
        "churned",
    )


def churn_label_history_sql(labels_sql: str, cutoffs: list[dt.date] | None = None, as_of_days: int = 15) -> str:
    """Reference SQL: one run of the churn-label SQL per cutoff over filtered tables."""
    cutoffs = cutoffs or month_starts(HISTORY_FIRST_CUTOFF, HISTORY_LAST_CUTOFF)
    parts = []
    for i, c in enumerate(cutoffs):
        as_of = c + dt.timedelta(days=as_of_days)
        sql = labels_sql.replace("DATE '2019-05-16'", f"DATE '{as_of}'").replace("DATE '2019-05-01'", f"DATE '{c}'")
        for table in ("users", "transactions", "notifications"):
            sql = re.sub(rf"\b{table}\b", f"{table}_upto_{i}", sql)
        parts.append(
            f"""SELECT DATE '{c}' AS cutoff, user_id, churned_date, days_since_last_transaction, churned FROM (
  WITH users_upto_{i} AS (SELECT * FROM users WHERE created_date < TIMESTAMP '{as_of}'),
       transactions_upto_{i} AS (SELECT * FROM transactions WHERE created_date < TIMESTAMP '{as_of}'),
       notifications_upto_{i} AS (SELECT * FROM notifications WHERE created_date < TIMESTAMP '{as_of}')
  SELECT * FROM ({sql}) WHERE user_id IN (SELECT user_id FROM users_upto_{i}))"""
        )
    return "\nUNION ALL\n".join(parts)
