"""Ready-to-run jobs: each reads the raw tables of one folder and returns a DataFrame.

Every function takes ``(spark, tables_dir)``; ``tables_dir`` holds one Parquet
file per raw table (``users.parquet``, ``transactions.parquet``, ...). The jobs
are thin: they build a :class:`Lifecycle` or call an operator module, so the
same steps can be reused on DataFrames from any other source.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from banklens.operators import campaigns, churn_features, history, inactivity, models, month_close, quality, reports, sketches, survival
from banklens.plans import loads, products, publish, refresh
from banklens.plans.products import Lifecycle
from banklens.sources.schemas import NOTIFICATIONS, TRANSACTIONS, Tables, table_path
from banklens.sources.storage import materialize, scratch_path
from banklens.streaming import pipelines


def lifecycle(spark: SparkSession, tables_dir: str) -> Lifecycle:
    return Lifecycle(Tables(spark, tables_dir))


def build_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lifecycle(spark, tables_dir).timeline


def users_with_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lifecycle(spark, tables_dir).users_with_devices


def transactions_with_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lifecycle(spark, tables_dir).transactions_with_devices


def cross_border_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lifecycle(spark, tables_dir).cross_border_transactions


def spend_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lifecycle(spark, tables_dir).spend_split


def foreign_country_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lifecycle(spark, tables_dir).foreign_country_count


def user_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lifecycle(spark, tables_dir).user_profile


def timeline_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lifecycle(spark, tables_dir).transitions


def churn_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lifecycle(spark, tables_dir).churn_threshold


def churn_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lifecycle(spark, tables_dir).churn_labels


def notification_response_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lifecycle(spark, tables_dir).notification_response_metrics


def engagement_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lifecycle(spark, tables_dir).engagement_kpis


def engagement_feature_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lifecycle(spark, tables_dir).engagement_feature_stats


def engagement_zscores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lifecycle(spark, tables_dir).engagement_zscores


def engagement_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lifecycle(spark, tables_dir).engagement_score


# Reports
def referral_conversion_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.referral_conversion_by_cohort(Tables(spark, tables_dir).users)


def activation_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.activation_by_cohort(lifecycle(spark, tables_dir).user_profile)


def top_spenders_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.top_spenders_by_country(t.transactions, t.users)


def top_merchant_countries_by_home_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_merchant_countries_by_home_country(lifecycle(spark, tables_dir).spend_by_merchant_country)


def declined_rate_by_merchant_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.declined_rate_by_merchant_country(Tables(spark, tables_dir).transactions)


def transaction_state_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.transaction_state_mix(Tables(spark, tables_dir).transactions)


def user_monthly_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.user_monthly_spend(Tables(spark, tables_dir).transactions)


def rolling_30d_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.rolling_30d_spend(Tables(spark, tables_dir).transactions)


def inactivity_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.inactivity_episodes(Tables(spark, tables_dir).transactions)


def silent_churn_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    life = lifecycle(spark, tables_dir)
    return reports.silent_churn_returns(life.tables.transactions, life.churn_threshold)


def churn_rate_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.churn_rate_by_cohort(lifecycle(spark, tables_dir).churn_labels)


def churn_rate_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    life = lifecycle(spark, tables_dir)
    return reports.churn_rate_by_segment(life.churn_labels, life.user_profile)


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.cohort_retention(t.users, t.transactions)


def monthly_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_active_users(Tables(spark, tables_dir).transactions)


def monthly_spend_by_merchant_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_spend_by_merchant_country(lifecycle(spark, tables_dir).monthly_spend_by_merchant_country)


def cross_border_share_by_home_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.cross_border_share_by_home_country(lifecycle(spark, tables_dir).spend_by_merchant_country)


def engagement_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.engagement_by_segment(lifecycle(spark, tables_dir).engagement_score)


def engagement_score_deciles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.score_deciles(lifecycle(spark, tables_dir).engagement_score)


def notification_reason_effectiveness(spark: SparkSession, tables_dir: str) -> DataFrame:
    life = lifecycle(spark, tables_dir)
    return quality.reason_effectiveness_from_linked(life.linked_instants, life.tables.notifications)


def notification_channel_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.notification_channel_summary(Tables(spark, tables_dir).notifications)


def cohort_engagement_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    life = lifecycle(spark, tables_dir)
    return reports.cohort_engagement_trend(life.engagement_score, life.churn_labels)


def optin_engagement_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    life = lifecycle(spark, tables_dir)
    return reports.optin_engagement_summary(life.user_profile, life.engagement_score, life.churn_labels)


def device_mix_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.device_mix_by_country(lifecycle(spark, tables_dir).users_with_devices)


# Data quality
def orphan_reference_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.orphan_reference_report(
        t.users,
        devices=t.devices,
        transactions=t.transactions,
        notifications=t.notifications,
        user_changes=t.user_changes,
    )


def duplicate_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.duplicate_delivery_report(
        users=t.users,
        devices=t.devices,
        transactions=t.transactions,
        notifications=t.notifications,
        user_changes=t.user_changes,
        country_code=t.country_code,
    )


def transactions_before_signup(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.transactions_before_signup(t.users, t.transactions)


def merchant_country_code_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.merchant_country_code_issues(t.transactions, t.country_code)


def heavy_user_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.heavy_user_report(Tables(spark, tables_dir).transactions)


def timeline_tie_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    life = lifecycle(spark, tables_dir)
    return quality.tie_report_from_linked(life.linked_instants)


# Approximate and sampled summaries
def approx_monthly_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_monthly_active_users(Tables(spark, tables_dir).transactions)


def approx_amount_quantiles_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_amount_quantiles_by_type(Tables(spark, tables_dir).transactions)


def approx_distinct_merchant_cities_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return sketches.approx_distinct_merchant_cities_by_country(t.transactions, t.country_code)


def approx_top_merchant_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_top_merchant_cities(Tables(spark, tables_dir).transactions)


def sampled_completed_count_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.sampled_completed_count_by_month(Tables(spark, tables_dir).transactions)


# Survival and history
def survival_curve_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survival.survival_curve_by_cohort(lifecycle(spark, tables_dir).churn_labels)


def churn_label_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return products.churn_label_history(t.users, t.transactions, t.notifications)


def apply_user_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh.apply_user_changes(spark, Tables(spark, tables_dir), scratch_path(spark, "users"))


def user_settings_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return history.user_settings_history(t.users, t.user_changes)


def plan_transition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return history.plan_transition_counts(history.user_settings_history(t.users, t.user_changes))


# Models
def _churn_training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    life = lifecycle(spark, tables_dir)
    return materialize(models.churn_features(life.churn_labels, life.user_profile))


def customer_segments_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.customer_segments_kmeans(lifecycle(spark, tables_dir).engagement_zscores)


def churn_logistic_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    coefficients = models.fit_churn_model(_churn_training_rows(spark, tables_dir))
    return models.coefficient_table(spark, coefficients)


def churn_risk_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _churn_training_rows(spark, tables_dir)
    return models.churn_risk_scores(rows, models.fit_churn_model(rows))


def next_month_spend_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return models.next_month_spend_forecast(t.transactions, t.users)


def notification_uplift(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return models.notification_uplift(t.users, t.transactions, t.notifications)


def customer_lifetime_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _churn_training_rows(spark, tables_dir)
    risk = models.churn_risk_scores(rows, models.fit_churn_model(rows))
    t = Tables(spark, tables_dir)
    return models.customer_lifetime_value(risk, rows, t.transactions, t.users)


# Published tables. Each job works in a fresh folder under the session's shared
# checkpoint folder and returns what it published.
SNAPSHOT_DATE = dt.date(2019, 5, 16)
LOAD_RUNS = 4


def lifecycle_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh.lifecycle_refresh(spark, Tables(spark, tables_dir), scratch_path(spark, "lifecycle-refresh"))


def lifecycle_incremental_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    marks = loads.arrival_marks(t.transactions.unionByName(t.notifications, allowMissingColumns=True), 3)
    return refresh.lifecycle_incremental_refresh(spark, t, scratch_path(spark, "lifecycle-incremental"), marks)


def product_snapshot_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh.product_snapshot_export(
        spark, Tables(spark, tables_dir), scratch_path(spark, "snapshots"), SNAPSHOT_DATE
    )


def publish_to_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    refresh.register_sources(spark, tables_dir, "bank_raw")
    return refresh.publish_to_catalog(spark, "bank_raw", "bank_products", scratch_path(spark, "catalog"))


def erase_closed_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh.erase_closed_accounts(spark, Tables(spark, tables_dir), scratch_path(spark, "erase"))


def source_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh.source_validation(spark, Tables(spark, tables_dir), scratch_path(spark, "quarantine"))


def load_transactions_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    source = Tables(spark, tables_dir).transactions
    marks = loads.arrival_marks(source, LOAD_RUNS)
    target = scratch_path(spark, "transactions-load")
    return loads.load_in_runs(spark, source, target, TRANSACTIONS, "transaction_id", marks)


def load_notifications_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    source = Tables(spark, tables_dir).notifications
    marks = loads.arrival_marks(source, LOAD_RUNS)
    target = scratch_path(spark, "notifications-load")
    return loads.load_in_runs(spark, source, target, NOTIFICATIONS, None, marks)


# Streams over the raw files of ``tables_dir``.
def _stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return pipelines.stream_table(spark, table_path(tables_dir, name), pipelines.SCHEMAS[name])


def stream_transactions_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = scratch_path(spark, "stream-dedup")
    pipelines.transactions_dedup(_stream(spark, tables_dir, "transactions"), root)
    return pipelines.read_parquet_sink(spark, root, TRANSACTIONS)


def stream_spend_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    sink = pipelines.spend_split(
        _stream(spark, tables_dir, "transactions"), t.users, t.country_code, scratch_path(spark, "stream-spend")
    )
    return sink.read(spark)


def stream_daily_user_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    sink = pipelines.daily_user_spend(_stream(spark, tables_dir, "transactions"), scratch_path(spark, "stream-daily"))
    return sink.read(spark)


def stream_notification_counts_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    sink = pipelines.notification_counts_hourly(
        _stream(spark, tables_dir, "notifications"), scratch_path(spark, "stream-hourly")
    )
    return sink.read(spark)


def stream_user_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    sink = pipelines.user_activity_summary(
        _stream(spark, tables_dir, "transactions"), scratch_path(spark, "stream-activity")
    )
    return sink.read(spark)


def stream_notification_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether and when each delivered notification was followed by a transaction within 24 hours."""
    sink = pipelines.notification_responses(
        _stream(spark, tables_dir, "notifications"), _stream(spark, tables_dir, "transactions"), scratch_path(spark, "stream-responses")
    )
    return sink.read(spark).drop("day")


def churn_model_holdout_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.churn_model_holdout_auc(_churn_training_rows(spark, tables_dir))


def segment_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    life = lifecycle(spark, tables_dir)
    segments = materialize(models.customer_segments_kmeans(life.engagement_zscores))
    return models.segment_profiles(
        segments, life.engagement_zscores, life.engagement_score, life.churn_labels, life.user_profile
    )


# Campaigns and backtests
BACKTEST_START = dt.date(2019, 4, 16)


def winback_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audience is published as a table, replaced whole by each run."""
    life = lifecycle(spark, tables_dir)
    current = history.apply_user_changes(life.tables.users, life.tables.user_changes)
    root = scratch_path(spark, "winback")
    publish.publish(spark, root, {"audience": campaigns.winback_audience(current, life.churn_labels, life.engagement_score)})
    return publish.read_published(spark, root, "audience")


def churn_label_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return campaigns.churn_label_accuracy(products.churn_label_history(t.users, t.transactions, t.notifications), t.transactions)


def engagement_score_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores come only from rows before the start, so nothing later can move a customer."""
    t = Tables(spark, tables_dir)
    known = {n: getattr(t, n).where(F.col("created_date") < F.lit(BACKTEST_START)) for n in ("users", "transactions", "notifications")}
    deciles = reports.score_deciles(Lifecycle(t.replace(**known)).engagement_score)
    return campaigns.engagement_score_backtest(deciles, t.transactions, BACKTEST_START)


def spend_around_tier_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return campaigns.spend_around_tier_change(history.user_settings_history(t.users, t.user_changes), t.users, t.transactions)


def _silence_warnings(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Warnings for the snapshot date and a backtest date, published beside the backtest's errors."""
    t = Tables(spark, tables_dir)
    days = materialize(inactivity.active_days(t.transactions), "active-days")
    root = scratch_path(spark, "inactivity")
    publish.publish(spark, root, {"warnings": inactivity.silence_warnings(days, t.users, [SNAPSHOT_DATE, BACKTEST_START])})
    warnings = publish.read_published(spark, root, "warnings")
    publish.publish(spark, root, {"errors": inactivity.warning_errors(warnings, days, [BACKTEST_START])})
    return warnings, publish.read_published(spark, root, "errors")


def inactivity_early_warning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each active customer's chance of completing no transaction in the next 30 days."""
    return _silence_warnings(spark, tables_dir)[0]


def inactivity_warning_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the warnings of the backtest date came true, beside one chance for everyone."""
    return _silence_warnings(spark, tables_dir)[1]


FEATURE_CUTOFFS = products.month_starts(dt.date(2018, 2, 1), dt.date(2019, 4, 1))


def churn_feature_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return churn_features.churn_feature_history(t.users, t.transactions, t.notifications, t.user_changes, FEATURE_CUTOFFS)


def month_end_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return month_close.month_end_completeness(Tables(spark, tables_dir).transactions)


def monthly_spend_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return month_close.monthly_spend_bridge(Tables(spark, tables_dir).transactions)


def product_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes the products and checks them; a control that doesn't match fails the run."""
    t, root = Tables(spark, tables_dir), scratch_path(spark, "reconciliation")
    refresh.lifecycle_refresh(spark, t, root)
    return refresh.product_reconciliation(spark, t, root)
