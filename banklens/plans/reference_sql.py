"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state.

Each text runs over views named after the raw tables. The tests compare every
query with its text; the texts are composed from the SQL constants that sit next
to each operator.
"""

from __future__ import annotations

from banklens.operators import churn, churn_features, engagement, history, inputs, month_close, profile, quality, reports, scoring, spend, survival, timeline
from banklens.plans import products


def all_sql() -> dict[str, str]:
    prof = profile.USER_PROFILE_SQL
    threshold = churn.CHURN_THRESHOLD_SQL
    labels = churn.churn_labels_sql(threshold, prof)
    kpis = engagement.engagement_kpis_sql(
        engagement.NOTIFICATION_RESPONSE_METRICS_SQL, prof, spend.FOREIGN_COUNTRY_COUNT_SQL
    )
    score = scoring.engagement_score_sql(kpis, prof)
    return {
        "spend_split": spend.SPEND_SPLIT_SQL,
        "cross_border_transactions": spend.CROSS_BORDER_TRANSACTIONS_SQL,
        "foreign_country_count": spend.FOREIGN_COUNTRY_COUNT_SQL,
        "user_profile": prof,
        "timeline_transitions": timeline.TIMELINE_TRANSITIONS_SQL,
        "churn_threshold": threshold,
        "churn_labels": labels,
        "churn_feature_history": churn_features.CHURN_FEATURE_HISTORY_SQL,
        "month_end_completeness": month_close.MONTH_END_COMPLETENESS_SQL,
        "monthly_spend_bridge": month_close.MONTHLY_SPEND_BRIDGE_SQL,
        "product_reconciliation": quality.product_reconciliation_sql(spend.SPEND_SPLIT_SQL, prof, labels, kpis, score),
        "stream_notification_responses": engagement.NOTIFICATION_RESPONSES_SQL,
        "notification_response_metrics": engagement.NOTIFICATION_RESPONSE_METRICS_SQL,
        "engagement_kpis": kpis,
        "engagement_score": score,
        "referral_conversion_by_cohort": reports.REFERRAL_CONVERSION_BY_COHORT_SQL,
        "activation_by_cohort": reports.activation_by_cohort_sql(prof),
        "top_spenders_by_country": reports.TOP_SPENDERS_BY_COUNTRY_SQL,
        "top_merchant_countries_by_home_country": reports.TOP_MERCHANT_COUNTRIES_BY_HOME_COUNTRY_SQL,
        "declined_rate_by_merchant_country": reports.DECLINED_RATE_BY_MERCHANT_COUNTRY_SQL,
        "transaction_state_mix": reports.TRANSACTION_STATE_MIX_SQL,
        "user_monthly_spend": reports.USER_MONTHLY_SPEND_SQL,
        "rolling_30d_spend": reports.ROLLING_30D_SPEND_SQL,
        "inactivity_episodes": reports.INACTIVITY_EPISODES_SQL,
        "silent_churn_returns": reports.silent_churn_returns_sql(threshold),
        "churn_rate_by_cohort": reports.churn_rate_by_cohort_sql(labels),
        "churn_rate_by_segment": reports.churn_rate_by_segment_sql(labels, prof),
        "cohort_retention": reports.COHORT_RETENTION_SQL,
        "monthly_active_users": reports.MONTHLY_ACTIVE_USERS_SQL,
        "monthly_spend_by_merchant_country": reports.MONTHLY_SPEND_BY_MERCHANT_COUNTRY_SQL,
        "cross_border_share_by_home_country": reports.CROSS_BORDER_SHARE_BY_HOME_COUNTRY_SQL,
        "engagement_by_segment": reports.engagement_by_segment_sql(score),
        "engagement_score_deciles": reports.engagement_score_deciles_sql(score),
        "notification_reason_effectiveness": quality.NOTIFICATION_REASON_EFFECTIVENESS_SQL,
        "notification_channel_summary": reports.NOTIFICATION_CHANNEL_SUMMARY_SQL,
        "cohort_engagement_trend": reports.cohort_engagement_trend_sql(score, labels),
        "optin_engagement_summary": reports.optin_engagement_summary_sql(prof, score, labels),
        "device_mix_by_country": reports.DEVICE_MIX_BY_COUNTRY_SQL,
        "orphan_reference_report": quality.ORPHAN_REFERENCE_REPORT_SQL,
        "duplicate_delivery_report": quality.DUPLICATE_DELIVERY_REPORT_SQL,
        "transactions_before_signup": quality.TRANSACTIONS_BEFORE_SIGNUP_SQL,
        "merchant_country_code_issues": quality.MERCHANT_COUNTRY_CODE_ISSUES_SQL,
        "heavy_user_report": quality.HEAVY_USER_REPORT_SQL,
        "timeline_tie_report": quality.TIMELINE_TIE_REPORT_SQL,
        "survival_curve_by_cohort": survival.survival_curve_by_cohort_sql(labels),
        "churn_label_history": products.churn_label_history_sql(labels),
        "apply_user_changes": history.APPLY_USER_CHANGES_SQL,
        "user_settings_history": history.USER_SETTINGS_HISTORY_SQL,
        "plan_transition_counts": history.plan_transition_counts_sql(history.USER_SETTINGS_HISTORY_SQL),
        "build_timeline": inputs.BUILD_TIMELINE_SQL,
        "users_with_devices": inputs.USERS_WITH_DEVICES_SQL,
        "transactions_with_devices": inputs.TRANSACTIONS_WITH_DEVICES_SQL,
        "engagement_feature_stats": scoring.feature_stats_sql(kpis),
        "engagement_zscores": scoring.engagement_zscores_sql(kpis),
        "erase_closed_accounts": history.ERASE_CLOSED_ACCOUNTS_SQL,
        "source_validation": quality.SOURCE_VALIDATION_SQL,
        "lifecycle_refresh": product_counts_sql(spend.SPEND_SPLIT_SQL, prof, labels, kpis, score),
        "lifecycle_incremental_refresh": product_counts_sql(spend.SPEND_SPLIT_SQL, prof, labels, kpis, score),
        "product_snapshot_export": product_counts_sql(
            spend.SPEND_SPLIT_SQL, prof, labels, kpis, score, snapshot_date="2019-05-16"
        ),
        "stream_transactions_dedup": "SELECT DISTINCT * FROM transactions",
        "load_transactions_incremental": "SELECT DISTINCT * FROM transactions",
        "load_notifications_incremental": "SELECT * FROM notifications",
        "stream_spend_split": spend.SPEND_SPLIT_SQL,
        "stream_user_activity_summary": ACTIVITY_SQL,
        "stream_daily_user_spend": DAILY_SPEND_SQL,
        "stream_notification_counts_hourly": HOURLY_NOTIFICATIONS_SQL,
    }


ACTIVITY_SQL = """
SELECT user_id, MIN(CAST(created_date AS DATE)) AS first_action_date,
       MAX(CAST(created_date AS DATE)) AS last_action_date, COUNT(*) AS nb_transactions,
       CAST(SUM(amount_usd) AS DOUBLE) / COUNT(amount_usd) AS avg_amount_usd_completed
FROM transactions WHERE transactions_state = 'COMPLETED' GROUP BY 1
"""

DAILY_SPEND_SQL = """
SELECT user_id, CAST(created_date AS DATE) AS day, COUNT(*) AS completed_count, SUM(amount_usd) AS completed_amount
FROM (SELECT DISTINCT * FROM transactions)
WHERE transactions_state = 'COMPLETED' AND ingested_at <= created_date + INTERVAL 72 HOUR
GROUP BY 1, 2
"""

HOURLY_NOTIFICATIONS_SQL = """
SELECT date_trunc('hour', created_date) AS hour_start, reason, channel,
       COUNT(*) FILTER (WHERE status = 'SENT') AS sent_count,
       COUNT(*) FILTER (WHERE status = 'FAILED') AS failed_count
FROM notifications WHERE ingested_at <= created_date + INTERVAL 24 HOUR
GROUP BY 1, 2, 3
"""


def product_counts_sql(spend_sql, profile_sql, labels_sql, kpis_sql, score_sql, snapshot_date=None) -> str:
    date_col = f", DATE '{snapshot_date}' AS snapshot_date" if snapshot_date else ""
    parts = [
        f"SELECT '{name}' AS product{date_col}, COUNT(*) AS row_count FROM ({sql})"
        for name, sql in (
            ("spend_split", spend_sql),
            ("user_profile", profile_sql),
            ("churn_labels", labels_sql),
            ("engagement_kpis", kpis_sql),
            ("engagement_score", score_sql),
        )
    ]
    return " UNION ALL ".join(parts)
