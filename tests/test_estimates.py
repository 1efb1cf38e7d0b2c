"""Approximate, sampled and model queries against exact or brute-force answers."""

import numpy as np
from pyspark.sql import functions as F
from banklens.plans import jobs
from banklens.sources.schemas import Tables
from compare import duckdb_on


def test_approx_distinct_users_within_bound(spark, small_dir):
    got = {str(r["month"]): r for r in jobs.approx_monthly_active_users(spark, small_dir).collect()}
    exact = duckdb_on(small_dir).execute(
        "SELECT CAST(date_trunc('month', created_date) AS DATE) AS month, COUNT(DISTINCT user_id) AS n, "
        "COUNT(*) AS c FROM transactions WHERE transactions_state = 'COMPLETED' GROUP BY 1"
    ).fetchall()
    assert len(got) == len(exact)
    for month, n, c in exact:
        row = got[str(month)]
        assert row["completed_count"] == c
        assert abs(row["approx_active_users"] - n) <= 0.05 * n


def test_quantiles_satisfy_rank_bound(spark, small_dir):
    got = jobs.approx_amount_quantiles_by_type(spark, small_dir).collect()
    con = duckdb_on(small_dir)
    for r in got:
        amounts = np.array(sorted(float(x) for (x,) in con.execute(
            "SELECT amount_usd FROM transactions WHERE transactions_state = 'COMPLETED' "
            "AND amount_usd IS NOT NULL AND transactions_type = ?", [r["transactions_type"]]
        ).fetchall()))
        n = len(amounts)
        assert r["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = np.where(np.isclose(amounts, r[col]))[0] + 1
            assert len(ranks) > 0
            assert min(abs(ranks - q * n)) <= 0.01 * n + 1


def test_top_cities_meet_thresholds(spark, small_dir):
    got = {r["ea_merchant_city"]: r["estimated_count"] for r in jobs.approx_top_merchant_cities(spark, small_dir).collect()}
    exact = dict(duckdb_on(small_dir).execute(
        "SELECT ea_merchant_city, COUNT(*) FROM transactions WHERE transactions_state = 'COMPLETED' "
        "AND ea_merchant_city IS NOT NULL GROUP BY 1"
    ).fetchall())
    total = sum(exact.values())
    for city, count in exact.items():
        if count >= 0.01 * total:
            assert city in got
        if count < 0.005 * total:
            assert city not in got
    for city, est in got.items():
        assert abs(est - exact[city]) <= 0.005 * total


def test_sample_is_about_one_percent(spark, small_dir):
    got = jobs.sampled_completed_count_by_month(spark, small_dir).agg(F.sum("sampled_rows")).first()[0]
    completed = duckdb_on(small_dir).execute(
        "SELECT COUNT(*) FROM transactions WHERE transactions_state = 'COMPLETED'").fetchone()[0]
    assert 0 < got < 0.05 * completed


def test_risk_scores_are_probabilities(spark, small_dir):
    got = jobs.churn_risk_scores(spark, small_dir).agg(F.min("churn_probability"), F.max("churn_probability")).first()
    assert 0 < got[0] <= got[1] < 1


def test_forecast_matches_brute_force(spark, small_dir):
    got = {r["user_id"]: r["forecast_amount"] for r in jobs.next_month_spend_forecast(spark, small_dir).collect()}
    rows = duckdb_on(small_dir).execute(
        "SELECT t.user_id, CAST(date_trunc('month', created_date) AS DATE) AS m, SUM(amount_usd) "
        "FROM transactions t WHERE transactions_state = 'COMPLETED' AND amount_usd IS NOT NULL "
        "AND user_id IN (SELECT user_id FROM users) GROUP BY 1, 2").fetchall()
    last = max(m for _, m, _ in rows)
    want = {}
    for uid, m, amount in rows:
        back = (last.year - m.year) * 12 + last.month - m.month
        want[uid] = want.get(uid, 0.0) + {1: 0.5, 2: 0.3, 3: 0.2}.get(back, 0.0) * float(amount)
    assert set(got) == set(want)
    assert all(abs(got[u] - want[u]) < 1e-6 for u in want)


def test_uplift_and_lifetime_value_are_well_formed(spark, small_dir):
    up = jobs.notification_uplift(spark, small_dir).collect()
    assert up and all(0 <= r["conversion_rate"] <= 1 and 0 <= r["matched"] <= r["notifications"] for r in up)
    assert all(0 <= r["baseline_rate"] <= 1 for r in up if r["matched"])
    clv = jobs.customer_lifetime_value(spark, small_dir)
    users = Tables(spark, small_dir).users.count()
    assert clv.count() == users
    assert clv.filter(F.col("lifetime_value") < 0).count() == 0


def test_segment_profiles_cover_every_point(spark, small_dir):
    prof = jobs.segment_profiles(spark, small_dir).collect()
    scored = jobs.engagement_zscores(spark, small_dir).filter(F.col("raw_score").isNotNull()).count()
    assert len(prof) == 5 and sum(r["users"] for r in prof) == scored


def test_uplift_conversions_match_brute_force(spark, small_dir):
    got = {r["reason"]: r["converted"] for r in jobs.notification_uplift(spark, small_dir).collect()}
    rows = duckdb_on(small_dir).execute(
        "SELECT n.reason, COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM transactions t WHERE t.user_id = n.user_id "
        "AND t.transactions_state = 'COMPLETED' AND t.created_date > n.created_date "
        "AND t.created_date <= n.created_date + INTERVAL 24 HOUR)) "
        "FROM notifications n WHERE n.reason IS NOT NULL AND n.user_id IN (SELECT user_id FROM users) "
        # Only notifications whose 24 hours have passed by the end of the data have an outcome.
        "AND n.created_date + INTERVAL 24 HOUR <= (SELECT MAX(created_date) FROM transactions "
        "WHERE transactions_state = 'COMPLETED' AND user_id IN (SELECT user_id FROM users)) GROUP BY 1"
    ).fetchall()
    assert got == {reason: n for reason, n in rows}
