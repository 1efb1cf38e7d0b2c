"""Five hand-worked customers through all five products."""

import datetime as dt

import pytest

from banklens.plans.products import Lifecycle
from fixtures import golden_tables

D = dt.date


@pytest.fixture(scope="module")
def life(spark):
    return Lifecycle(golden_tables(spark))


def by_user(df):
    return {r["user_id"]: r.asDict() for r in df.collect()}


def approx(a, b, tol=1e-5):
    if a is None or b is None:
        return a is None and b is None
    return abs(float(a) - float(b)) <= tol


def test_spend_split(life):
    got = by_user(life.spend_split)
    assert set(got) == {1, 2, 3, 5}
    expected = {1: (100, 100, 200, 0.5, 0.5), 2: (0, 20, 20, 0, 1), 3: (0, 10, 10, 0, 1), 5: (20, 20, 40, 0.5, 0.5)}
    for uid, (i, n, g, ri, rn) in expected.items():
        r = got[uid]
        assert (float(r["international_amount"]), float(r["national_amount"]), float(r["global_amount"])) == (i, n, g)
        assert approx(r["ratio_international"], ri) and approx(r["ratio_national"], rn)


def test_user_profile(life):
    got = by_user(life.user_profile)
    expected = {
        1: (78, "Silent Generation", D(2018, 1, 1), D(2018, 2, 1), D(2018, 2, 15), 1, 15, 4, 100, 1),
        2: (42, "Generation Y", D(2018, 12, 1), D(2018, 12, 15), D(2018, 12, 15), 0, 0, 1, 20, 2),
        3: (26, "Generation Z", D(2019, 3, 1), D(2019, 4, 1), D(2019, 5, 1), 31, 61, 2, 20, 1),
        4: (12, "Generation Alpha", D(2018, 6, 1), None, None, None, None, None, None, 3),
        5: (None, None, D(2018, 2, 1), D(2018, 2, 2), D(2018, 2, 12), 1, 11, 3, 13.333333, None),
    }
    for uid, (age, gen, cohort, first, last, dfirst, dlast, nb, avg, notes) in expected.items():
        r = got[uid]
        assert (r["age"], r["generation"], r["cohort"], r["first_action_date"], r["last_action_date"]) == (
            age, gen, cohort, first, last
        )
        assert (r["days_sub_first"], r["days_sub_last"], r["nb_transactions"], r["notif_count"]) == (
            dfirst, dlast, nb, notes
        )
        assert approx(r["avg_amount_usd_completed"], avg)


def test_churn_labels(life):
    got = by_user(life.churn_labels)
    expected = {
        1: (4, 3, 455, D(2018, 2, 19), 1, 19, 1),
        2: (0, 0.083333, 152, D(2018, 12, 15), 0, 1, 1),
        3: (0, 30.5, 15, D(2019, 6, 1), None, None, 0),
        4: (0, None, None, None, 0, None, 0),
        5: (1, 1, 458, D(2018, 2, 13), 0, 12, 1),
    }
    for uid, (p80, mean, since, cdate, month, day, churned) in expected.items():
        r = got[uid]
        assert approx(r["_80th_percentile"], p80) and approx(r["avg_day_between_transaction"], mean)
        assert (r["days_since_last_transaction"], r["churned_date"]) == (since, cdate)
        assert (r["month_when_churned"], r["day_when_churned"], r["churned"]) == (month, day, churned)


def test_engagement_kpis_and_score(life):
    kpis = by_user(life.engagement_kpis)
    expected = {
        1: (5, 3, 1, 0.27, 2),
        2: (1, None, 2, None, 0),
        3: (5, 5, 3, 0.03, 0),
        4: (0, None, 3, None, None),
        5: (5, None, None, 0.27, 1),
    }
    for uid, (fatigue, recept, card, freq, foreign) in expected.items():
        r = kpis[uid]
        assert (r["consecutive_notification"], r["receptive_notif_in_hours"], r["type_of_card"]) == (
            fatigue, recept, card
        )
        assert approx(r["nb_trans_life_time"], freq)
        assert r["nb_international_country"] == foreign
    score = by_user(life.engagement_score)
    for uid, value in {1: 19.616670, 2: 0.0, 3: 100.0, 4: 29.176831, 5: None}.items():
        assert approx(score[uid]["engagement_score"], value)
