"""Campaign audiences and backtests on hand-worked rows (made up for these tests)."""

import datetime as dt

from fixtures import ts

from banklens.operators import campaigns


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_winback_audience_needs_permission(spark):
    users = spark.createDataFrame(
        [(1, 1, 1), (2, None, 1), (3, 0, None), (4, 1, 1)],
        "user_id long, attributes_notifications_marketing_push int, attributes_notifications_marketing_email int",
    )
    labels = spark.createDataFrame([(1, 1, 90), (2, 1, 80), (3, 1, 70), (4, 0, 3), (5, 1, 9)], "user_id long, churned int, days_since_last_transaction int")
    scores = spark.createDataFrame([(1, 40.0)], "user_id long, engagement_score double")
    assert rows(campaigns.winback_audience(users, labels, scores)) == [(1, "EMAIL", 90, 40.0), (1, "PUSH", 90, 40.0), (2, "EMAIL", 80, None)]


TRANSACTIONS = "user_id long, created_date timestamp_ntz, transactions_state string, amount_usd decimal(18,2)"


def purchases(spark, *found):
    from decimal import Decimal

    return spark.createDataFrame([(u, ts(f"{at} 10:00:00"), "COMPLETED", None if a is None else Decimal(a)) for u, at, a in found], TRANSACTIONS)


def test_churn_labels_against_what_followed(spark):
    day = dt.date(2019, 2, 1)
    labels = spark.createDataFrame([(day, 1, 1, day), (day, 2, 1, day), (day, 3, 0, day), (day, 4, 0, day), (day, 5, 0, None)], "cutoff date, user_id long, churned int, churned_date date")
    later = purchases(spark, (1, "2019-02-16", 1), (1, "2019-02-17", 1), (2, "2019-02-15", 1), (3, "2019-03-17", 1), (4, "2019-03-18", 1))
    assert rows(campaigns.churn_label_accuracy(labels, later)) == [(day, 1, 1, 1, 1, 0.5, 0.5)]


def test_deciles_against_later_spend(spark):
    deciles = spark.createDataFrame([(1, 10.0, 1), (2, 20.0, 1), (3, 90.0, 10)], "user_id long, engagement_score double, decile int")
    later = purchases(spark, (1, "2019-04-16", 5), (1, "2019-05-15", 7), (2, "2019-05-16", 9), (3, "2019-04-20", None))
    assert rows(campaigns.engagement_score_backtest(deciles, later, dt.date(2019, 4, 16))) == [(1, 2, 15.0, 1, 0.5, 6.0), (10, 1, 90.0, 1, 1.0, 0.0)]


def test_spend_around_a_tier_change(spark):
    users = spark.createDataFrame([(1, ts("2019-01-01 00:00:00")), (2, ts("2019-02-25 00:00:00"))], "user_id long, created_date timestamp_ntz")
    moved = ts("2019-03-01 10:00:00")
    history = spark.createDataFrame(
        [(1, 0, ts("2019-01-01 00:00:00"), "STANDARD"), (1, 1, moved, "METAL_FREE"), (2, 0, ts("2019-02-25 00:00:00"), "STANDARD"), (2, 1, moved, "METAL")],
        "user_id long, version int, valid_from timestamp_ntz, plan string",
    )
    spend = purchases(spark, (1, "2019-01-30", 2), (1, "2019-02-27", 3), (1, "2019-03-01", 10), (1, "2019-03-31", 99), (2, "2019-03-02", 50))
    assert rows(campaigns.spend_around_tier_change(history, users, spend)) == [(1, 3, 1, 1, 5.0, 10.0)]
