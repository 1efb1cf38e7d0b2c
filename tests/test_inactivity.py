"""Silence warnings: who gets one, how good they are, and that they never look ahead."""

import datetime as dt

from conftest import data_root
from pyspark.sql import functions as F

from banklens.operators import inactivity
from banklens.plans import jobs
from banklens.sources.schemas import Tables

BACKTEST = dt.date(2019, 4, 16)
MONTH = dt.timedelta(days=30)


def test_backtest_beats_one_chance_for_all(spark):
    errors = jobs.inactivity_warning_errors(spark, f"{data_root()}/sf0.01").collect()
    assert [r.as_of for r in errors] == [BACKTEST] and errors[0].customers >= 300
    assert errors[0].squared_error <= 0.85 * errors[0].constant_error


def test_who_is_warned_and_their_error(spark, odd_dir):
    """Against plain loops over all rows, repeated and odd ones included."""
    tables = Tables(spark, odd_dir)
    warned = jobs.inactivity_early_warning(spark, odd_dir).collect()
    paid = {(r.user_id, r.created_date.date()) for r in tables.transactions.where("transactions_state = 'COMPLETED'").collect()}
    users = [(r.user_id, r.created_date.date()) for r in tables.users.collect()]
    expected = {(d, u) for d in (BACKTEST, BACKTEST + MONTH) for u, since in users if since < d and any((u, d - dt.timedelta(days=i)) in paid for i in range(1, 31))}
    assert {(r.as_of, r.user_id) for r in warned} == expected and len(warned) == len(expected)
    assert all(0 <= r.silence_probability <= 1 for r in warned)
    outcomes = [(r.silence_probability, not any((r.user_id, BACKTEST + dt.timedelta(days=i)) in paid for i in range(30))) for r in warned if r.as_of == BACKTEST]
    errors = jobs.inactivity_warning_errors(spark, odd_dir).first()
    share = sum(silent for _, silent in outcomes) / len(outcomes)
    assert abs(errors.silent_share - share) < 1e-9 and abs(errors.constant_error - share * (1 - share)) < 1e-9
    assert abs(errors.squared_error - sum((p - silent) ** 2 for p, silent in outcomes) / len(outcomes)) < 1e-9


def test_later_rows_change_nothing(spark, small_dir):
    tables = Tables(spark, small_dir)
    before = tables.transactions.where(F.col("created_date") < F.lit(BACKTEST))
    known_users = tables.users.where(F.col("created_date") < F.lit(BACKTEST))
    found = [
        sorted(map(tuple, inactivity.silence_warnings(inactivity.active_days(t), u, [BACKTEST]).collect()))
        for t, u in ((tables.transactions, tables.users), (before, known_users))
    ]
    assert len(found[0]) == len(found[1]) > 10
    assert all(a[:2] == b[:2] and abs(a[2] - b[2]) < 1e-9 for a, b in zip(*found))


def test_without_history_everyone_gets_one_chance(spark):
    """Made-up customers; nobody was ever seen falling silent."""
    days = spark.createDataFrame([(u, BACKTEST - dt.timedelta(days=3), 2) for u in (1, 2)], "user_id long, day date, n long")
    users = spark.createDataFrame([(u, dt.datetime(2019, 1, 1)) for u in (1, 2, 3)], "user_id long, created_date timestamp_ntz")
    assert sorted(map(tuple, inactivity.silence_warnings(days, users, [BACKTEST]).collect())) == [(BACKTEST, 1, 0.5), (BACKTEST, 2, 0.5)]
    assert inactivity.silence_warnings(days.limit(0), users, [BACKTEST]).count() == 0
