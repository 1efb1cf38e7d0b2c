"""Band edges, rounding, hour boundaries and tie handling."""

import datetime as dt

from pyspark.sql import functions as F

from banklens.functions.bands import fatigue_points, generation, receptiveness_points
from banklens.functions.dates import elapsed_hours, hours_between
from banklens.functions.numeric import rounded_quotient_2dp
from banklens.operators.timeline import transitions
from banklens.plans.products import Lifecycle
from fixtures import make_tables


def values(spark, data, schema, expr):
    return [r[0] for r in spark.createDataFrame(data, schema).select(expr).collect()]


def test_generation_edges(spark):
    years = [(y,) for y in (1945, 1946, 1964, 1965, 1980, 1981, 1996, 1997, 2010, 2011, None)]
    got = values(spark, years, "y int", generation(F.col("y")))
    assert got == [
        "Silent Generation", "Baby-boomers", "Baby-boomers", "Generation X", "Generation X",
        "Generation Y", "Generation Y", "Generation Z", "Generation Z", "Generation Alpha", None,
    ]


def test_receptiveness_edges(spark):
    d = [(float(x),) for x in (-169, -168, -25, -24, 24, 25, 168, 169)] + [(None,)]
    got = values(spark, d, "d double", receptiveness_points(F.col("d")))
    assert got == [-5, -3, -3, 1, 1, 3, 3, 5, None]


def test_fatigue_points(spark):
    got = values(spark, [(c,) for c in (0, 1, 2, 3, 4, 9)], "c long", fatigue_points(F.col("c")))
    assert got == [5, 1, 0, -2, -5, -5]


def test_rounding_on_exact_quotient(spark):
    got = values(spark, [(29, 200), (1, 0), (3, -200), (5, None)], "n long, d int",
                 rounded_quotient_2dp(F.col("n"), F.col("d")))
    assert got == [0.15, None, -0.02, None]


def test_hour_boundaries(spark):
    rows = [(dt.datetime(2019, 1, 1, 10, 59), dt.datetime(2019, 1, 1, 11, 1))]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    r = df.select(hours_between(F.col("b"), F.col("a")), elapsed_hours(F.col("b"), F.col("a"))).first()
    assert (r[0], r[1]) == (1, 0)


def test_tie_leaves_next_event_without_predecessor(spark):
    # Made-up timeline: two events share an instant, the third follows them.
    t = make_tables(
        spark,
        [(1, 1990, "FR", "2019-01-01 00:00:00", "STANDARD")],
        [
            (1, 1, "2019-01-02 00:00:00", "CARD", "COMPLETED", 1, "FRA"),
            (2, 1, "2019-01-02 00:00:00", "CARD", "COMPLETED", 1, "FRA"),
            (3, 1, "2019-01-03 00:00:00", "CARD", "COMPLETED", 1, "FRA"),
        ],
        [(1, "2019-01-01 12:00:00", "PROMO")],
    )
    rows = transitions(Lifecycle(t).timeline).orderBy("created_date").collect()
    assert [r["event_rank"] for r in rows] == [1, 2, 3, 3, 5]
    assert [r["description"] for r in rows] == [
        "creation_of_account", "notif_after_creation", "1_transaction_after_notif",
        "1_transaction_after_notif", "transaction_after_creation",
    ]
    assert rows[-1]["prev_created_date"] is None and rows[-1]["hours_since_last_activity"] is None


def test_bucket_width_does_not_change_results(spark, small_dir):
    from banklens.sources.schemas import Tables

    tables = Tables(spark, small_dir)
    a = Lifecycle(tables, bucket_minutes=60).transitions
    b = Lifecycle(tables, bucket_minutes=7 * 24 * 60).transitions
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_zero_total_gives_null_shares(spark):
    t = make_tables(
        spark,
        [(1, 1990, "FR", "2019-01-01 00:00:00", "STANDARD")],
        [(1, 1, "2019-01-02 00:00:00", "CARD", "COMPLETED", 0, "FRA")],
        [],
    )
    r = Lifecycle(t).spend_split.first()
    assert r["ratio_international"] is None and r["ratio_national"] is None


def test_missing_user_counts_as_international(spark):
    t = make_tables(
        spark,
        [(1, 1990, "FR", "2019-01-01 00:00:00", "STANDARD")],
        [(1, 2, "2019-01-02 00:00:00", "CARD", "COMPLETED", 5, "FRA")],
        [],
    )
    r = Lifecycle(t).spend_split.first()
    assert r["user_id"] == 2 and float(r["international_amount"]) == 5.0


def test_settings_history_independent_of_bucket_width(spark, odd_dir):
    from banklens.operators.history import user_settings_history
    from banklens.sources.schemas import Tables

    t = Tables(spark, odd_dir)
    a = user_settings_history(t.users, t.user_changes, bucket_hours=1)
    b = user_settings_history(t.users, t.user_changes, bucket_hours=24 * 400)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
