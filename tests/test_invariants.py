"""Results do not depend on session time zone, partition count or input order."""

import pytest
from pyspark.sql import functions as F

from banklens.plans.products import Lifecycle
from banklens.sources.schemas import Tables
from compare import assert_same_rows


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture()
def restore_conf(spark):
    saved = {k: spark.conf.get(k) for k in ("spark.sql.session.timeZone", "spark.sql.shuffle.partitions")}
    yield
    for k, v in saved.items():
        spark.conf.set(k, v)


def test_independent_of_time_zone_partitions_and_order(spark, small_dir, restore_conf):
    base = Tables(spark, small_dir)
    first = {p: Lifecycle(base).product(p).toPandas() for p in ("churn_labels", "engagement_score")}
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    shuffled = base.replace(
        transactions=base.transactions.orderBy(F.rand(7)),
        notifications=base.notifications.repartition(5),
    )
    life = Lifecycle(shuffled)
    # Double sums may differ in the last bits with another summation order.
    for p, expected in first.items():
        assert_same_rows(life.product(p).toPandas(), expected)


def test_shares_and_score_ranges(spark, small_dir):
    life = Lifecycle(Tables(spark, small_dir))
    shares = life.spend_split.filter(F.col("ratio_national").isNotNull())
    assert shares.filter(F.abs(F.col("ratio_national") + F.col("ratio_international") - 1) > 1e-9).count() == 0
    r = life.engagement_score.agg(F.min("engagement_score"), F.max("engagement_score")).first()
    assert abs(r[0]) < 1e-9 and abs(r[1] - 100) < 1e-9
    assert life.user_profile.count() == life.user_profile.select("user_id").distinct().count()


def test_products_as_views(spark, small_dir):
    names = Lifecycle(Tables(spark, small_dir)).register_views("lc_")
    assert spark.sql(f"SELECT COUNT(*) FROM {names[0]}").first()[0] > 0


def test_elapsed_gap_mode(spark):
    import datetime as dt

    from banklens.operators.timeline import event_instants, link_instants

    # Made-up events 10:59 and 11:01 of one customer.
    ev = spark.createDataFrame(
        [(1, dt.datetime(2019, 1, 1, 10, 59), None, None), (1, dt.datetime(2019, 1, 1, 11, 1), "CARD", None)],
        "user_id long, created_date timestamp_ntz, transactions_type string, reason string",
    )
    gaps = {
        mode: [r["hours_since_last_activity"] for r in link_instants(event_instants(ev), gap_mode=mode)
               .orderBy("created_date").collect()]
        for mode in ("boundaries", "elapsed")
    }
    assert gaps == {"boundaries": [None, 1], "elapsed": [None, 0]}
