"""Plan shape: no Python in the hot path, pushed-down filters, no global sort."""

import pytest

from banklens.operators import churn, engagement, timeline
from banklens.operators.inputs import build_timeline
from banklens.plans import jobs, products
from banklens.sources.schemas import Tables
from banklens.sources.storage import materialize


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["spend_split", "user_profile", "churn_threshold", "churn_labels", "engagement_kpis", "timeline_transitions"],
)
def test_products_stay_in_the_jvm(spark, small_dir, name):
    plan = physical(getattr(jobs, name)(spark, small_dir))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan
    assert "SinglePartition" not in plan


def test_completed_filter_reaches_the_scan(spark, small_dir):
    plan = jobs.monthly_active_users(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(transactions_state), EqualTo(transactions_state,COMPLETED)]" in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = physical(jobs.spend_split(spark, small_dir))
    assert "ReadSchema: struct<user_id:bigint,transactions_state:string,amount_usd:decimal(18,2),ea_merchant_country:string>" in plan


def test_lookup_is_broadcast(spark, small_dir):
    assert "BroadcastHashJoin" in physical(jobs.cross_border_transactions(spark, small_dir))


def _all_jobs():
    import inspect

    from banklens.plans import reference_sql

    # Jobs with reference SQL get the same plan check in the SQL comparison tests.
    covered = set(reference_sql.all_sql())
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name != "lifecycle"
        and name not in covered
    )


@pytest.mark.parametrize("name", _all_jobs())
def test_no_pairwise_joins_or_python_rows(spark, small_dir, name):
    plan = physical(getattr(jobs, name)(spark, small_dir))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert node not in plan


def test_copies_for_each_cutoff_are_not_broadcast(spark, small_dir):
    """However few customers there are: their copies are many more than Spark expects."""
    t = Tables(spark, small_dir)
    plan = physical(products.churn_label_history(t.users, t.transactions, t.notifications))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_gaps_of_each_cutoff_keep_their_partitions(spark, small_dir):
    """Merged by size, they would put very many short rows into one task's memory."""
    t = Tables(spark, small_dir)
    plan = physical(products.churn_label_history(t.users, t.transactions, t.notifications))
    assert "REPARTITION_BY_NUM" in plan


def test_predecessors_need_one_shuffle_of_all_instants(spark, small_dir):
    t = Tables(spark, small_dir)
    instants = materialize(timeline.event_instants(build_timeline(t.users, t.transactions, t.notifications)))
    usual = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # reuse shows in the plan before it runs
    try:
        linked = timeline.link_instants(instants, ranked=False)
        plan = physical(timeline.label_counts(linked, (timeline.CONSECUTIVE_NOTIF,)))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", usual)
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan and "Join" not in plan
    ranked = timeline.link_instants(instants, bucket_minutes=60).drop("event_rank")
    assert linked.exceptAll(ranked).count() == ranked.exceptAll(linked).count() == 0


def test_both_orderings_need_one_shuffle_of_all_events(spark, small_dir):
    t = Tables(spark, small_dir)
    events = build_timeline(t.users, t.transactions, t.notifications)
    usual = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        both = engagement.gaps_and_responses(timeline.follow_instants(events))
        plan = physical(both)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", usual)
    assert plan.count("FileScan") == 3 and "ReusedExchange" in plan and "Join" not in plan
    threshold = churn.churn_threshold(events.where("reason is null"))
    apart = engagement.notification_response_metrics(events, threshold)
    together = engagement.response_metrics_from_sums(both, churn.threshold_from_gaps(both.where("_cnt > 0")))
    assert together.exceptAll(apart).count() == apart.exceptAll(together).count() == 0


def test_labels_and_indicators_order_the_timeline_once(spark, small_dir):
    life = products.Lifecycle(Tables(spark, small_dir))
    for product in (life.churn_labels, life.engagement_kpis):
        assert "Window" not in physical(product)


def test_transitions_write_no_table_of_instants(spark, small_dir):
    """Ordering reads the events that are dealt out already; of the instants only what the join needs is shuffled."""
    t = Tables(spark, small_dir)
    plan = physical(products.Lifecycle(t).transitions)
    assert "transactions.parquet" in plan and "banklens-step" not in plan
