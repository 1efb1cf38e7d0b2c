"""Loads, streams and published refreshes survive stops and reruns."""

import os
import shutil

from pyspark.sql import functions as F

from banklens.plans import loads, publish, refresh
from banklens.plans.products import PRODUCTS
from banklens.sources.schemas import NOTIFICATIONS, TRANSACTIONS, Tables
from banklens.streaming import pipelines


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_keyed_load_restart_neither_loses_nor_doubles(spark, small_dir, workdir):
    source = Tables(spark, small_dir).transactions
    target = f"{workdir}/tx"
    marks = loads.arrival_marks(source, 3)
    loads.load_increment(spark, source, target, TRANSACTIONS, "transaction_id", until=marks[0])
    # A stopped run: its batch folder is written but never committed.
    orphan = f"{target}/batches/b-stopped"
    source.limit(5).write.parquet(orphan)
    for m in marks:
        loads.load_increment(spark, source, target, TRANSACTIONS, "transaction_id", until=m)
    rerun = loads.load_increment(spark, source, target, TRANSACTIONS, "transaction_id", until=marks[-1])
    assert rerun["rows"] == 0
    result = loads.read_target(spark, target, TRANSACTIONS)
    assert same_rows(result, source.distinct())


def test_unkeyed_load_keeps_genuine_repeats(spark, small_dir, workdir):
    source = Tables(spark, small_dir).notifications
    result = loads.load_in_runs(spark, source, f"{workdir}/nt", NOTIFICATIONS, None, loads.arrival_marks(source, 5))
    assert same_rows(result, source)


def test_rows_that_share_the_committed_mark_load_once(spark, small_dir, workdir):
    source = Tables(spark, small_dir).notifications
    mark = loads.arrival_marks(source, 1)[0]
    last = source.withColumn("ingested_at", F.lit(mark).cast("timestamp_ntz")).limit(6)
    first, target = last.limit(3).unionByName(last.limit(1)), f"{workdir}/nt"
    loads.load_increment(spark, first, target, NOTIFICATIONS, None)
    more = first.unionByName(last.limit(1)).unionByName(source.limit(0))
    loads.load_increment(spark, more, target, NOTIFICATIONS, None)
    loads.load_increment(spark, more, target, NOTIFICATIONS, None)
    assert same_rows(loads.read_target(spark, target, NOTIFICATIONS), more)


def _split_files(spark, source, folder, parts):
    """Write ``source`` as ``parts`` files in arrival order (range-partitioned on ingested_at)."""
    source.repartitionByRange(parts, "ingested_at").write.parquet(folder)
    return sorted(n for n in os.listdir(folder) if n.endswith(".parquet"))


def _feed(staged, names, incoming, upto):
    for i, name in enumerate(names[:upto]):
        target = f"{incoming}/{i:03d}-{name}"
        if not os.path.exists(target):
            shutil.copy(f"{staged}/{name}", target)


def test_stream_restart_matches_batch(spark, small_dir, workdir):
    tables = Tables(spark, small_dir)
    staged = f"{workdir}/staged"
    names = _split_files(spark, tables.transactions, staged, 4)
    incoming = f"{workdir}/incoming"
    os.makedirs(incoming)
    root = f"{workdir}/stream"
    # Each pass is a restart from the checkpoint with more files arrived.
    for upto in range(1, len(names) + 1):
        _feed(staged, names, incoming, upto)
        stream = pipelines.stream_table(spark, incoming, TRANSACTIONS, max_files_per_trigger=1)
        sink = pipelines.spend_split(stream, tables.users, tables.country_code, root)
        dedup_stream = pipelines.stream_table(spark, incoming, TRANSACTIONS, max_files_per_trigger=1)
        pipelines.transactions_dedup(dedup_stream, f"{workdir}/dedup")
        daily = pipelines.daily_user_spend(
            pipelines.stream_table(spark, incoming, TRANSACTIONS, max_files_per_trigger=1), f"{workdir}/daily"
        )
        activity = pipelines.user_activity_summary(
            pipelines.stream_table(spark, incoming, TRANSACTIONS, max_files_per_trigger=1), f"{workdir}/activity"
        )
    from banklens.operators.profile import activity_summary
    from banklens.operators.spend import completed, spend_split

    assert same_rows(sink.read(spark), spend_split(tables.transactions, tables.users, tables.country_code))
    deduped = pipelines.read_parquet_sink(spark, f"{workdir}/dedup", TRANSACTIONS)
    assert same_rows(deduped, tables.transactions.distinct())
    on_time = completed(tables.transactions.distinct()).filter(~pipelines.late_after(72))
    expected_daily = on_time.groupBy("user_id", F.to_date("created_date").alias("day")).agg(
        F.count(F.lit(1)).alias("completed_count"), F.sum("amount_usd").alias("completed_amount")
    )
    assert same_rows(daily.read(spark), expected_daily)
    late = pipelines.read_parquet_sink(spark, f"{workdir}/daily/late", TRANSACTIONS)
    assert same_rows(late, tables.transactions.filter(pipelines.late_after(72)))
    assert same_rows(activity.read(spark), activity_summary(tables.transactions))


def test_hourly_notification_stream_restart(spark, small_dir, workdir):
    tables = Tables(spark, small_dir)
    staged = f"{workdir}/staged"
    names = _split_files(spark, tables.notifications, staged, 3)
    incoming = f"{workdir}/incoming"
    os.makedirs(incoming)
    for upto in range(1, len(names) + 1):
        _feed(staged, names, incoming, upto)
        sink = pipelines.notification_counts_hourly(
            pipelines.stream_table(spark, incoming, NOTIFICATIONS, max_files_per_trigger=1), f"{workdir}/hourly"
        )
    from banklens.functions.dates import hour_start

    on_time = tables.notifications.filter(~pipelines.late_after(24))
    expected = on_time.groupBy(hour_start(F.col("created_date")).alias("hour_start"), "reason", "channel").agg(
        F.count_if(F.col("status") == "SENT").alias("sent_count"),
        F.count_if(F.col("status") == "FAILED").alias("failed_count"),
    )
    assert same_rows(sink.read(spark), expected)


def test_upsert_sink_skips_replayed_batches(spark, workdir):
    first = spark.createDataFrame([(1, "a"), (None, "b")], "k int, v string")
    sink = pipelines.UpsertSink(f"{workdir}/sink", ["k"], first.schema)
    assert sink.read(spark).count() == 0
    sink(first, 0)
    sink(spark.createDataFrame([(1, "c")], "k int, v string"), 1)
    sink(spark.createDataFrame([(1, "zzz")], "k int, v string"), 1)
    got = sorted((r["k"] if r["k"] is not None else -1, r["v"]) for r in sink.read(spark).collect())
    assert got == [(-1, "b"), (1, "c")]


def test_refresh_rerun_and_stopped_run(spark, small_dir, workdir):
    tables = Tables(spark, small_dir)
    root = f"{workdir}/products"
    first = {r["product"]: r["row_count"] for r in refresh.lifecycle_refresh(spark, tables, root).collect()}
    assert set(first) == set(PRODUCTS)
    snapshot = {p: publish.read_published(spark, root, p) for p in PRODUCTS}
    # A stopped run writes a product folder but never its manifest.
    publish.write_version(snapshot["spend_split"].limit(3), root, "spend_split")
    assert publish.read_published(spark, root, "spend_split").count() == first["spend_split"]
    second = {r["product"]: r["row_count"] for r in refresh.lifecycle_refresh(spark, tables, root).collect()}
    assert first == second
    from compare import assert_same_rows

    # Doubles may differ in the last bits between runs (summation order).
    for p in PRODUCTS:
        assert_same_rows(publish.read_published(spark, root, p).toPandas(), snapshot[p].toPandas())


def test_snapshot_dates_are_kept_and_replaced_whole(spark, small_dir, workdir):
    import datetime as dt

    tables = Tables(spark, small_dir)
    root = f"{workdir}/snap"
    refresh.product_snapshot_export(spark, tables, root, dt.date(2019, 5, 1))
    refresh.product_snapshot_export(spark, tables, root, dt.date(2019, 5, 16))
    again = refresh.product_snapshot_export(spark, tables, root, dt.date(2019, 5, 16)).collect()
    for r in again:
        assert refresh.read_snapshot(spark, root, r["product"], dt.date(2019, 5, 16)).count() == r["row_count"]
        assert refresh.read_snapshot(spark, root, r["product"], dt.date(2019, 5, 1)).count() == r["row_count"]


def test_erase_twice_removes_nothing_the_second_time(spark, workdir):
    from fixtures import GOLDEN_NOTIFICATIONS, GOLDEN_TRANSACTIONS, GOLDEN_USERS, make_tables, ts

    # Made-up change feed: user 2 is closed, user 3 reopened after a closure, 9 is unknown.
    changes = [
        (1, 2, ts("2019-01-01 00:00:00"), "UPDATE", "METAL", 1, 1, 1, 5, ts("2019-01-01 00:00:00")),
        (2, 2, ts("2019-02-01 00:00:00"), "DELETE", None, None, None, None, None, ts("2019-02-01 00:00:00")),
        (2, 2, ts("2019-02-01 00:00:00"), "DELETE", None, None, None, None, None, ts("2019-02-01 00:00:00")),
        (3, 3, ts("2019-03-05 00:00:00"), "DELETE", None, None, None, None, None, ts("2019-03-05 00:00:00")),
        (4, 3, ts("2019-03-05 00:00:00"), "UPDATE", "STANDARD", 0, 0, 0, 1, ts("2019-03-06 00:00:00")),
        (5, 9, ts("2019-03-05 00:00:00"), "DELETE", None, None, None, None, None, ts("2019-03-06 00:00:00")),
    ]
    tables = make_tables(spark, GOLDEN_USERS, GOLDEN_TRANSACTIONS, GOLDEN_NOTIFICATIONS,
                         devices=[(2, "Apple"), (2, "Apple"), (3, "Android")], changes=changes)
    root = f"{workdir}/erase"
    first = {r["user_id"]: r.asDict() for r in refresh.erase_closed_accounts(spark, tables, root).collect()}
    assert set(first) == {2, 9}
    assert (first[2]["users_rows"], first[2]["devices_rows"], first[2]["transactions_rows"],
            first[2]["notifications_rows"]) == (1, 2, 1, 2)
    second = refresh.erase_closed_accounts(spark, tables, root).collect()
    assert sorted(r["user_id"] for r in second) == [2, 9]
    assert all(r[c] == 0 for r in second for c in r.asDict() if c.endswith("_rows"))
    for name in refresh.CUSTOMER_TABLES:
        kept = publish.read_published(spark, root, name)
        assert kept.filter(F.col("user_id").isin(2, 9)).count() == 0
        assert kept.filter(F.col("user_id") == 3).count() == getattr(tables, name).filter(F.col("user_id") == 3).count()


def test_schema_check_rejects_mistyped_input(spark, small_dir):
    import pytest

    from banklens.sources.schemas import SchemaMismatch

    bad = Tables(spark, small_dir).users.withColumn("user_id", F.col("user_id").cast("string"))
    with pytest.raises(SchemaMismatch):
        Tables(spark, small_dir, users=bad)


def test_incremental_refresh_equals_full_refresh(spark, small_dir, workdir):
    from compare import assert_same_rows

    tables = Tables(spark, small_dir)
    full_root, inc_root = f"{workdir}/full", f"{workdir}/incremental"
    refresh.lifecycle_refresh(spark, tables, full_root)
    marks = loads.arrival_marks(tables.transactions.unionByName(tables.notifications, allowMissingColumns=True), 3)
    refresh.lifecycle_incremental_refresh(spark, tables, inc_root, marks[:2])
    # A later run, after a stop, picks up from the committed marks.
    refresh.lifecycle_incremental_refresh(spark, tables, inc_root, marks)
    assert publish.read_manifest(spark, inc_root)["arrival_mark"] == marks[-1].isoformat()
    for p in PRODUCTS:
        assert_same_rows(
            publish.read_published(spark, inc_root, p).toPandas(),
            publish.read_published(spark, full_root, p).toPandas(),
        )


def test_refresh_leaves_untouched_customers_alone(spark, small_dir, workdir):
    """One made-up payment, a changed home country and a customer without any row left."""
    import datetime as dt

    from compare import assert_same_rows

    tables = Tables(spark, small_dir)
    mark = loads.arrival_marks(tables.transactions.unionByName(tables.notifications, allowMissingColumns=True), 1)[0]
    refresh.lifecycle_incremental_refresh(spark, tables, f"{workdir}/part", [mark])
    before = publish.read_manifest(spark, f"{workdir}/part")["tables"]

    payer, mover, leaver = [r.user_id for r in tables.users.orderBy("user_id").limit(3).collect()]
    later = mark + dt.timedelta(hours=1)
    paid = tables.transactions.limit(1).withColumns({"user_id": F.lit(payer), "transaction_id": F.lit(-1).cast("long"), "ingested_at": F.lit(later).cast("timestamp_ntz")})
    users = tables.users.where(F.col("user_id") != leaver).withColumn("country", F.when(F.col("user_id") == mover, F.lit("XK")).otherwise(F.col("country")))
    changed = tables.replace(transactions=tables.transactions.unionByName(paid.select(tables.transactions.columns)), users=users)
    refresh.lifecycle_incremental_refresh(spark, changed, f"{workdir}/part", [mark, later])
    refresh.lifecycle_refresh(spark, changed, f"{workdir}/full")
    for p in PRODUCTS:
        assert_same_rows(*(publish.read_published(spark, f"{workdir}/{r}", p).toPandas() for r in ("part", "full")))
    after = publish.read_manifest(spark, f"{workdir}/part")["tables"]
    for p in PRODUCTS[:-1]:
        rewritten = set(after[p]["buckets"].items()) - set(before[p]["buckets"].items())
        assert 1 <= len(rewritten) <= 3 < len(before[p]["buckets"])


def test_a_lost_product_row_fails_the_reconciliation(spark, small_dir, workdir):
    import pytest

    tables = Tables(spark, small_dir)
    refresh.lifecycle_refresh(spark, tables, workdir)
    assert {r.matches for r in refresh.product_reconciliation(spark, tables, workdir).collect()} == {1}
    split = publish.read_published(spark, workdir, "spend_split")
    publish.publish(spark, workdir, {"spend_split": split.where(F.col("user_id") != split.first().user_id)})
    with pytest.raises(refresh.ProductMismatch, match="spend_split global_amount.*spend_split rows"):
        refresh.product_reconciliation(spark, tables, workdir)


def _damage_next_manifest(root):
    """Leave behind what a stop while writing a manifest can leave: an empty and a half-written file."""
    folder = f"{root}/{publish.MANIFESTS}"
    last = max(int(n.removesuffix(".json")) for n in os.listdir(folder) if n.endswith(".json"))
    for number, text in ((last + 1, ""), (last + 2, '{"tables": {"users": ')):
        with open(f"{folder}/{number:012d}.json", "w") as out:
            out.write(text)


def test_stopped_manifest_write_keeps_the_previous_state(spark, workdir):
    batches = [spark.createDataFrame([(k, v)], "k int, v string") for k, v in ((1, "a"), (2, "b"))]
    sink = pipelines.UpsertSink(f"{workdir}/sink", ["k"], batches[0].schema)
    sink(batches[0], 0)
    _damage_next_manifest(f"{workdir}/sink")
    assert sink.read(spark).count() == 1
    sink(batches[1], 1)
    assert sorted(r["k"] for r in sink.read(spark).collect()) == [1, 2]


def test_streams_read_files_folders_and_empty_tables(spark, small_dir, workdir):
    from banklens.plans import jobs

    tables = Tables(spark, small_dir)
    for kind in ("folder", "empty"):
        for name in ("users", "country_code", "transactions", "notifications"):
            df = getattr(tables, name)
            (df.limit(0) if kind == "empty" else df.repartition(3)).write.parquet(f"{workdir}/{kind}/{name}.parquet")
    for job in (jobs.stream_spend_split, jobs.stream_transactions_dedup, jobs.stream_daily_user_spend,
                jobs.stream_notification_counts_hourly, jobs.stream_user_activity_summary):
        one_file = job(spark, small_dir)
        assert one_file.count() > 0
        assert same_rows(job(spark, f"{workdir}/folder"), one_file)
        nothing = job(spark, f"{workdir}/empty")
        assert nothing.count() == 0 and nothing.columns == one_file.columns


def test_user_changes_merge_in_pieces_in_any_order(spark, small_dir, workdir):
    from banklens.operators import history

    tables = Tables(spark, small_dir)
    whole = history.apply_user_changes(tables.users, tables.user_changes)
    late_first = [tables.user_changes.where(f"change_id % 3 = {i}") for i in (2, 0, 1)]
    for piece in [*late_first, late_first[0]]:
        merged = refresh.apply_user_changes(spark, tables.replace(user_changes=piece), f"{workdir}/users")
        _damage_next_manifest(f"{workdir}/users")
    assert same_rows(merged, whole)


def test_catalog_names_serve_whole_products_or_stay(spark, small_dir, workdir):
    import pytest

    refresh.register_sources(spark, small_dir, "raw_test")
    described = refresh.publish_to_catalog(spark, "raw_test", "products_test", f"{workdir}/a").collect()
    assert len(described) == 57
    split = spark.table("products_test.spend_split")
    before = split.count()
    assert {r["row_count"] for r in described if r["product"] == "spend_split"} == {before}
    spark.sql("DROP VIEW raw_test.devices")
    with pytest.raises(Exception, match="devices"):
        refresh.publish_to_catalog(spark, "raw_test", "products_test", f"{workdir}/b")
    assert spark.table("products_test.spend_split").count() == before
