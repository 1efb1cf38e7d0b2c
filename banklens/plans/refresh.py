"""Jobs that publish tables: full and incremental refresh of the five products,
dated snapshots, closure erasure and source validation.

All writes go through :mod:`banklens.plans.publish` (new folders, one manifest
write) or :mod:`banklens.plans.loads` (batch folders, one commit record each),
so a stop at any point leaves the previous state readable and a rerun complete.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from banklens.operators import history, quality, scoring
from banklens.plans import loads, publish
from banklens.plans.buckets import BucketedTable, hash_bucket
from banklens.plans.products import PRODUCTS, Lifecycle
from banklens.sources.schemas import NOTIFICATIONS, SCHEMAS, TRANSACTIONS, Tables, table_path
from banklens.sources.storage import materialize

#: The tables whose rows each belong to one customer.
CUSTOMER_TABLES = ("users", "devices", "transactions", "notifications")
PRODUCT_INPUTS = ("users", "devices", "transactions", "notifications", "country_code")


def check_inputs(tables: Tables, names=PRODUCT_INPUTS) -> None:
    """Read and check every input's schema before any computing starts."""
    for name in names:
        getattr(tables, name)


def counts_frame(spark: SparkSession, counts: dict[str, int], **fixed) -> DataFrame:
    rows = [(name, *fixed.values(), int(n)) for name, n in counts.items()]
    extra = "".join(f", {k} {'date' if isinstance(v, dt.date) else 'string'}" for k, v in fixed.items())
    return spark.createDataFrame(rows, f"product string{extra}, row_count bigint")


def _use_written(life: Lifecycle, name: str, written: DataFrame) -> None:
    """Let later products read ``name`` from its files instead of computing it again."""
    shared = {"engagement_kpis": "scoring_kpis", "user_profile": "shared_profile"}
    life.__dict__[name] = life.__dict__[shared.get(name, name)] = written


def compute_products(life: Lifecycle, spark: SparkSession, root: str) -> tuple[dict[str, str], dict[str, int]]:
    """Write the five products in dependency order, each read back from its files.

    Later products read the written earlier ones, so every step runs once and a
    lost executor re-reads files instead of recomputing the chain.
    """
    versions: dict[str, str] = {}
    counts: dict[str, int] = {}
    for name in PRODUCTS:
        path = publish.write_version(life.product(name), root, name)
        written = spark.read.parquet(path)
        _use_written(life, name, written)
        versions[name] = path
        counts[name] = written.count()
    return versions, counts


def lifecycle_refresh(
    spark: SparkSession, tables: Tables, root: str, extra_manifest: dict | None = None, **params
) -> DataFrame:
    """Full run from raw tables to the five products, published together."""
    check_inputs(tables)
    life = Lifecycle(tables, **params)
    versions, counts = compute_products(life, spark, root)
    manifest = publish.read_manifest(spark, root)
    current = dict(manifest.get("tables", {}))
    for name, path in versions.items():
        current[name] = {"path": path, "rows": counts[name]}
    publish.commit_manifest(spark, root, {**manifest, "tables": current, **(extra_manifest or {})})
    return counts_frame(spark, counts)


def lifecycle_incremental_refresh(
    spark: SparkSession,
    tables: Tables,
    root: str,
    marks: list[dt.datetime],
    **params,
) -> DataFrame:
    """Keep the products current as transactions and notifications arrive.

    Each run appends the newly arrived raw rows (exactly once, repeats kept) to the loaded
    copies under ``root`` and recomputes the customers they belong to, with those whose own
    row or devices changed. The products are cut into buckets of customers; only buckets
    with such customers are rewritten. Scores compare each customer with all others, so they
    are computed for everyone, from the published indicators rather than from raw rows.
    The arrival mark and all products switch in one manifest.
    """
    check_inputs(tables)
    targets = {"transactions": TRANSACTIONS, "notifications": NOTIFICATIONS}
    targets = {name: (f"{root.rstrip('/')}/loaded/{name}", schema) for name, schema in targets.items()}
    for mark in marks:
        published = publish.read_manifest(spark, root)
        if published and mark <= dt.datetime.fromisoformat(published["arrival_mark"]):
            continue
        for name, (target, schema) in targets.items():
            loads.load_increment(spark, getattr(tables, name), target, schema, key=None, until=mark)
        folders = {name: loads.loaded_folders(spark, target) for name, (target, _) in targets.items()}
        covered = published.get("folders", {})
        arrived = [loads.read_folders(spark, [f for f in folders[n] if f not in covered.get(n, [])], s).select("user_id") for n, (_, s) in targets.items()]
        current = tables.replace(**{name: loads.read_folders(spark, folders[name], schema) for name, (_, schema) in targets.items()})
        manifest = _refresh_customers(spark, current, root, published, arrived[0].unionByName(arrived[1]), params)
        publish.commit_manifest(spark, root, {**manifest, "arrival_mark": mark.isoformat(), "folders": folders})
    return counts_frame(spark, {p: publish.read_published(spark, root, p).count() for p in PRODUCTS})


def _customer_rows(tables: Tables) -> DataFrame:
    """A checksum of each customer's own row and devices, to find those that changed between runs."""
    devices = tables.devices.groupBy("user_id").agg(F.sort_array(F.collect_set("devices_type")).alias("devices"))
    return tables.users.join(devices, "user_id", "left").select("user_id", F.xxhash64(*tables.users.columns, "devices").alias("checksum"))


def _refresh_customers(spark: SparkSession, tables: Tables, root: str, manifest: dict, arrived: DataFrame, params: dict) -> dict:
    """Recompute the customers in ``arrived`` and those that changed; returns the manifest to commit.

    New parameters or a changed country lookup concern everyone.
    """
    rows = materialize(_customer_rows(tables), "customer-rows")
    lookup = tables.country_code.agg(F.sum(F.xxhash64(*tables.country_code.columns).cast("decimal(38,0)"))).first()[0]
    basis = f"{lookup} {sorted(params.items())}"
    everyone = manifest.get("basis") != basis
    if everyone:
        touched, part = rows.select("user_id").unionByName(tables.transactions.select("user_id")).unionByName(tables.notifications.select("user_id")), tables
    else:
        before = publish.read_published(spark, root, "customer_rows").withColumnRenamed("checksum", "before")
        changed = rows.join(before, "user_id", "full").filter(~F.col("checksum").eqNullSafe(F.col("before")))
        touched = changed.select("user_id").unionByName(arrived)
    touched = materialize(touched.distinct(), "touched-customers")
    if not everyone:
        part = tables.replace(**{n: getattr(tables, n).join(touched, "user_id", "left_semi") for n in CUSTOMER_TABLES})

    life = Lifecycle(part, **params)
    for name in PRODUCTS[:-1]:
        computed = materialize(life.product(name), name)
        _use_written(life, name, computed)
        table = BucketedTable(root, name, computed.schema, hash_bucket(["user_id"]))
        buckets = list(table.folders(manifest)) if everyone else table.buckets_of(touched)
        kept = table.read(spark, manifest, buckets).join(touched, "user_id", "left_anti")
        manifest = table.replace(manifest, buckets, computed if everyone else kept.unionByName(computed))
    indicators, profile = (
        BucketedTable(root, name, life.product(name).schema, hash_bucket(["user_id"])).read(spark, manifest) for name in ("engagement_kpis", "user_profile")
    )
    whole = {"engagement_score": scoring.engagement_score(indicators, profile), "customer_rows": rows}
    written = {name: {"path": publish.write_version(df, root, name)} for name, df in whole.items()}
    return {**manifest, "tables": {**manifest["tables"], **written}, "basis": basis}


def product_snapshot_export(
    spark: SparkSession, tables: Tables, root: str, snapshot_date: dt.date, **params
) -> DataFrame:
    """Write dated snapshots of the five products under ``root``.

    The five products of a date become visible together, by one manifest. Earlier
    dates are never touched, and a second export of one date replaces it whole.
    """
    check_inputs(tables)
    life = Lifecycle(tables, **params)
    written = {}
    for name in PRODUCTS:
        key = _snapshot_key(name, snapshot_date)
        path = publish.write_version(life.product(name), root, key)
        product = spark.read.parquet(path)
        _use_written(life, name, product)
        written[key] = {"path": path, "rows": product.count()}
    manifest = publish.read_manifest(spark, root)
    publish.commit_manifest(spark, root, {**manifest, "tables": {**manifest.get("tables", {}), **written}})
    rows = [(name, snapshot_date, written[_snapshot_key(name, snapshot_date)]["rows"]) for name in PRODUCTS]
    return spark.createDataFrame(rows, "product string, snapshot_date date, row_count bigint")


def _snapshot_key(product: str, snapshot_date: dt.date) -> str:
    return f"product={product}/snapshot_date={snapshot_date.isoformat()}"


def read_snapshot(spark: SparkSession, root: str, product: str, snapshot_date: dt.date) -> DataFrame:
    return publish.read_published(spark, root, _snapshot_key(product, snapshot_date))


def apply_user_changes(spark: SparkSession, tables: Tables, root: str) -> DataFrame:
    """Merge the change feed into the published ``users`` table under ``root``.

    The latest change applied to each user, closures included, is published with the
    table. So a feed may be applied twice, in pieces and in any order: the latest change
    wins, and a stopped run leaves the table as it was.
    """
    changes = history.latest_changes(tables.user_changes)
    if publish.read_manifest(spark, root).get("tables"):
        applied = publish.read_published(spark, root, "applied_changes")
        changes = history.latest_changes(changes.unionByName(applied))
    changes = spark.read.parquet(publish.write_version(changes, root, "latest_changes"))
    merged = history.apply_user_changes(tables.users, changes)
    publish.publish(spark, root, {"users": merged, "applied_changes": changes})
    return publish.read_published(spark, root, "users")


def register_sources(spark: SparkSession, tables_dir: str, schema: str, names: tuple[str, ...] = PRODUCT_INPUTS) -> None:
    """Give the raw tables of a folder their names in a catalog schema."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {schema}")
    for name in names:
        spark.sql(f"CREATE OR REPLACE VIEW {schema}.{name} AS SELECT * FROM parquet.`{table_path(tables_dir, name)}`")


def publish_to_catalog(spark: SparkSession, source: str, target: str, root: str, **params) -> DataFrame:
    """Compute the five products from catalog schema ``source`` and name them in ``target``.

    All products are written under ``root`` before the first name changes, and each name
    switches to its new files at once. A missing or mistyped source stops the run before
    that. Returns one row per product and column, with its type and how many rows have a
    value.
    """
    life = Lifecycle(Tables.from_catalog(spark, source, PRODUCT_INPUTS), **params)
    versions, _ = compute_products(life, spark, root)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {target}")
    rows = []
    for name, path in versions.items():
        spark.sql(f"CREATE OR REPLACE VIEW {target}.{name} AS SELECT * FROM parquet.`{path}`")
        published = spark.table(f"{target}.{name}")
        counts = published.agg(F.count("*"), *(F.count(c) for c in published.columns)).first()
        for position, (column, data_type) in enumerate(published.dtypes, 1):
            rows.append((name, column, position, data_type, counts[0], counts[position]))
    return spark.createDataFrame(
        rows, "product string, column_name string, position int, data_type string, row_count bigint, non_null bigint"
    )


def erase_closed_accounts(spark: SparkSession, tables: Tables, root: str) -> DataFrame:
    """Remove every row of closed accounts from the four customer tables.

    The rewritten tables are published together under ``root``; when ``root``
    already holds a published state, that state is the input, so a second run
    finds the same closed users and removes nothing.
    """
    manifest = publish.read_manifest(spark, root)
    if manifest.get("tables"):
        sources = {n: publish.read_published(spark, root, n) for n in CUSTOMER_TABLES}
    else:
        sources = {n: getattr(tables, n) for n in CUSTOMER_TABLES}
    closed = history.closed_users(tables.user_changes)
    removed = history.erased_row_counts(closed, **sources)
    removed_path = publish.write_version(removed, root, "_removed")
    kept = {n: history.without_users(df, closed) for n, df in sources.items()}
    publish.publish(spark, root, kept, extra={"removed": removed_path})
    return spark.read.parquet(removed_path)


def source_validation(spark: SparkSession, tables: Tables, quarantine_root: str) -> DataFrame:
    """Count problem rows per table and issue, and quarantine rows that would be misread."""
    check_inputs(tables, tuple(SCHEMAS))
    t = tables
    publish.publish(spark, quarantine_root, {"quarantine": quality.quarantine_rows(t.transactions, t.notifications)})
    return quality.source_validation_counts(
        t.users, t.devices, t.transactions, t.notifications, t.user_changes, t.country_code
    )


class ProductMismatch(RuntimeError):
    """A published product differs from the control totals of the raw tables."""


def product_reconciliation(spark: SparkSession, tables: Tables, root: str) -> DataFrame:
    """Compare the products published under ``root`` with control totals from the raw tables.

    The products are read as published. The comparison is published too, before a
    difference stops the run.
    """
    published = {name: publish.read_published(spark, root, name) for name in PRODUCTS}
    publish.publish(spark, root, {"reconciliation": quality.reconcile(published, tables)})
    compared = publish.read_published(spark, root, "reconciliation")
    wrong = [f"{r.product} {r.control}: {r.product_value} instead of {r.source_value}" for r in compared.filter("matches = 0").collect()]
    if wrong:
        raise ProductMismatch("; ".join(sorted(wrong)))
    return compared
