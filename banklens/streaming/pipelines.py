"""Structured Streaming versions of the spend and activity products.

Each pipeline takes a streaming DataFrame of raw rows (any file, Kafka or table
source with the declared schema), static lookup tables where needed, and a work
folder holding its checkpoint and sink. ``run`` drives a pipeline to the end of
the available input (``availableNow``), so a scheduled job, a restart after a
stop and a continuous deployment share one code path: the checkpoint records the
consumed input and the operator state, and the sinks below are exactly-once.

Two sink kinds are used:

* Spark's Parquet file sink (append): its own commit log makes each micro-batch
  visible once, so replays after a restart never double rows.
* :class:`UpsertSink` (``foreachBatch``): merges a micro-batch of updated keyed
  rows into a published table and records the batch id with it; a replayed batch
  id is skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from banklens.functions.dates import hour_start
from banklens.functions.numeric import ratio
from banklens.operators.engagement import first_responses
from banklens.operators.spend import completed, country_lookup, spend_shares, tag_summed_spend
from banklens.plans import publish
from banklens.plans.buckets import BucketedTable, hash_bucket
from banklens.plans.buckets import upsert as upsert_rows
from banklens.sources.schemas import NOTIFICATIONS, TRANSACTIONS
from banklens.sources.storage import is_file

#: The sinks' result, and the rows it is derived from where that is another table.
TABLE, DERIVED_FROM = "table", "rows"


def stream_table(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A file stream of Parquet rows with a declared schema; ``path`` is a file or a folder of files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):  # Spark streams folders, so take the one file of its folder
        path, _, name = path.rpartition("/")
        reader = reader.option("pathGlobFilter", name)
    return reader.parquet(path)


@dataclass
class UpsertSink:
    """Merge each micro-batch of updated keyed rows into a published table.

    ``keys`` are compared NULL-safely, so a NULL key value is its own key. The table is
    cut into buckets (by a hash of the keys, or by ``bucket``), and a micro-batch rewrites
    only those it touches. The batch id is stored in the manifest with the table; a batch id
    at or below the stored one was already applied and is skipped.

    With ``derive``, the keyed rows are kept aside and the table holds what ``derive`` makes
    of them, bucket by bucket; so it may combine only rows that ``bucket`` puts together, and
    its rows must have the columns that ``bucket`` needs.
    """

    root: str
    keys: Sequence[str]
    schema: T.StructType
    finish: Callable[[DataFrame], DataFrame] | None = None
    bucket: Column | None = None
    derive: Callable[[DataFrame], DataFrame] | None = None

    def _table(self, name: str, schema: T.StructType) -> BucketedTable:
        return BucketedTable(self.root, name, schema, hash_bucket(self.keys) if self.bucket is None else self.bucket)

    def _finished(self, batch: DataFrame) -> DataFrame:
        return self.finish(batch) if self.finish else batch

    def _result(self, spark: SparkSession) -> BucketedTable:
        rows = self._finished(spark.createDataFrame([], self.schema))
        return self._table(TABLE, (self.derive(rows) if self.derive else rows).schema)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        manifest = publish.read_manifest(spark, self.root)
        if manifest.get("batch_id", -1) >= batch_id:
            return
        updates, result = self._finished(batch), self._result(spark)
        rows = self._table(DERIVED_FROM, updates.schema) if self.derive else result
        manifest, touched = rows.merge(manifest, updates, upsert_rows(self.keys))
        if self.derive and touched:
            manifest = result.replace(manifest, touched, self.derive(rows.read(spark, manifest, touched)))
        publish.commit_manifest(spark, self.root, {**manifest, "batch_id": batch_id})

    def read(self, spark: SparkSession) -> DataFrame:
        """The merged table; without any batch so far, an empty one with its columns."""
        return self._result(spark).read(spark)


def run(query_builder) -> None:
    """Start a configured ``DataStreamWriter`` with ``availableNow`` and wait for the end."""
    query = query_builder.trigger(availableNow=True).start()
    query.awaitTermination()


def upsert(
    updates: DataFrame, root: str, keys: Sequence[str], finish: Callable[[DataFrame], DataFrame] | None = None, mode: str = "update", **options
) -> UpsertSink:
    """Run a stream of updated keyed rows into an :class:`UpsertSink` under ``root``."""
    sink = UpsertSink(_path(root, "sink"), keys, updates.schema, finish, **options)
    run(updates.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", _path(root, "checkpoint")))
    return sink


def _path(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def transactions_dedup(stream: DataFrame, root: str) -> None:
    """Each transaction id once, on first arrival, into an append-only Parquet sink."""
    deduped = stream.dropDuplicates(["transaction_id"])
    run(
        deduped.writeStream.format("parquet")
        .outputMode("append")
        .option("path", _path(root, "data"))
        .option("checkpointLocation", _path(root, "checkpoint"))
    )


def read_parquet_sink(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(_path(root, "data"))


def spend_split(stream: DataFrame, users: DataFrame, country_code: DataFrame, root: str) -> UpsertSink:
    """Per-user domestic and international spend, updated as transactions arrive.

    The stream sums each customer's spend per merchant country, which is at most one row per
    country. Home countries are joined to these sums in the sink, so no raw row meets the
    users, and a customer with very many transactions is no hot key.
    """
    known = completed(stream).join(country_lookup(country_code), F.col("ea_merchant_country") == F.col("_alpha_3"))
    sums = known.groupBy("user_id", "ea_merchant_country", "merchant_alpha_2").agg(F.sum("amount_usd").alias("amount_usd"), F.count("*").alias("rows"))
    return upsert(
        sums, root, ["user_id", "ea_merchant_country"], bucket=hash_bucket(["user_id"]),
        derive=lambda rows: spend_shares(tag_summed_spend(rows, users)),
    )


def late_after(hours: int) -> Column:
    """True when a row arrived more than ``hours`` after it was created."""
    return F.col("ingested_at") > F.col("created_date") + F.make_dt_interval(hours=F.lit(hours))


def daily_user_spend(stream: DataFrame, root: str, late_hours: int = 72) -> UpsertSink:
    """Daily completed spend per user; rows arriving over ``late_hours`` late go to a side table.

    Two queries share the source: late rows are appended to the side table, and
    on-time completed rows are deduplicated by transaction id and summed per
    (user, day).
    """
    late = late_after(late_hours)
    run(
        stream.filter(late)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", _path(root, "late", "data"))
        .option("checkpointLocation", _path(root, "late", "checkpoint"))
    )
    counted = completed(stream.filter(~late)).dropDuplicates(["transaction_id"])
    daily = counted.groupBy("user_id", F.to_date("created_date").alias("day")).agg(
        F.count(F.lit(1)).alias("completed_count"), F.sum("amount_usd").alias("completed_amount")
    )
    return upsert(daily, root, ["user_id", "day"])


def notification_counts_hourly(stream: DataFrame, root: str, late_hours: int = 24) -> UpsertSink:
    """Hourly sent and failed counts per reason and channel, late rows not counted."""
    on_time = stream.filter(~late_after(late_hours))
    counts = on_time.groupBy(hour_start(F.col("created_date")).alias("hour_start"), "reason", "channel").agg(
        F.count_if(F.col("status") == "SENT").alias("sent_count"),
        F.count_if(F.col("status") == "FAILED").alias("failed_count"),
    )
    return upsert(counts, root, ["hour_start", "reason", "channel"])


def _activity_mean(df: DataFrame) -> DataFrame:
    return df.select(
        "user_id",
        "first_action_date",
        "last_action_date",
        "nb_transactions",
        ratio(F.col("_amount_sum"), F.col("_amount_count")).alias("avg_amount_usd_completed"),
    )


def user_activity_summary(stream: DataFrame, root: str) -> UpsertSink:
    """First and last date, count and mean amount of completed transactions per user."""
    day = F.to_date("created_date")
    summary = completed(stream).groupBy("user_id").agg(
        F.min(day).alias("first_action_date"),
        F.max(day).alias("last_action_date"),
        F.count(F.lit(1)).alias("nb_transactions"),
        F.sum("amount_usd").alias("_amount_sum"),
        F.count("amount_usd").alias("_amount_count"),
    )
    return upsert(summary, root, ["user_id"], _activity_mean)


def notification_responses(notifications: DataFrame, transactions: DataFrame, root: str, late_hours: int = 72, bucket_days: int = 7) -> UpsertSink:
    """When each delivered notification was first followed by a completed transaction, if within a day.

    Both streams feed one table of customers' moments, and the responses of the days that a
    micro-batch touches are worked out anew from it. So the result depends neither on
    which stream runs ahead nor on repeated rows, and needs no watermark: whether a row is
    too late (``late_hours`` from creation to arrival) is told by the row alone.

    A transaction can answer notifications of its own day and of the day before, so it is
    kept for both. No step needs more of a customer together than one day.
    """
    counted = ~late_after(late_hours)
    day = F.to_date("created_date")
    sent = notifications.filter(counted & (F.col("status") == "SENT") & F.col("reason").isNotNull()).select("user_id", day.alias("day"), "reason", F.col("created_date").alias("at"))
    days = F.explode(F.array(day, F.date_sub(day, 1))).alias("day")
    paid = completed(transactions).filter(counted).select("user_id", days, F.lit(None).cast("string").alias("reason"), F.col("created_date").alias("at"))
    return upsert(
        sent.unionByName(paid), root, ["user_id", "day", "reason", "at"], lambda moments: moments.distinct(), mode="append",
        bucket=F.floor(F.datediff("day", F.lit("1970-01-01").cast("date")) / bucket_days), derive=first_responses,
    )


SCHEMAS = {"transactions": TRANSACTIONS, "notifications": NOTIFICATIONS}
