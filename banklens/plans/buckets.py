"""Published tables cut into buckets, so that a merge rewrites only the buckets it touches.

A bucket is a folder with all rows that share the value of an expression, such as a hash
of the key or a range of days. The manifest of :mod:`banklens.plans.publish` names the
current folder of each bucket. A merge writes new folders for the buckets that its rows
fall into and leaves all others as they are, files included.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from banklens.plans import publish
from banklens.sources.storage import list_names, materialize

BUCKET = "_bucket"
#: Buckets of a table that is cut by a hash; one should hold no more than a few gigabytes.
HASH_BUCKETS = 16


def hash_bucket(keys: Sequence[str], buckets: int = HASH_BUCKETS) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets))


def upsert(keys: Sequence[str]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """A merge in which an arriving row replaces the one with equal ``keys``; NULL equals NULL."""

    def merged(current: DataFrame, arrived: DataFrame) -> DataFrame:
        key = F.struct(*keys)
        replaced = arrived.select(key.alias("_key"))
        return current.join(replaced, key == replaced["_key"], "left_anti").unionByName(arrived)

    return merged


@dataclass
class BucketedTable:
    """Table ``name`` under ``root``, cut by ``bucket``, an expression over its columns."""

    root: str
    name: str
    schema: T.StructType
    bucket: Column

    def folders(self, manifest: dict) -> dict[str, str]:
        """The current folder of each bucket."""
        return manifest.get("tables", {}).get(self.name, {}).get("buckets", {})

    def read(self, spark: SparkSession, manifest: dict | None = None, only: Sequence[str] | None = None) -> DataFrame:
        """The whole table, or the buckets in ``only``; empty before the first merge."""
        folders = self.folders(publish.read_manifest(spark, self.root) if manifest is None else manifest)
        paths = [path for bucket, path in sorted(folders.items()) if only is None or bucket in only]
        return spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema)

    def buckets_of(self, rows: DataFrame) -> list[str]:
        """The buckets that ``rows`` fall into."""
        return [r[0] for r in rows.select(self.bucket.cast("string")).distinct().collect()]

    def replace(self, manifest: dict, touched: Sequence[str], rows: DataFrame) -> dict:
        """Write ``rows`` as the new content of the ``touched`` buckets; returns the manifest to commit."""
        spark = rows.sparkSession
        path = publish.new_version(self.root, self.name)
        by_bucket = rows.select(*self.schema.names, self.bucket.cast("string").alias(BUCKET))
        by_bucket.hint("rebalance", BUCKET).write.mode("errorifexists").partitionBy(BUCKET).parquet(path)
        written = {n.removeprefix(f"{BUCKET}="): f"{path}/{n}" for n in list_names(spark, path) if n.startswith(f"{BUCKET}=")}
        kept = {bucket: folder for bucket, folder in self.folders(manifest).items() if bucket not in touched}
        return {**manifest, "tables": {**manifest.get("tables", {}), self.name: {"buckets": kept | written, "schema": self.schema.jsonValue()}}}

    def merge(
        self, manifest: dict, arrived: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> tuple[dict, list[str]]:
        """Combine the ``arrived`` rows with the current ones of the buckets they fall into.

        Returns the manifest to commit and the touched buckets. Only their names pass
        through the driver.
        """
        if not self.folders(manifest):
            manifest = self.replace(manifest, [], combine(arrived.sparkSession.createDataFrame([], self.schema), arrived))
            return manifest, list(self.folders(manifest))
        arrived = materialize(arrived.select(*self.schema.names), "arrived")
        touched = self.buckets_of(arrived)
        if not touched:
            return manifest, []
        current = self.read(arrived.sparkSession, manifest, touched)
        return self.replace(manifest, touched, combine(current, arrived)), touched
