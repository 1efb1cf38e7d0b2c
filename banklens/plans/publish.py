"""Publishing tables whole: versioned folders made visible by one manifest write.

Every write goes to a fresh folder that nobody reads yet; a small manifest file,
written last, names the folders that make up the current state. Manifests are
numbered and never overwritten, and readers take the newest complete one. So a run
that stops before or while it writes its manifest leaves the previous state in
force, and readers never see a partial, doubled or mixed set of tables. Nothing is deleted:
earlier versions stay readable until an operator's retention job removes them.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from banklens.sources.storage import list_names, read_record, write_text

MANIFESTS = "_manifests"


def new_version(root: str, name: str) -> str:
    """A fresh, unused folder for one version of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}/v-{uuid.uuid4().hex}"


def write_version(df: DataFrame, root: str, name: str) -> str:
    """Write ``df`` into a new version folder of ``name`` and return the folder."""
    path = new_version(root, name)
    df.write.mode("errorifexists").parquet(path)
    return path


def read_manifest(spark: SparkSession, root: str) -> dict:
    """The newest complete manifest under ``root``; empty before the first."""
    folder = f"{root.rstrip('/')}/{MANIFESTS}"
    for name in sorted(list_names(spark, folder), reverse=True):
        if name.endswith(".json") and (found := read_record(spark, f"{folder}/{name}")) is not None:
            return found
    return {}


def commit_manifest(spark: SparkSession, root: str, manifest: dict) -> None:
    """Make ``manifest`` the current state of ``root`` by a new, higher-numbered file."""
    folder = f"{root.rstrip('/')}/{MANIFESTS}"
    numbers = [int(n.removesuffix(".json")) for n in list_names(spark, folder) if n.endswith(".json")]
    text = json.dumps(manifest, sort_keys=True, default=str)
    write_text(spark, f"{folder}/{max(numbers, default=-1) + 1:012d}.json", text)


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current version of table ``name`` under ``root``, whether written whole or in buckets."""
    manifest = read_manifest(spark, root)
    if name not in manifest.get("tables", {}):
        raise KeyError(f"{name} is not published under {root}")
    entry = manifest["tables"][name]
    if "buckets" not in entry:
        return spark.read.parquet(entry["path"])
    schema = StructType.fromJson(entry["schema"])
    folders = sorted(entry["buckets"].values())
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def publish(
    spark: SparkSession, root: str, tables: dict[str, DataFrame], extra: dict | None = None
) -> dict[str, int]:
    """Write every table to a new version, then switch all of them in one manifest.

    Returns the row count of each written table, counted from the written files.
    Tables not named keep their current version.
    """
    manifest = read_manifest(spark, root)
    current = dict(manifest.get("tables", {}))
    counts = {}
    for name, df in tables.items():
        path = write_version(df, root, name)
        counts[name] = spark.read.parquet(path).count()
        current[name] = {"path": path, "rows": counts[name]}
    manifest = {"tables": current, **(extra or {})}
    commit_manifest(spark, root, manifest)
    return counts


def version_folders(spark: SparkSession, root: str, name: str) -> list[str]:
    return sorted(n for n in list_names(spark, f"{root.rstrip('/')}/{name}") if n.startswith("v-"))
