"""Incremental loading of arriving rows into a target table, exactly once.

The target is a folder of batch folders plus a commit log, whose newest record names all
of them. So neither the log that a run reads nor its plan grows with the number of runs. A run:

1. reads the last committed arrival mark from the log;
2. takes the source rows with ``mark < ingested_at <= new mark``, and those at the
   committed mark itself that were not there in the last run, and checks the batch
   against the declared schema;
3. for a keyed table, drops keys already loaded (and repeats within the batch), for
   which it reads only what was created since the batch's oldest row; an unkeyed table
   appends every row, genuine repeats included;
4. writes the batch to a fresh folder, then writes the commit record naming the
   folder and the new mark. Only committed folders are ever read.

A run that stops before its commit leaves an unreferenced folder; the next run
starts again from the last committed mark, so no row is lost or doubled. A rerun
after a commit finds nothing new.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from banklens.functions.dates import ntz_literal
from banklens.sources.schemas import check_schema
from banklens.sources.storage import list_names, read_record, write_text

COMMITS = "_commits"
MARK_COLUMN = "ingested_at"


def _last_commit(spark: SparkSession, target: str) -> tuple[int, dict]:
    """Number for the next record, and the newest complete one."""
    folder = f"{target.rstrip('/')}/{COMMITS}"
    names = sorted((n for n in list_names(spark, folder) if n.endswith(".json")), reverse=True)
    found = next((r for n in names if (r := read_record(spark, f"{folder}/{n}")) is not None), {})
    return (int(names[0].removesuffix(".json")) + 1 if names else 0), found


def committed_mark(spark: SparkSession, target: str) -> dt.datetime | None:
    """The arrival mark up to which rows are loaded, or None before the first run."""
    record = _last_commit(spark, target)[1]
    return dt.datetime.fromisoformat(record["mark"]) if record else None


def loaded_folders(spark: SparkSession, target: str) -> list[str]:
    """The folders of all committed batches that have rows, oldest first."""
    return _last_commit(spark, target)[1].get("folders", [])


def read_folders(spark: SparkSession, folders: list[str], schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_target(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """Every committed batch of the target, in one scan."""
    return read_folders(spark, loaded_folders(spark, target), schema)


def load_increment(
    spark: SparkSession,
    source: DataFrame,
    target: str,
    schema: T.StructType,
    key: str | None,
    until: dt.datetime | None = None,
) -> dict:
    """Load the rows that arrived after the committed mark, up to ``until``.

    ``until`` defaults to the latest arrival in the source. Rows with an equal ``key`` must
    be copies, so equal in ``created_date`` too. Returns the commit record (mark, folder,
    rows); a run with nothing new commits nothing.
    """
    check_schema(source, schema, "arriving batch")
    previous = committed_mark(spark, target)
    if until is None:
        until = source.select(F.max(MARK_COLUMN)).first()[0]
    if until is None or (previous is not None and until < previous):
        return {"mark": str(previous), "path": None, "rows": 0}
    mark = F.col(MARK_COLUMN)
    batch = source.filter(mark <= ntz_literal(until))
    batch = batch.select(*[f.name for f in schema.fields])
    if previous is not None:
        at_mark = mark == ntz_literal(previous)
        late = batch.filter(at_mark).exceptAll(read_target(spark, target, schema).filter(at_mark))
        batch = batch.filter(mark > ntz_literal(previous)).unionByName(late)
    if key is not None:
        oldest = batch.select(F.min("created_date")).first()[0]
        loaded = read_target(spark, target, schema)
        loaded = loaded.filter(F.col("created_date") >= ntz_literal(oldest)) if oldest else loaded.limit(0)
        batch = batch.dropDuplicates([key]).join(loaded.select(key), key, "left_anti")
    seq, last = _last_commit(spark, target)
    path = f"{target.rstrip('/')}/batches/b-{seq:06d}-{uuid.uuid4().hex}"
    batch.write.mode("errorifexists").parquet(path)
    rows = spark.read.parquet(path).count()
    if rows == 0 and until == previous:
        return {"mark": str(previous), "path": None, "rows": 0}
    folders = [*last.get("folders", []), *([path] if rows else [])]
    record = {"mark": until.isoformat(), "path": path, "rows": rows, "folders": folders}
    write_text(spark, f"{target.rstrip('/')}/{COMMITS}/{seq:06d}.json", json.dumps(record))
    return record


def arrival_marks(source: DataFrame, runs: int) -> list[dt.datetime]:
    """``runs`` evenly spaced arrival marks from the first to the last arrival."""
    lo, hi = source.select(F.min(MARK_COLUMN), F.max(MARK_COLUMN)).first()
    if lo is None:
        return []
    step = (hi - lo) / runs
    return [lo + step * (i + 1) for i in range(runs - 1)] + [hi]


def load_in_runs(
    spark: SparkSession,
    source: DataFrame,
    target: str,
    schema: T.StructType,
    key: str | None,
    marks: list[dt.datetime],
) -> DataFrame:
    """Run :func:`load_increment` once per mark and return the target afterwards."""
    for m in marks:
        load_increment(spark, source, target, schema, key, until=m)
    return read_target(spark, target, schema)
