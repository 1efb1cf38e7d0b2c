"""Line deduplication: lines that many documents share (menus, notices, licence
headers) are dropped everywhere, and the other lines stay in their order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from banklens.llm.common import WHITE_SPACE, ascii_lower, read_table, row_key, text_or_empty
from banklens.sources.storage import materialize


def line_key(line: Column) -> Column:
    """What makes two lines the same: the line without outer white space, A-Z lower-cased."""
    return ascii_lower(F.btrim(line, F.lit(WHITE_SPACE)))


def _hashes(key: Column) -> list[Column]:
    """128 bits as two columns, so that distinct lines keep apart in any corpus."""
    return [F.xxhash64(key).alias("hash_a"), F.xxhash64(F.lit(1), key).alias("hash_b")]


def frequent_lines(docs: DataFrame, min_documents: int) -> DataFrame:
    """Hashes of the non-empty line keys found in at least ``min_documents`` rows of ``docs``.

    Each document contributes a key once. Counts are combined before the shuffle, so
    a line that a third of the corpus shares costs one row per task.
    """
    lines = F.split(text_or_empty(), "\n", -1)
    keys = docs.select(F.explode(F.array_distinct(F.transform(lines, line_key))).alias("key"))
    return (
        keys.where(F.col("key") != "")
        .groupBy(*_hashes(F.col("key")))
        .agg(F.count("*").alias("documents"))
        .where(F.col("documents") >= min_documents)
        .select("hash_a", "hash_b")
    )


def drop_frequent_lines(docs: DataFrame, min_documents: int = 10) -> DataFrame:
    """Drop every line whose key occurs in at least ``min_documents`` documents.

    Returns one row per row of ``docs``: ``doc_id``, ``n_lines`` (before dropping),
    ``n_dropped`` and ``text`` (the other lines, joined by line feeds). A NULL or
    empty text is one empty line. Empty lines are never dropped. Every row counts as
    a document of its own, also where an id or a whole row repeats.

    Only hashes and positions of lines are shuffled for the lookup. The frequent
    lines are written first, so that the lookup joins two plain tables and adaptive
    execution can split the partition of a very common line.
    """
    frequent = materialize(frequent_lines(docs, min_documents), "frequent-lines")
    rows = docs.select("doc_id", text_or_empty().alias("text"), row_key().alias("row"))
    located = rows.select("row", F.posexplode(F.split("text", "\n", -1)).alias("position", "line"))
    dropped = (
        located.select("row", "position", *_hashes(line_key(F.col("line"))))
        .join(frequent, ["hash_a", "hash_b"])
        .groupBy("row")
        .agg(F.collect_set("position").alias("dropped"))
    )

    def without_dropped(lines: Column) -> Column:
        positions = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("dropped"))
        return F.array_join(F.transform(positions, lambda i: F.get(lines, i)), "\n")

    # The one-element array binds the split lines to a name, so they are split once.
    kept = F.transform(F.array(F.split("text", "\n", -1)), without_dropped)[0]
    return rows.join(dropped, "row", "left").select(
        "doc_id",
        (F.length("text") - F.length(F.translate("text", "\n", "")) + 1).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(kept).alias("text"),
    )


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digest of each document after dropping the lines that ten or more documents share."""
    kept = drop_frequent_lines(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
