"""From raw documents to training tokens: filter, deduplicate, decontaminate, mix, tokenize."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from banklens.llm import decontamination, mixing, near_duplicates, quality, tokens
from banklens.llm.common import WHITE_SPACE, read_table, text_or_empty
from banklens.sources.storage import scratch_path


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects; all stay when the labels teach it nothing."""
    score = quality.quality_model(docs, read_table(spark, tables_dir, "labels"))
    if score is quality.undecided:
        return docs
    return docs.where(score(F.col("text")) >= quality.ACCEPTED)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group that shares 80 % of its five-word shingles.

    That is the one with the lowest id; rows without an id come last. Of rows with equal id
    and text one stays. Texts are compared whatever their ids, and rows are told apart by
    their place in the files of ``docs``. Texts without words are no copies of each other.
    """
    text = text_or_empty()
    no_words = F.translate(text, WHITE_SPACE, "") == ""
    key = F.when(no_words, F.xxhash64("doc_id", text)).otherwise(F.xxhash64(text))
    place = F.struct("_metadata.file_path", "_metadata.row_index").alias("place")
    groups = near_duplicates.near_duplicates(docs.select(key.alias("doc_id"), "text")).select(F.col("doc_id").alias("key"), "component_id").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "place")).alias("first")
    by_text = docs.select("doc_id", key.alias("key"), place).groupBy("key").agg(first)
    kept = by_text.join(groups, "key").groupBy("component_id").agg(F.min("first").alias("first")).select("first.place")
    rows = docs.select(F.struct("*").alias("row"), place)  # packed, as a column of docs may have any name
    return rows.join(kept, "place", "left_semi").select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops the documents that hold a benchmark item, whatever their ids."""
    key = F.xxhash64("doc_id", text_or_empty())
    leaks = decontamination.find_leaks(docs.select(key.alias("doc_id"), "text"), read_table(spark, tables_dir, "benchmark"))
    leaks = leaks.select(F.col("doc_id").alias("key")).distinct()
    return docs.join(leaks, key == leaks["key"], "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sorts all documents so that sources follow their weights for as long as they have text.

    Each source that runs out leaves its turns to the others, so the files end with the
    largest source alone.
    """
    size = F.length("text")
    mixed = mixing.mix(docs, mixing.tempered_weights(docs, size), size)
    return mixed.orderBy("turn", "place").select("row.*")


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Writes the token ids in the order of the files in ``docs``; returns each document's place in them."""
    path = scratch_path(spark, "corpus-tokens")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokens.write_tokens(docs, path, vocabulary, end_id=1, order=("_metadata.file_name", "_metadata.row_index"))
    return tokens.document_offsets(spark.read.orc(path))


#: Name and function (spark, docs, tables_dir) of each stage; each works on what the one before it wrote.
STAGES = [
    ("quality", keep_good_text),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; every stage is written and read back."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
