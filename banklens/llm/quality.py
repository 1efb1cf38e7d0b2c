"""Text quality by compression: good text compresses better with a dictionary built
from good text, bad text with one built from bad text."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from banklens.llm.common import read_table
from banklens.llm.training import Logistic, held_out, labelled_sample

#: Labelled documents of each class that the model learns from: half for the dictionaries, half to calibrate.
SAMPLE_DOCUMENTS = 6000
#: Pieces of text that each dictionary is built from.
SAMPLE_PIECES = 8000
#: Texts are compressed in pieces, so that the dictionary, not the text before, decides the size.
PIECE = 512
DICTIONARY_BYTES = 112_640
ACCEPTED = 0.7


def build_dictionary(pieces: list[str]) -> bytes:
    """A Zstandard dictionary of what recurs in ``pieces``; of few pieces, the pieces themselves."""
    samples = [p.encode() for p in pieces]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=100, d=8).as_bytes()
    except zstandard.ZstdError:  # too little text to find what recurs
        return b"".join(samples)[:DICTIONARY_BYTES]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=3)
    return zstandard.ZstdCompressor(dict_data=data, write_content_size=False)


def _features(text: str, bad: zstandard.ZstdCompressor, good: zstandard.ZstdCompressor) -> list[float]:
    """The normalised difference of both compressed sizes, the size itself, and the text's length."""
    data = text.encode()
    pieces = [data[i : i + PIECE] for i in range(0, len(data), PIECE)] or [b""]
    with_bad, with_good = (sum(len(c.compress(p)) for p in pieces) for c in (bad, good))
    difference = (with_bad - with_good) / (with_bad + with_good)
    size = np.log((with_bad + with_good) / (2 * len(data) + 8))
    length = np.log(len(data) + 1) - 7
    return [difference, size, size * size, length, difference * length, size * length]


def _measure(dictionaries: list[bytes]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bad, good = map(_compressor, dictionaries)
        for batch in batches:
            features = [_features(text.as_py(), bad, good) for text in batch["text"]]
            yield batch.drop_columns(["text"]).append_column("features", pa.array(features, pa.list_(pa.float64())))

    return run


def undecided(text: Column) -> Column:
    """The score of every text when there is no model."""
    return F.lit(0.5)


def quality_model(docs: DataFrame, labels: DataFrame) -> Callable[[Column], Column]:
    """Learn from ``labels`` (``doc_id``, ``quality`` 0 or 1) how likely a text is good.

    Returns a function from a text column to its score, 0 to 1. A NULL text counts as
    empty and is scored like any other. Held-out rows are never learnt from. When the
    labels are too few to build and calibrate a model with both classes, it is
    :func:`undecided`.
    """
    sample = labelled_sample(docs, labels, "quality", SAMPLE_DOCUMENTS)
    pieces = sample.where("draw < 50").select("label", F.explode(F.regexp_extract_all("text", F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))).alias("piece"))
    dictionaries = [
        build_dictionary([r["piece"] for r in pieces.where(F.col("label") == label).orderBy(F.xxhash64("piece"), "piece").limit(SAMPLE_PIECES).collect()])
        for label in (0, 1)
    ]
    if not all(dictionaries):
        return undecided
    measure = _measure(dictionaries)
    rows = sample.where("draw >= 50").select("label", "weight", "text").mapInArrow(measure, "label int, weight double, features array<double>").collect()
    if len({r["label"] for r in rows}) < 2:
        return undecided
    model = Logistic(
        np.array([r["features"] for r in rows]).reshape(len(rows), 6), np.array([r["label"] for r in rows], float), np.array([r["weight"] for r in rows])
    )

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bad, good = map(_compressor, dictionaries)
        for part in texts:
            yield pd.Series(model(np.array([_features(text or "", bad, good) for text in part]).reshape(len(part), 6)))

    return score


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, whether it was held out, and whether it passes."""
    docs = read_table(spark, tables_dir, "documents")
    score = quality_model(docs, read_table(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", held_out().alias("held_out"), score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int"))
