"""Small pieces shared by the text operators.

Every operator reads only the columns that it names (``doc_id`` and ``text`` for
most) and returns columns of its own, so further columns of the input, whatever
their names, never clash with its results.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The ASCII white space characters: space, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


@contextmanager
def small_batches(spark: SparkSession, rows: int) -> Iterator[None]:
    """Jobs that run inside hand at most ``rows`` rows at once to Python functions.

    Spark holds a batch outside its heap and Python holds it again, so with several
    whole texts in a row the usual ten thousand rows take hundreds of megabytes.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, str(rows))
    try:
        yield
    finally:
        spark.conf.set(setting, usual)


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def row_key() -> Column:
    """Identifies a row by id and text, so rows that share an id or have none stay apart.

    A struct compares its NULL fields as equal, so rows without an id join too.
    Rows equal in both get equal results, which is what a repeated row should have.
    """
    return F.struct(F.col("doc_id"), F.xxhash64(text_or_empty()).alias("text_hash"))


def ascii_lower(text: Column) -> Column:
    """Lower-cases A-Z only; other letters stay as they are."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
