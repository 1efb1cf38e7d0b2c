"""Tokenized corpora as ORC tables: token ids in document order, read back in parallel.

Each row holds one document's ids as an integer list, which ORC stores run-length
encoded. Rows ascend by ``doc_id`` across the files, and every stripe has row indexes
and a Bloom filter on ``doc_id``, so a reader that wants a few documents skips almost
all stripes by their metadata.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Callable, Iterator
from string import punctuation
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from banklens.llm.common import read_table, text_or_empty
from banklens.sources.storage import scratch_path

#: Words whose ids a worker remembers; at the bound only those that are used again stay.
REMEMBERED_WORDS = 400_000

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.stripe.size": str(64 << 20),
}


def _packed(ids: list[int]) -> bytes:
    """Ids as 32-bit integers; every platform that Spark runs on is little-endian."""
    return array("I", ids).tobytes()


def _byte_symbols() -> dict[int, str]:
    """The character that stands for each byte of a non-ASCII letter in byte-level vocabularies."""
    from tokenizers.pre_tokenizers import ByteLevel

    level, symbols = ByteLevel(add_prefix_space=False, use_regex=False), {}
    for char in map(chr, (*range(0x80, 0x800), *range(0x1000, 0xE000, 0x1000), 0x800, 0xE000, 0xF000, 0x10000, 0x40000, 0x80000, 0xC0000, 0x100000)):
        symbols |= zip(char.encode(), level.pre_tokenize_str(char)[0][0], strict=True)
    return symbols


class WordTokenizer(dict):
    """Token ids of texts for a vocabulary that drops white space and case.

    With such a vocabulary a text's ids are those of its words in turn, and words
    repeat, so each is encoded once and then looked up. Keys are words as UTF-8 bytes
    with A-Z lower-cased, values their ids as little-endian 32-bit integers.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        super().__init__()
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._older: dict[bytes, bytes] = {}
        self._symbols = _byte_symbols()

    def _ids(self, text: str) -> bytes:
        return _packed(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _word_ids(self, word: bytes) -> bytes:
        text = word.decode()
        stem = text.rstrip(punctuation)
        if len(stem) < len(text) and stem[-1:].lower().isalnum():  # punctuation behind a letter or digit is a token run of its own
            end = len(stem) - len(text)
            return self[word[:end]] + self[word[end:]]
        if text.isalpha() and text == text.lower() and is_normalized("NFC", text):  # nothing to normalise or split
            return _packed([t.id for t in self._tokenizer.model.tokenize(word.decode("latin-1").translate(self._symbols))])
        return self._ids(text)

    def __missing__(self, word: bytes) -> bytes:
        ids = self._older.get(word) or self._word_ids(word)
        if len(self) >= REMEMBERED_WORDS:
            self._older = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if "<|" in text:  # may spell a special token, which is told apart by case
            return self._ids(text)
        return b"".join(map(self.__getitem__, text.encode().lower().split()))


_tokenizers: dict[str, WordTokenizer] = {}


def _tokenize(tokenizer_file: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_file not in _tokenizers:
            _tokenizers[tokenizer_file] = WordTokenizer(tokenizer_file)
        words = _tokenizers[tokenizer_file]
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                ids = [words.encode(text.as_py()) + end for text in part["text"]]
                offsets = np.cumsum([0, *map(len, ids)]) // 4
                values = pa.Array.from_buffers(pa.int32(), int(offsets[-1]), [None, pa.py_buffer(b"".join(ids))])
                tokens = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
                yield pa.RecordBatch.from_arrays([part["doc_id"], tokens], ["doc_id", "ids"])

    return run


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, order: tuple[str, ...] = ("doc_id",)) -> None:
    """Tokenize every text and write the ids as an ORC table to the new folder ``path``.

    ``end_id`` closes each document. ``order`` names the columns whose ascending order
    the table keeps, over all files. A NULL or empty text has only the end id; rows that
    share an id are written one after the other, rows without an id first. The column
    ``row_id`` ascends in file order: the number of the file's task, then the row in it.

    Texts are dealt out by range before they are tokenized, so the shuffle carries
    plain text and each task tokenizes, encodes and writes its own range.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"), F.struct(*order).alias("order"))
    dealt = texts.repartitionByRange("order").sortWithinPartitions("order", "text")
    tokens = dealt.select("doc_id", "text").mapInArrow(_tokenize(tokenizer_file, end_id), "doc_id long, ids array<int>")
    tokens.select(F.monotonically_increasing_id().alias("row_id"), "doc_id", "ids").write.options(**ORC_OPTIONS).orc(path)


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch["ids"]
        offsets = lists.offsets.to_numpy()
        ids = memoryview(np.ascontiguousarray(lists.values.to_numpy(zero_copy_only=False).astype("<u4"))).cast("B")
        crc = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        columns = [batch["row_id"], batch["doc_id"], pa.array(np.diff(offsets), pa.int64()), pa.array(crc, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["row_id", "doc_id", "n_tokens", "ids_crc32"])


def document_offsets(tokens: DataFrame) -> DataFrame:
    """Where each document lies in the token stream of a table from :func:`write_tokens`.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32`` (of the ids as little-endian 32-bit integers). Only counts are
    shuffled: running sums within each file, then over the totals of the files.
    """
    counts = tokens.mapInArrow(_checksums, "row_id long, doc_id long, n_tokens long, ids_crc32 long")
    counts = counts.withColumn("file", F.shiftright("row_id", 33))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    totals = tokens.groupBy(F.shiftright("row_id", 33).alias("file")).agg(F.sum(F.size("ids")).alias("n"))
    starts = totals.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("file_start"))
    within = Window.partitionBy("file").orderBy("row_id").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("file_start") + F.coalesce(F.sum("n_tokens").over(within), F.lit(0))
    return counts.join(starts, "file").select("doc_id", start.alias("start"), "n_tokens", "ids_crc32")


def read_documents(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """The rows of a few documents; stripes that cannot hold them are skipped by their metadata."""
    return spark.read.orc(path).where(F.col("doc_id").isin(doc_ids))


def corpus_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokenize all documents, write them, and return each one's place and checksum as read back."""
    path = scratch_path(spark, "tokens")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_tokens(read_table(spark, tables_dir, "documents"), path, vocabulary, end_id=1)
    return document_offsets(spark.read.orc(path))
