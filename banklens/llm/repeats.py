"""Removing long passages that occur more than once, by suffix sorting.

Every string of ``length`` bytes (a window) that starts at two places of the corpus goes.
To bring equal windows together without sorting the corpus as a whole, each window is
assigned to its anchor: of the shorter strings inside it, the one with the lowest hash.
Equal windows have equal anchors. Neighbouring windows mostly share their anchor and stay
together as one run. Runs whose anchor occurs once are done; the others meet by anchor,
and a suffix array over their texts finds which windows occur again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from banklens.llm.common import read_table, row_key, text_or_empty
from banklens.llm.shingles import POWERS, byte_prefix_sums, mix
from banklens.llm.suffix_sort import suffix_array
from banklens.sources.storage import materialize

#: Different runs with one anchor that are sorted together; beyond, windows are counted one by one.
MAX_GROUP = 4000
#: Characters sorted at once.
_SORT_CHARS = 150_000
_BLOCK = 1 << 16

_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)


def anchor_length(length: int) -> int:
    return length * 5 // 8


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, from running minima of blocks in both directions."""
    padded = np.concatenate([values, np.full(-len(values) % width, values.max())]).reshape(-1, width)
    forward = np.minimum.accumulate(padded, 1).ravel()
    backward = np.minimum.accumulate(padded[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(backward[: len(values) - width + 1], forward[width - 1 : len(values)])


def runs_of(data: np.ndarray, length: int) -> np.ndarray:
    """Runs of neighbouring windows with one anchor: start, windows, offset of the anchor, its hash, hash of the run's text."""
    inner, windows = anchor_length(length), len(data) - length + 1
    if windows < 1:
        return np.zeros((0, 5), np.int64)
    sums = byte_prefix_sums(data, _BYTE_VALUES)
    _, down = POWERS.upto(len(sums))
    hashes = mix((sums[inner:] - sums[:-inner]) * down[: len(sums) - inner])
    width, low_bits, found = length - inner + 1, np.uint64(2 * _BLOCK - 1), []
    for first in range(0, windows, _BLOCK):
        block = hashes[first : min(first + _BLOCK, windows) + width - 1]
        # The position in the low bits makes the leftmost of equal hashes the lowest.
        lowest = _sliding_minimum((block & ~low_bits) | np.arange(len(block), dtype=np.uint64), width)
        anchors = (lowest & low_bits).astype(np.int64)
        starts = np.flatnonzero(np.diff(anchors, prepend=-1))
        sizes = np.diff(starts, append=len(anchors))
        begins, ends = first + starts, first + starts + sizes + length - 1
        texts = mix((sums[ends] - sums[begins]) * down[begins])
        at = anchors[starts]
        found.append(np.stack([begins, sizes, at - starts, block[at].view(np.int64), texts.view(np.int64)], 1))
    return np.concatenate(found)


def _find_runs(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                runs = [runs_of(np.frombuffer(text.as_py().encode(), np.uint8), length) for text in part["text"]]
                rows = part["row"].take(pa.array(np.repeat(np.arange(len(runs)), [len(r) for r in runs])))
                start, windows, offset, anchor, text = np.concatenate(runs).T
                columns = [rows, *(pa.array(c.astype(np.int32)) for c in (start, windows, offset)), pa.array(anchor), pa.array(text)]
                yield pa.RecordBatch.from_arrays(columns, ["row", "start", "windows", "offset", "anchor", "run_text"])

    return run


def _contexts(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The text of each run on both sides of its anchor."""
    inner = anchor_length(length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, runs in zip(batch["text"], batch["runs"], strict=True):
                data, rows = text.as_py().encode(), runs.as_py()
                for r in rows:
                    core = r["start"] + r.pop("offset")
                    r["before"], r["after"] = data[r["start"] : core], data[core + inner : r.pop("start") + r["windows"] + length - 1]
                yield pa.RecordBatch.from_pylist(rows, schema=_CONTEXT)

    return run


_CONTEXT = pa.schema(
    [("anchor", pa.int64()), ("run_text", pa.int64()), ("copies", pa.int64()), ("windows", pa.int32()), ("before", pa.binary()), ("after", pa.binary())]
)


def repeated_windows(runs: list[tuple[int, int, bytes, bytes]], width: int) -> list[np.ndarray]:
    """For each run (anchor, windows, text before and after it): which of its windows another run has too.

    An anchor is one character in the sorted text, so a window is any ``width`` characters.
    Windows that are equal are neighbours in the suffix array.
    """
    codes: dict[int, str] = {}
    parts = [before.decode("latin-1") + codes.setdefault(anchor, chr(256 + len(codes))) + after.decode("latin-1") for anchor, _, before, after in runs]
    text = "\0".join(parts)
    order, repeated = suffix_array(text), bytearray(len(text))
    previous, last = "", 0
    for i in order:
        window = text[i : i + width]
        if window == previous:
            repeated[last] = repeated[i] = 1
        previous, last = window, i
    flags, starts = np.frombuffer(repeated, np.uint8), np.cumsum([0, *(len(p) + 1 for p in parts)])
    return [flags[start : start + windows] for start, (_, windows, _, _) in zip(starts, runs, strict=False)]


def _sort_runs(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    width = length - anchor_length(length) + 1

    def spans(rows: list[dict]) -> pa.RecordBatch:
        found = repeated_windows([(r["anchor"], r["windows"], r["before"], r["after"]) for r in rows], width)
        out = {"anchor": [], "run_text": [], "first": [], "count": []}
        for r, flags in zip(rows, found, strict=True):
            edges = np.flatnonzero(np.diff(flags, prepend=0, append=0)) if r["copies"] == 1 else np.array([0, r["windows"]])
            for first, end in edges.reshape(-1, 2).tolist():
                for name, value in zip(out, (r["anchor"], r["run_text"], first, end - first), strict=True):
                    out[name].append(value)
        types = (pa.int64(), pa.int64(), pa.int32(), pa.int32())
        return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(out.values(), types, strict=True)], list(out))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                if size > _SORT_CHARS and row["anchor"] != rows[-1]["anchor"]:
                    yield spans(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row["before"]) + len(row["after"])
        if rows:
            yield spans(rows)

    return run


def _count_windows(runs: DataFrame, length: int) -> DataFrame:
    """Repeated windows of runs whose anchor is too common to sort: equal windows are counted by hash."""
    offset = F.length("before")
    windows = runs.select("anchor", "run_text", "copies", "before", "after", offset.alias("offset"), F.explode(F.sequence(F.lit(0), F.col("windows") - 1)).alias("first"))
    left = F.substring("before", F.col("first") + 1, F.col("offset"))
    right = F.substring("after", F.lit(1), F.lit(length - anchor_length(length)) - F.col("offset") + F.col("first"))
    keys = windows.select("anchor", "run_text", "copies", "first", F.xxhash64("anchor", left, F.lit(0), right).alias("a"), F.xxhash64(F.lit(1), right, F.lit(0), left).alias("b"))
    often = materialize(keys.groupBy("a", "b").agg(F.sum("copies").alias("n")).where("n > 1").select("a", "b"), "windows")
    return keys.join(often, ["a", "b"]).select("anchor", "run_text", "first", F.lit(1).alias("count"))


def _cut(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, repeats in zip(batch["doc_id"], batch["text"], batch["repeats"], strict=True):
                data, kept, end, removed, spans = text.as_py().encode(), [], 0, 0, 0
                for r in sorted(repeats.as_py() or [], key=lambda r: r["first"]):
                    first, to = r["first"], r["first"] + r["count"] + length - 1
                    if first > end or not spans:
                        kept.append(data[end:first])
                        spans += 1
                        end = first
                    if to > end:
                        removed, end = removed + to - end, to
                kept.append(data[end:])
                rows.append((doc_id.as_py(), len(data), removed, spans, b"".join(kept)))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)] if rows else [pa.array([], t) for t in types]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return run


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that starts at another place too.

    The other place may be in the same document, and both may overlap. All strings are
    judged on the input, so every copy of a passage goes. Returns one row per row of
    ``docs``: ``doc_id``, ``n_bytes`` of the text in UTF-8, ``n_removed``, ``n_spans``
    (maximal removed stretches) and ``kept``, the remaining bytes joined. A NULL text is
    empty. Repeated rows are copies of each other.
    """
    texts = docs.select("doc_id", row_key().alias("row"), text_or_empty().alias("text"))
    run_type = "row struct<doc_id:long,text_hash:long>, start int, windows int, offset int, anchor long, run_text long"
    runs = materialize(texts.select("row", "text").mapInArrow(_find_runs(length), run_type), "runs")
    anchors = runs.groupBy("anchor").agg(F.count("*").alias("n"), F.min("run_text").alias("low"), F.max("run_text").alias("high")).where("n > 1")
    shared = materialize(runs.join(materialize(anchors.select("anchor", F.expr("low = high").alias("same")), "anchors"), "anchor"), "shared")

    run = F.struct("row", "start", "windows", "offset").alias("run")
    different = shared.where("not same").groupBy("anchor", "run_text").agg(F.count("*").alias("copies"), F.min(run).alias("run"))
    wanted = different.groupBy("run.row").agg(F.collect_list(F.struct("anchor", "run_text", "copies", "run.start", "run.windows", "run.offset")).alias("runs"))
    context_type = "anchor long, run_text long, copies long, windows int, before binary, after binary"
    contexts = materialize(texts.join(wanted, "row").select("text", "runs").mapInArrow(_contexts(length), context_type), "contexts")
    common = materialize(contexts.groupBy("anchor").count().where(F.col("count") > MAX_GROUP).select("anchor"), "common")
    few = contexts.join(common, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor")
    found = few.mapInArrow(_sort_runs(length), "anchor long, run_text long, first int, count int")
    found = materialize(found.unionByName(_count_windows(contexts.join(common, "anchor"), length)), "found")

    whole = shared.where("same").select("row", F.col("start").alias("first"), F.col("windows").alias("count"))
    part = shared.where("not same").join(found, ["anchor", "run_text"]).select("row", (F.col("start") + F.col("first")).alias("first"), "count")
    repeats = whole.unionByName(part).groupBy("row").agg(F.collect_list(F.struct("first", "count")).alias("repeats"))
    return texts.join(repeats, "row", "left").select("doc_id", "text", "repeats").mapInArrow(
        _cut(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 400 bytes or more that occur again."""
    cut = remove_repeats(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
