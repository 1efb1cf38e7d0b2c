"""Mixing sources to target weights with proportionate-fair scheduling.

The documents of each source are cut into blocks of equal volume, and every turn takes one
block. A source is due its weight's share of each turn until it has run out; from then on
the others share its part in proportion to their weights. A block may run from the turn in
which its source is due the first bit of it and must have run when the source is due all of
it. Taking the earliest deadline first meets all deadlines, so no source is ever a whole
block ahead of or behind what it is due, however long the run.
"""

from __future__ import annotations

import heapq
from bisect import bisect_right
from collections.abc import Callable, Iterator
from fractions import Fraction
from itertools import accumulate, batched
from math import lcm

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from banklens.llm.common import read_table
from banklens.sources.storage import materialize

BLOCK_CHARS = 100_000
#: Documents that one task puts in order.
_RANGE_DOCUMENTS = 5_000
_ARROW_ROWS = 50_000


def fair_schedule(weights: dict[str, float], blocks: dict[str, int]) -> Iterator[tuple[str, int]]:
    """Source and block of every turn, earliest deadline first, until all ``blocks`` of each source have run.

    All sums are of whole numbers, so no rounding adds up over a long run.
    """
    exact = {s: Fraction(weights[s]) for s in blocks}
    unit = lcm(*(w.denominator for w in exact.values()))
    shares = {s: int(w * unit) for s, w in exact.items()}
    # A source runs out when every source has been due blocks / share times its share.
    order = sorted(blocks, key=lambda s: Fraction(blocks[s], shares[s]))
    ends = [Fraction(blocks[s], shares[s]) for s in order]
    finished = list(accumulate((blocks[s] for s in order), initial=0))
    active = [sum(shares.values()) - gone for gone in accumulate((shares[s] for s in order), initial=0)]
    passed = dict.fromkeys(blocks, 0)

    def due(source: str, block: int) -> tuple[int, int]:
        """The turn, rounded down and up, at which ``source`` is due its first ``block`` blocks."""
        share, k = shares[source], passed[source]
        if k < len(ends) and ends[k].numerator * share <= block * ends[k].denominator:
            k = passed[source] = bisect_right(ends, Fraction(block, share), k)
        turns, rest = divmod(active[k] * block, share)
        return finished[k] + turns, finished[k] + turns + bool(rest)

    waiting = [(0, source, 0, due(source, 1)) for source in sorted(blocks)]
    released: list[tuple[int, str, int, int]] = []
    for turn in range(finished[-1]):
        while waiting and waiting[0][0] <= turn:
            _, source, block, (next_release, deadline) = heapq.heappop(waiting)
            heapq.heappush(released, (deadline, source, block, next_release))
        _, source, block, next_release = heapq.heappop(released)
        yield source, block
        if block + 1 < blocks[source]:
            heapq.heappush(waiting, (next_release, source, block + 1, due(source, block + 2)))


def _turns(weights: dict[str, float], blocks: dict[str, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in batch["id"].to_pylist():
                for part in batched(fair_schedule(weights, blocks), _ARROW_ROWS):
                    sources, numbers = zip(*part, strict=True)
                    turns = range(first, first + len(part))
                    yield pa.RecordBatch.from_arrays([pa.array(sources), pa.array(numbers), pa.array(turns)], ["source", "block", "turn"])
                    first += len(part)

    return run


def mix(docs: DataFrame, weights: dict[str, float], size: Column, block_size: int = BLOCK_CHARS) -> DataFrame:
    """Put all rows of ``docs`` in an order that follows ``weights`` among the sources that have not run out.

    ``weights`` has a positive target for every source in ``docs``; a NULL source counts
    as the source ``""``. Returns ``row`` (the input row), ``source``, ``block`` (of its
    source, from 0), ``turn`` and ``place`` (start of the row in its source, in units of
    ``size``); sorting by ``turn`` and ``place`` gives the mixed order. No row is dropped
    or repeated: when a source has run out, the others share its turns. A row belongs to the
    block in which it starts. Rows of a source are shuffled by a hash of their id.

    Each source is cut into ranges of the hash, so a source with most of the rows is
    spread over many tasks; only the totals of the ranges are summed per source. One task
    deals the turns, a row for every ``block_size`` of the input, and holds one block of
    each source at a time.
    """
    source, size = F.coalesce("source", F.lit("")).alias("source"), F.coalesce(size, F.lit(0)).cast("long").alias("size")
    volumes = docs.groupBy(source).agg(F.count("*").alias("n"), F.sum(size).alias("volume")).collect()
    ranges = sum(r["n"] for r in volumes) // _RANGE_DOCUMENTS + 1
    # One more than the full blocks: rows of no size may start at the very end.
    turns = _turns(weights, {r["source"]: r["volume"] // block_size + 1 for r in volumes})
    schedule = docs.sparkSession.range(0, 1 if volumes else 0, 1, 1).mapInArrow(turns, "source string, block long, turn long")
    shuffled = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40))
    rows = docs.select(
        F.struct(*docs.columns).alias("row"), source, size, shuffled.alias("key")
    ).withColumn("range", F.floor(F.col("key") * ranges / F.lit(1 << 40)))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("source", "range").agg(F.sum("size").alias("size"))
    starts = totals.select("source", "range", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("range_start"))
    within = Window.partitionBy("source", "range").orderBy("key", "size").rowsBetween(Window.unboundedPreceding, -1)
    place = F.col("range_start") + F.coalesce("before", F.lit(0))
    placed = rows.withColumn("before", F.sum("size").over(within)).join(starts, ["source", "range"]).select("row", "source", place.alias("place"))
    blocks = placed.withColumn("block", F.floor(F.col("place") / block_size))
    timed = blocks.join(materialize(schedule, "schedule"), ["source", "block"])
    return timed.select("row", "source", "block", "turn", "place")


def tempered_weights(docs: DataFrame, size: Column, exponent: float = 0.5) -> dict[str, float]:
    """Weights between equal shares (exponent 0) and shares by volume (exponent 1)."""
    volumes = docs.groupBy(F.coalesce("source", F.lit("")).alias("source")).agg(F.sum(F.coalesce(size, F.lit(0))).alias("size"))
    return {r["source"]: max(r["size"], 1) ** exponent for r in volumes.collect()}


def mixed_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Block, turn and place of every document when sources are weighted by the square root of their volume."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", F.length("text").alias("size"))
    mixed = mix(docs, tempered_weights(docs, F.col("size")), F.col("size"))
    return mixed.select("row.doc_id", "source", "block", "turn", "place")
