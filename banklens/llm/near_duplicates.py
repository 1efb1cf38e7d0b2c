"""Near-duplicate documents by MinHash with tensored banding.

Two documents are linked when their sets of word shingles overlap enough. Candidates
come from hash tables in which similar documents share a bucket. A table's key joins
one value of a left and one of a right collection of small MinHash bands, so a few
bands on each side give as many tables as there are pairs, and the hashing costs about
the square root of what separate tables would. Full shingle sets confirm every link.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from banklens.llm.common import read_table, small_batches
from banklens.llm.components import connected_components
from banklens.llm.shingles import mix, shingle_sets
from banklens.sources.storage import materialize

#: MinHash values in a band; a table's key holds two bands.
BAND_SIZE = 2

_ARROW_ROWS = 500
#: Pairs of whole texts that are handed to Python at once.
PAIRED_TEXTS = 200


def bands_per_side(percent: int, miss: float) -> int:
    """Bands that each side needs so that a pair just at the threshold shares no table with probability ``miss``."""
    return ceil(log(miss / 2) / log(1 - (percent / 100) ** BAND_SIZE)) if percent < 100 else 1


def _minima(shingles: np.ndarray, flips: np.ndarray, factors: np.ndarray) -> np.ndarray:
    lowest = np.full(len(flips), np.uint64(2**64 - 1))
    for k in range(0, len(shingles), 4096):
        lowest = np.minimum(lowest, ((shingles[k : k + 4096] ^ flips[:, None]) * factors[:, None]).min(1))
    return lowest


def _sign(n_words: int, bands: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = mix(np.arange(1, 4 * bands * BAND_SIZE + 1, dtype=np.uint64))
        flips, factors = seeds[::2], seeds[1::2] | np.uint64(1)
        weights = mix(np.arange(1001, 1001 + BAND_SIZE, dtype=np.uint64)) | np.uint64(1)
        sides = np.arange(2 * bands, dtype=np.uint64)
        for batch in batches:
            for at in range(0, batch.num_rows, _ARROW_ROWS):
                part = batch.slice(at, _ARROW_ROWS)
                sets = shingle_sets(part["text"], n_words)
                values = np.array([_minima(s, flips, factors) for s in sets]).reshape(len(sets), 2 * bands, BAND_SIZE)
                keys = mix((values * weights).sum(2) + sides).view(np.int64)
                sums = np.array([(s.sum(), mix(s).sum()) for s in sets], np.uint64).view(np.int64)
                lists = [pa.array(list(keys[:, side]), pa.list_(pa.int64())) for side in (slice(bands), slice(bands, None))]
                sizes = pa.array([len(s) for s in sets], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], sizes, pa.array(sums[:, 0]), pa.array(sums[:, 1]), *lists],
                    ["doc_id", "n_shingles", "set_a", "set_b", "left", "right"],
                )

    return run


def _similar(n_words: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _ARROW_ROWS):
                part = batch.slice(at, _ARROW_ROWS)
                linked = []
                for x, y in zip(shingle_sets(part["text_a"], n_words), shingle_sets(part["text_b"], n_words), strict=True):
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    linked.append(100 * both >= percent * (len(x) + len(y) - both))
                yield part.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return run


def _confirmed(pairs: DataFrame, texts: DataFrame, n_words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole shingle sets are similar enough, written once."""
    a, b = (texts.select(F.col("doc_id").alias(n), F.col("text").alias(f"text_{n}")) for n in "ab")
    both = pairs.join(a, "a").join(b, "b").select("a", "b", "text_a", "text_b")
    with small_batches(texts.sparkSession, PAIRED_TEXTS):
        return materialize(both.mapInArrow(_similar(n_words, percent), "a long, b long"), "similar")


def _shingle_rows(n_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _ARROW_ROWS):
                part = batch.slice(at, _ARROW_ROWS)
                sets = shingle_sets(part["text"], n_words)
                nodes = np.repeat(part["doc_id"].to_numpy(), [len(x) for x in sets])
                yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(np.concatenate(sets).view(np.int64))], ["node", "shingle"])

    return run


def _group_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each run of equal keys in sorted batches; a node that is alone with its key is left out.

    The first and last run of a batch may go on in another one, so they stay in any case.
    """
    for batch in batches:
        key = batch["key"].to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, np.int64)
        lengths = np.diff(np.append(starts, len(key)))
        stay = lengths > 1
        stay[:1] = stay[-1:] = True
        rows = batch.filter(pa.array(np.repeat(stay, lengths)))
        members = pa.StructArray.from_arrays([rows[name] for name in ("rank", "node")], ["rank", "node"])
        bounds = pa.array(np.concatenate([[0], np.cumsum(lengths[stay])]).astype(np.int32))
        yield pa.RecordBatch.from_arrays([pa.array(key[starts[stay]]), pa.ListArray.from_arrays(bounds, members)], ["key", "members"])


def _buckets(nodes: DataFrame) -> DataFrame:
    """The buckets that several nodes share, each with its ``lowest`` member by (rank, node).

    A bucket is a few rows of ``members``, at most an Arrow batch of them in each. Its
    rows may lie in several partitions, so no bucket is too large for a task.
    """
    keys = nodes.select("node", "rank", "right", F.explode("left").alias("l")).select("node", "rank", "l", F.explode("right").alias("r"))
    keys = keys.select(F.xxhash64("l", "r").alias("key"), "rank", "node")
    runs = keys.repartitionByRange("key", "node").sortWithinPartitions("key")
    runs = materialize(runs.mapInArrow(_group_keys, "key long, members array<struct<rank: long, node: long>>"), "runs")
    lowest = runs.groupBy("key").agg(F.min(F.array_min("members")).alias("lowest"), F.sum(F.size("members")).alias("n"))
    return runs.join(lowest.where("n > 1").drop("n"), "key")


def _can_link(nodes: DataFrame, texts: DataFrame, n_words: int, percent: int) -> DataFrame:
    """The nodes that may link with another one in their buckets; ``rank`` counts the shingles that only they have.

    Such a shingle is lost for every link. What remains bounds the similarity to even the
    ``smallest`` set in the node's buckets.
    """
    shingles = texts.mapInArrow(_shingle_rows(n_words), "node long, shingle long")
    single = shingles.groupBy("shingle").agg(F.count("*").alias("n"), F.min("node").alias("node")).where("n = 1")
    lost = materialize(single.groupBy("node").agg(F.count("*").alias("rank")), "lost")
    found = nodes.join(lost, "node", "left").withColumn("rank", F.coalesce("rank", F.lit(0)))
    common, size = F.col("n_shingles") - F.col("rank"), F.col("n_shingles")
    partner = F.greatest("smallest", F.ceil(size * percent / 100))
    return materialize(found.where(100 * common >= percent * (size + partner - common)), "able")


def _differences(n_words: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For pairs of a center and a node: the shingles that only one of them has.

    Let D(x) be these shingles for node x, and k = (100 - percent) / (100 + percent). Sets
    x and y are similar enough when they differ in at most k (|x| + |y|) shingles, and
    they differ exactly where D(x) and D(y) do. If y is not linked to the center c, a
    link therefore needs more than (|D(x)| + k (|c| - |x|)) / 2 shingles in both D(x) and
    D(y); otherwise at least (|D(x)| - k (|c| + |x|)) / 2, and one. So one of the first
    ``far`` or ``close`` shingles of D(x), in an order common to all nodes, is in D(y) too.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _ARROW_ROWS):
                part = batch.slice(at, _ARROW_ROWS)
                centers, nodes = shingle_sets(part["text_a"], n_words), shingle_sets(part["text_b"], n_words)
                unlike = [np.setxor1d(c, x, assume_unique=True) for c, x in zip(centers, nodes, strict=True)]
                c, x, d = (np.array([len(s) for s in sets], np.int64) for sets in (centers, nodes, unlike))
                far = d - ((100 + percent) * d + (100 - percent) * (c - x)) // (2 * (100 + percent))
                least = -(((100 - percent) * (c + x) - (100 + percent) * d) // (2 * (100 + percent)))
                columns = [part["a"].to_numpy(), part["b"].to_numpy(), x, d, far, d + 1 - np.maximum(1, least)]
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(np.repeat(column, d)) for column in columns), pa.array(np.concatenate(unlike).view(np.int64))],
                    ["center", "node", "size", "n_unlike", "far", "close", "shingle"],
                )

    return run


def _missing_candidates(pairs: DataFrame, labels: DataFrame, texts: DataFrame, n_words: int, percent: int) -> DataFrame:
    """Pairs (a, b) of different components that met the same center and may still be linked.

    ``pairs`` has each center and the nodes compared with it. Copies of one text agree in
    nearly all shingles, so buckets of common shingles would hold them all. Where they
    differ from the center they have little in common, so pairs are looked up there, by
    their rarest differences.
    """
    component = F.coalesce("component", "node")
    placed = pairs.join(labels, "node", "left").select("center", "node", component.alias("component"))
    of_center = labels.select(F.col("node").alias("center"), F.col("component").alias("home"))
    placed = materialize(placed.join(of_center, "center", "left").withColumn("home", F.coalesce("home", "center")), "placed")
    mixed = placed.groupBy("center").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    placed = materialize(placed.join(materialize(mixed.select("center"), "mixed"), "center"), "placed")
    a, b = (texts.select(F.col("doc_id").alias(n), F.col("text").alias(f"text_{n}")) for n in "ab")
    both = placed.select(F.col("center").alias("a"), F.col("node").alias("b")).join(a, "a").join(b, "b").select("a", "b", "text_a", "text_b")
    unlike = "center long, node long, size long, n_unlike long, far long, close long, shingle long"
    with small_batches(texts.sparkSession, PAIRED_TEXTS):
        unlike = materialize(both.mapInArrow(_differences(n_words, percent), unlike), "unlike")
    counts = materialize(unlike.groupBy("center", "shingle").agg(F.count("*").alias("n")).where("n > 1"), "counts")
    each = Window.partitionBy("center", "node")
    # Differences that no other node has come first; they only use up places.
    place = F.col("n_unlike") - F.count("*").over(each) + F.row_number().over(each.orderBy("n", "shingle"))
    rare = unlike.join(counts, ["center", "shingle"]).withColumn("place", place).where("place <= greatest(far, close)")
    rare = rare.join(placed, ["center", "node"]).withColumn("outside", F.col("component") != F.col("home"))
    rare = rare.withColumn("early", F.col("place") <= F.col("far")).where("early or (outside and place <= close)")
    rare = materialize(rare.select("center", "shingle", "node", "component", "outside", "early", "place", "close", "size", "n_unlike"), "rare")
    x, y = rare.where("outside").alias("x"), rare.where("early").alias("y")
    met = x.join(y, ["center", "shingle"]).where("x.component != y.component")
    met = met.where("(y.outside and x.early and x.node < y.node) or (not y.outside and x.place <= x.close)")
    # At the first difference that both have, enough must be left in both for the rest of what a link needs.
    most = 1 + F.least(F.col("x.n_unlike") - F.col("x.place"), F.col("y.n_unlike") - F.col("y.place"))
    unlike, size = F.col("x.n_unlike") + F.col("y.n_unlike"), F.col("x.size") + F.col("y.size")
    met = met.where(2 * (100 + percent) * most >= (100 + percent) * unlike - (100 - percent) * size)
    return met.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()


def _link_nodes(nodes: DataFrame, docs: DataFrame, n_words: int, percent: int) -> DataFrame:
    """Components of all nodes that share buckets: ``node`` and ``component``.

    Every bucket has a center, the member with the fewest shingles of its own. All
    members are compared with it, which links nearly all copies of a text. Members that
    are still apart are then looked up by what sets them off from the center. So no link
    between different components is lost, and a large group of copies costs a few
    comparisons for each copy instead of one for each pair.
    """
    members = _buckets(nodes.withColumn("rank", F.col("n_shingles"))).select(F.explode("members.node").alias("node"), "lowest.rank")
    shared = materialize(members.groupBy("node").agg(F.min("rank").alias("smallest")), "shared")
    texts = docs.join(shared.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
    # Copies under one id would meet all copies of the other text each time two ids are compared.
    texts = materialize(texts.dropDuplicates(["doc_id", "text"]), "texts")
    able = _can_link(nodes.join(shared, "node"), texts, n_words, percent)
    pairs = _buckets(able).select(F.col("lowest.node").alias("center"), F.explode("members.node").alias("node"))
    pairs = materialize(pairs.where("center != node").distinct(), "pairs")
    links = _confirmed(pairs.toDF("a", "b"), texts, n_words, percent)
    labels = connected_components(links)
    missing = materialize(_missing_candidates(pairs, labels, texts, n_words, percent), "candidates")
    return connected_components(_confirmed(missing, texts, n_words, percent).unionByName(labels.toDF("a", "b")))


def near_duplicates(docs: DataFrame, n_words: int = 5, percent: int = 80, miss: float = 2e-4) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` % or more.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest id that links lead to, itself included) and ``kept`` (true for that
    document). Shingles are runs of ``n_words`` words without regard to A-Z case; a
    shorter text is one shingle. Texts that are NULL or have no words are linked with
    nothing. Rows that share an id count as one document; rows without one are kept
    unless their text has a copy with an id. ``miss`` bounds the chance that a pair just
    at the threshold never meets; it falls fast for more similar pairs.

    Texts with equal shingle sets are one node from the start, so exact copies, however
    many, add nothing to the search.
    """
    signed = docs.select("doc_id", "text").mapInArrow(
        _sign(n_words, bands_per_side(percent, miss)),
        "doc_id long, n_shingles long, set_a long, set_b long, left array<long>, right array<long>",
    )
    signed = materialize(signed, "signatures")
    same_set = ["n_shingles", "set_a", "set_b"]
    nodes = signed.where("n_shingles > 0").groupBy(*same_set).agg(
        F.min("doc_id").alias("node"), F.first("left").alias("left"), F.first("right").alias("right")
    )
    nodes = materialize(nodes.where("node is not null"), "nodes")
    labels = materialize(_link_nodes(nodes, docs.select("doc_id", "text"), n_words, percent), "labels")
    grouped = nodes.select(*same_set, "node").join(labels, "node", "left")
    grouped = materialize(grouped.select(*same_set, F.coalesce("component", "node").alias("component_id")), "groups")
    found = signed.select("doc_id", *same_set).join(grouped, same_set, "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept")
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with at least 85 % of their three-word shingles in common."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), n_words=3, percent=85)
