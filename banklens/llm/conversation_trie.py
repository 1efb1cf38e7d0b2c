"""The trie of conversations that start alike: which openings are shared, by how many
conversations, and how many words need not be processed again.

Equal conversations become one path first. Paths go to shards by their first turns, as
many turns as it takes to make shards small. Each shard packs its paths into a
double-array trie and reads off its nodes. Nodes above the shards are in several of
them; their parts are merged at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from banklens.sources.storage import materialize

#: Turns of different conversations that one shard holds.
SHARD_TURNS = 20_000
#: Conversation ids that are equal but for so many low bits are put together before they are digested.
RUN_BITS = 10
NO_MEMBERS = hashlib.sha256().digest()

PATH = "first long, second long, conv_id long, members long, turns array<struct<first:long,second:long,words:int>>, ends binary"
NODE = (
    "shard long, shared boolean, first long, second long, above_first long, above_second long, depth int, conv_id long, parent_conv_id long, "
    "n_convs long, words int, n_children long, n_leaves long, saved_tokens long, inner boolean, ends binary"
)
_ODD = [np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)]


def _hashes(*columns: Column) -> list[Column]:
    """Two independent 64-bit hashes, so that different values never share both in practice."""
    return [F.xxhash64(F.lit(seed), *columns).alias(name) for seed, name in enumerate(("first", "second"))]


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per different sequence of turns: its smallest ``conv_id``, its number of
    conversations, the hashes of its turns, and a digest of all its ids in order."""
    text = F.coalesce("text", F.lit(""))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    turn = F.struct("turn", *_hashes(F.coalesce("role", F.lit("")), text), words.alias("words"))
    sequences = turns.select("conv_id", turn.alias("t")).groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    if conversations is not None:
        sequences = conversations.select("conv_id").distinct().join(sequences, "conv_id", "left")
    told = F.transform(F.coalesce("t", F.array()), lambda t: F.struct(t["first"].alias("first"), t["second"].alias("second"), t["words"].alias("words")))
    sequences = sequences.select("conv_id", told.alias("turns"))
    key = _hashes(F.transform("turns", lambda t: F.struct(t["first"], t["second"])))
    runs = sequences.groupBy(*key, F.shiftright("conv_id", RUN_BITS).alias("run")).agg(
        F.sort_array(F.collect_list("conv_id")).alias("ids"), F.any_value("turns").alias("turns")
    )
    joined = F.array_join(F.transform("ids", lambda i: i.cast("string")), ",").alias("text")
    runs = runs.select("first", "second", "run", F.col("ids")[0].alias("conv_id"), F.size("ids").cast("long").alias("members"), "turns", joined)
    return runs.repartition("first", "second").sortWithinPartitions("first", "second", "run").mapInArrow(_one_path_each, PATH)


def _one_path_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins the runs of each path, which follow each other; of the ids only a digest is kept."""
    names = _names(PATH)

    def closed(heads: pa.Table, ends: list[tuple[int, bytes]]) -> Iterator[pa.RecordBatch]:
        members, digests = zip(*ends) if ends else ((), ())
        columns = {c: heads[c] for c in names[:3]} | {"members": pa.array(members, pa.int64()), "turns": heads["turns"], "ends": pa.array(digests, pa.binary())}
        yield from pa.table(columns).to_batches()

    current, members, digest, heads = None, 0, None, None
    for batch in batches:
        opened, ended = [], []
        keys = zip(batch["first"].to_pylist(), batch["second"].to_pylist())
        for i, (key, text, size) in enumerate(zip(keys, batch["text"].to_pylist(), batch["members"].to_pylist())):
            if key != current:
                if current is not None:
                    ended.append((members, digest.digest()))
                current, members, digest = key, 0, hashlib.sha256()
                opened.append(i)
            digest.update((b"," if members else b"") + text.encode())
            members += size
        fresh = pa.Table.from_batches([batch.take(pa.array(opened, pa.int64()))])
        heads = pa.concat_tables([heads, fresh]) if heads else fresh
        yield from closed(heads.slice(0, len(ended)), ended)
        heads = heads.slice(len(ended)).combine_chunks()
    if current is not None:
        yield from closed(heads, [(members, digest.digest())])


class DoubleArray:
    """A trie in two arrays: the child of node ``s`` for turn ``c`` is ``t = base[s] + c`` if ``check[t] == s``."""

    def __init__(self):
        self.base, self.check = np.zeros(1, np.int64), np.full(1, -2)
        self.start = 1

    def _free(self, codes: np.ndarray) -> int:
        """The first base that puts all of ``codes`` on free places."""
        start = self.start
        while True:
            self._grow(start + 1024 + int(codes[-1] - codes[0]))
            free = start + np.flatnonzero(self.check[start : start + max(1, 1024 // len(codes))] == -1)
            fits = (self.check[free[:, None] + (codes - codes[0])] == -1).all(1)
            if fits.any():
                return int(free[fits.argmax()] - codes[0])
            start += max(1, 1024 // len(codes))

    def _grow(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, -1)])

    def add_children(self, node: int, codes: np.ndarray) -> None:
        """``codes`` are sorted and different."""
        base = self._free(codes)
        self.base[node] = base
        self.check[base + codes] = node
        while self.start < len(self.check) and self.check[self.start] != -1:
            self.start += 1

    def step(self, nodes: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The children of ``nodes`` for ``codes``; -1 where there is none."""
        found = self.base[nodes] + codes
        inside = (found > 0) & (found < len(self.check))
        return np.where(inside & (self.check[np.where(inside, found, 0)] == nodes), found, -1)


def _shard_nodes(key: tuple, paths: pa.Table) -> pa.Table:
    """The nodes of one shard. What is not yet known of a shared node is added up by :func:`_merge_shared`."""
    lists = paths["turns"].combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    flat = lists.flatten()
    first, second, words = (flat.field(i).to_numpy() for i in range(3))
    order = np.lexsort((second, first))
    new = np.r_[True, (first[order][1:] != first[order][:-1]) | (second[order][1:] != second[order][:-1])][: len(order)]
    place = np.empty(len(order), np.int64)
    place[order] = np.cumsum(new) - 1
    starts = np.cumsum(sizes) - sizes
    by_depth = np.argsort(np.arange(len(place)) - np.repeat(starts, sizes), kind="stable")
    _, appears = np.unique(place[by_depth], return_index=True)
    codes = np.argsort(np.argsort(appears))[place]  # dense, and near each other for the children of a node

    members, conv_id, top = (paths[c].to_numpy() for c in ("members", "conv_id", "top"))
    trie, alive, at = DoubleArray(), np.arange(len(sizes)), np.zeros(len(sizes), np.int64)
    levels, parents, word_count, visits = [np.zeros(1, np.int64)], [np.full(1, -1)], [np.zeros(1, np.int64)], [(alive, at)]
    keys = [[np.zeros(1, np.uint64)], [np.zeros(1, np.uint64)]]
    for depth in range(int(sizes.max(initial=0))):
        going = sizes[alive] > depth
        alive, at = alive[going], at[going]
        turn = starts[alive] + depth
        order = np.lexsort((codes[turn], at))
        pairs = np.column_stack([at[order], codes[turn][order]])
        new = np.flatnonzero(np.r_[True, (pairs[1:] != pairs[:-1]).any(1)])
        nodes = np.flatnonzero(np.r_[True, np.diff(pairs[new, 0]) != 0])
        for begin, end in zip(nodes, [*nodes[1:], len(new)]):
            trie.add_children(int(pairs[new[begin], 0]), pairs[new[begin:end], 1])
        before, at = at, trie.step(at, codes[turn])
        levels.append(at[order][new])
        parents.append(before[order][new])
        sorter = np.argsort(levels[-2])
        above = sorter[np.searchsorted(levels[-2], parents[-1], sorter=sorter)]
        source = turn[order][new]
        for key_of, hashed, odd in zip(keys, (first, second), _ODD):
            key_of.append((key_of[-1][above] ^ hashed[source].view(np.uint64)) * odd + np.uint64(depth + 1))
        word_count.append(words[source])
        visits.append((alive, at))

    row = np.full(len(trie.check), -1)  # from places in the arrays to rows of the result
    slots = np.concatenate(levels)
    row[slots] = np.arange(len(slots))
    parent = np.r_[-1, row[np.concatenate(parents)[1:]]]
    depth = np.repeat(np.arange(len(levels)), [len(x) for x in levels])
    n, smallest, shared = np.zeros(len(slots), np.int64), np.full(len(slots), np.iinfo(np.int64).max), np.zeros(len(slots), bool)
    for level, (alive, at) in enumerate(visits):
        np.add.at(n, row[at], members[alive])
        np.minimum.at(smallest, row[at], conv_id[alive])
        shared[row[at[top[alive] > level]]] = True
    last = np.empty(len(sizes), np.int64)
    for alive, at in visits:
        last[alive] = row[at]
    ends = np.full(len(slots), None, object)
    ends[last] = paths["ends"].to_pylist()

    words = np.concatenate(word_count)
    inner = np.zeros(len(slots), bool)
    inner[parent[1:]] = True
    whole = ~shared
    children, leaves, saved = np.zeros(len(slots), np.int64), (whole & ~inner).astype(np.int64), np.where(whole, (n - 1) * words, 0)
    np.add.at(children, parent[1:], whole[1:])
    _add_upwards(parent, np.searchsorted(depth, np.arange(len(levels) + 1)), leaves, saved)
    above = np.maximum(parent, 0)
    keys = [np.concatenate(k).view(np.int64) for k in keys]
    columns = [
        np.full(len(slots), key[0].as_py()), shared, *keys, *(k[above] for k in keys), depth.astype(np.int32), smallest, smallest[above],
        n, words.astype(np.int32), children, leaves, saved, inner,
    ]
    return pa.table([*map(pa.array, columns), pa.array(ends, pa.binary())], names=_names(NODE))


def _names(schema: str) -> list[str]:
    return [c.split()[0] for c in schema.split(", ")]


def _add_upwards(parent: np.ndarray, level_starts: np.ndarray, *values: np.ndarray) -> None:
    """Adds to each node the values of all nodes below it; the nodes lie in order of depth."""
    for start, end in zip(level_starts[-2:0:-1], level_starts[:1:-1]):
        for value in values:
            np.add.at(value, parent[start:end], value[start:end])


def _with_shards(paths: DataFrame, shard_turns: int) -> DataFrame:
    """Adds ``shard`` and ``top``, the number of turns that decide it.

    That is the first power of two at which no more than ``shard_turns`` turns of paths
    start alike, so paths that share their first ``top`` turns are in one shard.
    """
    size = F.size("turns")
    facts = paths.agg(F.max(size), F.sum(size)).first()
    depths = [2**i for i in range(max(1, facts[0] or 1).bit_length())]

    def start(depth: int | Column) -> Column:
        return F.xxhash64(F.slice(F.transform("turns", lambda t: F.struct(t["first"], t["second"])), F.lit(1), depth))

    tried = F.explode(F.array(*[F.struct(F.lit(d).alias("depth"), start(F.lit(d)).alias("start")) for d in depths]))
    starts = paths.select("first", "second", size.alias("size"), tried.alias("at")).where("at.depth <= size").select("first", "second", "size", "at.*")
    large = starts.groupBy("depth", "start").agg(F.sum("size").alias("size")).where(F.col("size") > shard_turns).drop("size")
    deepest = starts.join(large, ["depth", "start"]).groupBy("first", "second").agg((2 * F.max("depth")).alias("top"))
    paths = paths.join(deepest, ["first", "second"], "left").withColumn("top", F.coalesce("top", F.lit(1)))
    shards = max(1, -(-(facts[1] or 0) // shard_turns))
    return paths.withColumn("shard", F.pmod(F.xxhash64(start(F.col("top"))), F.lit(shards)))


def _merge_shared(parts: DataFrame) -> DataFrame:
    """One row per shared node, from its part in each shard.

    Every shared node belongs to the first shard that has it. There its own leaf, child and
    saved words are added to the nodes above, and these sums are merged once more.
    """
    node = ["first", "second"]
    sums = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    merged = parts.groupBy(*node).agg(
        F.min("shard").alias("shard"), F.min("conv_id").alias("conv_id"), F.max("inner").alias("inner"), F.max("ends").alias("ends"),
        *(F.any_value(c).alias(c) for c in ("above_first", "above_second", "depth", "words")), *(F.sum(c).alias(c) for c in sums),
    )
    place = ["shard", *node, "above_first", "above_second", "depth"]
    own = merged.select(*place, (~F.col("inner")).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved"), F.lit(1).alias("own"))
    seen = parts.select(*place, F.lit(0).cast("long").alias("leaves"), F.lit(0).cast("long").alias("saved"), F.lit(0).alias("own"))
    added = own.unionByName(seen).groupBy("shard").applyInArrow(_shared_sums, "first long, second long, children long, leaves long, saved long")
    added = added.groupBy(*node).agg(*(F.sum(c).alias(c) for c in ("children", "leaves", "saved")))
    totals = {"n_children": "children", "n_leaves": "leaves", "saved_tokens": "saved"}
    return merged.join(added, node).withColumns({c: F.col(c) + F.col(more) for c, more in totals.items()})


def _shared_sums(rows: pa.Table) -> pa.Table:
    """Adds what the nodes of this shard contribute to the shared nodes above them."""
    rows = rows.sort_by([(c, "ascending") for c in ("depth", "first", "second")])
    key, above = (np.column_stack([rows[a].to_numpy(), rows[b].to_numpy()]) for a, b in (("first", "second"), ("above_first", "above_second")))
    depth, own = rows["depth"].to_numpy(), rows["own"].to_numpy()
    new = np.r_[True, (key[1:] != key[:-1]).any(1) | (depth[1:] != depth[:-1])]
    of, starts = np.cumsum(new) - 1, np.flatnonzero(new)
    places = {tuple(k): i for i, k in enumerate(key[starts].tolist())}
    parent = np.array([places[tuple(k)] for k in above[starts].tolist()])
    leaves, saved, mine = (np.bincount(of, rows[c].to_numpy()).astype(np.int64) for c in ("leaves", "saved", "own"))
    children = np.zeros(len(starts), np.int64)
    below = depth[starts] > 0
    np.add.at(children, parent[below], mine[below])
    _add_upwards(parent, np.searchsorted(depth[starts], np.arange(depth[-1] + 2)), leaves, saved)
    return pa.table([*(pa.array(key[starts, i]) for i in (0, 1)), *map(pa.array, (children, leaves, saved))], names=["first", "second", "children", "leaves", "saved"])


def conversation_nodes(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """Every different opening of the conversations in ``turns``, as a node of their trie.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``. The turns of a conversation
    are ordered by ``turn``, NULL first, equal ones by hash; a NULL role or text is empty.
    ``conversations`` (``conv_id``) may name more conversations, without any turn; without
    it, all have turns. Rows without a ``conv_id`` are left out.

    A node is named by the smallest ``conv_id`` of its members (the conversations that start
    with it) and by its depth in turns. ``n_children`` counts the nodes one turn longer,
    ``n_leaves`` the endings below (itself, if nothing follows), ``saved_tokens`` the words
    that members share with an earlier one, here and below. ``ends_sha256`` is a digest of the
    members that end here. A conversation must fit into a task, as 20 bytes for each turn.
    """
    turns = turns.where("conv_id is not null")
    conversations = conversations if conversations is None else conversations.where("conv_id is not null")
    paths = materialize(conversation_paths(turns, conversations), "conversations")
    nodes = materialize(_with_shards(paths, shard_turns).groupBy("shard").applyInArrow(_shard_nodes, NODE), "turns")
    shared = materialize(_merge_shared(nodes.where("shared")), "shared-turns")
    parents = shared.select(F.col("first").alias("above_first"), F.col("second").alias("above_second"), F.col("conv_id").alias("shared_parent"))
    shared = shared.withColumn("parent_conv_id", F.lit(None).cast("long"))
    columns = ["above_first", "above_second", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends"]
    found = nodes.where("not shared").select(columns).unionByName(shared.select(columns)).join(parents, ["above_first", "above_second"], "left")
    return found.select(
        "conv_id", F.col("depth").cast("long").alias("depth"), F.when(F.col("depth") > 0, F.coalesce("shared_parent", "parent_conv_id")).alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens", F.lower(F.hex(F.coalesce("ends", F.lit(NO_MEMBERS)))).alias("ends_sha256"),
    )
