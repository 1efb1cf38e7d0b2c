import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from banklens.llm import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int"


def brute_force(sequences):
    """Nodes of a plain trie; ``sequences`` has the turns of each conversation by id."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in sorted(sequences.items()):
        ends[turns].append(str(conv))
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    for node, convs in members.items():
        below = [other for other in members if other[: len(node)] == node]
        children = [other for other in below if len(other) == len(node) + 1]
        leaves = [other for other in below if not any(longer[:-1] == other for longer in members if longer)]
        saved = sum((len(members[other]) - 1) * len(other[-1][1].split()) for other in below if other)
        digest = hashlib.sha256(",".join(ends.get(node, [])).encode()).hexdigest()
        yield convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), len(children), len(leaves), saved, digest


def sort_key(row):
    return tuple(-1 if value is None else value for value in row)


@pytest.mark.parametrize("shard_turns", [20_000, 40, 1])
def test_nodes_equal_brute_force(spark, monkeypatch, shard_turns):
    """Also with shards so small that nearly all nodes are shared. The turns are made up."""
    monkeypatch.setattr(conversation_trie, "RUN_BITS", 2)
    rng = random.Random(4)
    said = ["hello there", "hello  there", "", "yes", "what is\tthat\x0b?", "É", None]
    turns, sequences = [], {}
    for conv in rng.sample(range(-50, 5000), 150) + [2**60 + 1]:
        own = [(rng.choice(["user", "user", None]), rng.choice(said[: rng.randint(1, 7)])) for _ in range(rng.randint(0, 9))]
        if conv % 3 == 0:
            own = [("system", "be kind to all")] * 5 + own
        sequences[conv] = tuple((role or "", text or "") for role, text in own)
        turns += [(conv, i if i else None, role, text, 7) for i, (role, text) in enumerate(own)]
    rng.shuffle(turns)
    ids = spark.createDataFrame([(c,) for c in [*sequences, None]], "conv_id long")
    found = conversation_trie.conversation_nodes(spark.createDataFrame([*turns, (None, 1, "user", "lost", 0)], SCHEMA), ids, shard_turns)
    assert sorted(map(tuple, found.collect()), key=sort_key) == sorted(brute_force(sequences), key=sort_key)


def test_without_conversations(spark):
    assert conversation_trie.conversation_nodes(spark.createDataFrame([], SCHEMA)).count() == 0


def test_double_array_keeps_all_children():
    rng = random.Random(5)
    trie, children, nodes = conversation_trie.DoubleArray(), {}, [0]
    while len(nodes) < 3000:
        node = nodes[len(children)]
        codes = np.array(sorted(rng.sample(range(2000), rng.choice([1, 1, 2, 50]))))
        trie.add_children(node, codes)
        children[node] = codes
        nodes += trie.step(np.full(len(codes), node), codes).tolist()
    assert len(set(nodes)) == len(nodes) and min(nodes) == 0
    every = np.arange(2000)
    for node, codes in children.items():
        assert np.flatnonzero(trie.step(np.full(2000, node), every) >= 0).tolist() == codes.tolist()
