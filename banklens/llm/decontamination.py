"""Benchmark decontamination: documents that hold a test item, also one slightly edited.

An item may occur with a number of edits that grows with its length. Cut into one piece
more than that number, at least one piece of it must occur unchanged. So exact hits of
pieces are the candidates, and the edit distance of the whole item decides. A short item
must occur unchanged, between word boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from banklens.llm.common import read_table, text_or_empty

#: With edits, or inside longer words, shorter items would occur by chance.
MIN_CHARS = 40
#: Characters of test items searched for in one pass; bounds what each worker holds.
BLOCK_CHARS = 1_000_000

_HITS = "doc_id long, item_id long, distance int"


def normalized(text: str) -> str:
    """Lower case, with single spaces between words."""
    return " ".join(text.lower().split())


def edit_budget(item: str) -> int:
    """Edits allowed in an item: one for every 20 characters, none in one under :data:`MIN_CHARS`."""
    return len(item) // 20 if len(item) >= MIN_CHARS else 0


def pieces(item: str) -> list[tuple[int, str]]:
    """The item in ``edit_budget + 1`` pieces of almost equal length, each with its offset."""
    parts = edit_budget(item) + 1
    cuts = [len(item) * i // parts for i in range(parts + 1)]
    return [(a, item[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def stands_alone(item: str, text: str, start: int) -> bool:
    """Whether ``item``, which occurs in ``text`` at ``start``, neither begins nor ends inside a word."""
    begin, end = text[max(0, start - 1) : start] + item[0], item[-1] + text[start + len(item) : start + len(item) + 1]
    return not any(len(edge) == 2 and edge.isalnum() for edge in (begin, end))


def best_distance(item: str, text: str) -> int:
    """Least number of edits between ``item`` and any part of ``text``.

    Myers' algorithm: a column of the distance matrix is two bit vectors, which hold
    where the distance rises and falls from one character of the item to the next.
    """
    everything, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    positions: dict[str, int] = {}
    for i, char in enumerate(item):
        positions[char] = positions.get(char, 0) | 1 << i
    rises, falls, distance = everything, 0, len(item)
    best = distance
    for char in text:
        equal = positions.get(char, 0)
        diagonal = ((((equal | falls) & rises) + rises) ^ rises) | equal | falls
        right_rises, right_falls = falls | (everything & ~(diagonal | rises)), rises & diagonal
        distance += bool(right_rises & last) - bool(right_falls & last)
        best = min(best, distance)
        right_rises, right_falls = right_rises << 1, right_falls << 1
        rises = everything & (right_falls | ~(diagonal | right_rises))
        falls = everything & right_rises & diagonal
    return best


def _search(items: list[tuple[int, str]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places: dict[str, list[tuple[int, int]]] = {}
        for number, (_, item) in enumerate(items):
            for offset, piece in pieces(item):
                places.setdefault(piece, []).append((number, offset + len(piece) - 1))
        automaton = ahocorasick.Automaton()
        for piece, found in places.items():
            automaton.add_word(piece, found)
        automaton.make_automaton()
        for batch in batches:
            hits = []
            for doc_id, raw in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                text = normalized(raw.as_py())
                starts: dict[int, set[int]] = {}
                for end, found in automaton.iter(text):
                    for number, offset in found:
                        starts.setdefault(number, set()).add(end - offset)
                for number, candidates in starts.items():
                    item_id, item = items[number]
                    if len(item) < MIN_CHARS:
                        if any(stands_alone(item, text, start) for start in candidates):
                            hits.append((doc_id, item_id, 0))
                        continue
                    budget, best, searched = edit_budget(item), len(item), -1
                    for start in sorted(candidates):
                        if best and start > searched:  # a search reaches ``budget`` further, so close starts share one
                            searched = start + budget
                            best = min(best, best_distance(item, text[max(0, start - budget) : searched + len(item) + budget]))
                    if best <= budget:
                        hits.append((doc_id, item_id, best))
            columns = list(zip(*hits, strict=True)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32()), strict=True)], ["doc_id", "item_id", "distance"]
            )

    return run


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for row in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        item = normalized(row["text"])
        if item:
            block.append((row["item_id"], item))
            size += len(item)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every pair of a document and a test item found in it: ``doc_id``, ``item_id``, ``distance``.

    ``distance`` is the least number of edits between the item and a part of the
    document; case and the kind of white space do not count. Items shorter than
    :data:`MIN_CHARS` are found only unchanged and as whole words; those that are NULL or
    blank are not searched for. All documents are searched
    whole, once for each block of :data:`BLOCK_CHARS` characters of test items, and nothing
    is shuffled. A repeated row or item gives repeated pairs.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    found = [texts.mapInArrow(_search(block), _HITS) for block in _blocks(benchmark)]
    return reduce(DataFrame.unionByName, found) if found else docs.sparkSession.createDataFrame([], _HITS)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
