"""Collocations: phrases of two to four words that occur together far more often than apart.

Words and pairs are counted in one pass over the text, longer phrases in a second. A
phrase is never more frequent than the pairs in it, so the second pass counts only what
consists of frequent pairs.
"""

from __future__ import annotations

import string
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from banklens.llm.common import read_table
from banklens.sources.storage import materialize

#: Phrases never reach across one of these.
SEPARATORS = b".,;:!?\n\x0b\x0c\r"
LONGEST = 4
LEAST_COUNT = 30
#: A phrase goes when a longer one covers this share (in percent) of its occurrences.
COVERED_PERCENT = 80
#: Phrases that a task holds before it writes some out, and those of one container before it is split.
ROOM, BURST = 1_000_000, 100_000
#: Different words that a task numbers before it starts anew.
MOST_WORDS = 400_000
#: Containers are split at most so many times, by six bits of a word's number each time.
LEVELS = 4
CHUNK_BYTES = 1 << 20
#: Bits of the filter of frequent pairs: so many for each pair, up to 128 MiB for all.
PAIR_BITS, MOST_BITS = 16, 1 << 30
#: Bytes of that filter that one group of rows fills.
BLOCK_BYTES = 1 << 16

COUNTS = "lang string, phrase string, n long"
_FOLD = bytes.maketrans(string.ascii_uppercase.encode() + SEPARATORS, string.ascii_lowercase.encode() + b"." * len(SEPARATORS))
#: The mark between pieces; no word can be equal to it.
ALL_WORDS = "."
#: Number of that mark, and what stands in place of a missing word.
_STOP, NO_WORD = 0, -1


def _phrases(columns: list[np.ndarray], counts: np.ndarray | None = None) -> pa.Table:
    """Phrases as columns of word numbers; shorter ones end with ``NO_WORD``."""
    counts = np.ones(len(columns[0]), np.int64) if counts is None else counts
    return pa.table({**{f"w{i}": c.astype(np.int32) for i, c in enumerate(columns)}, "n": counts})


def _merged(parts: list[pa.Table]) -> pa.Table:
    """Each phrase once, with the sum of its counts."""
    phrases = pa.concat_tables(parts)
    words = phrases.column_names[:-1]
    return pa.TableGroupBy(phrases, words, use_threads=False).aggregate([("n", "sum")]).rename_columns([*words, "n"])


class PhraseTrie:
    """Counts phrases in hash containers under a shallow trie over the number of their first word.

    All phrases of a language start in one container. One that outgrows ``burst``
    phrases is split in 64 by the next six bits of the first word. :meth:`spill` takes
    out whole containers, the largest first.
    """

    def __init__(self, burst: int):
        self.burst = burst
        self.containers: dict[tuple, list[pa.Table]] = defaultdict(list)
        self.inner: set[tuple] = set()

    def add(self, phrases: pa.Table, path: tuple) -> None:
        """Adds phrases below ``path``: the language, then six bits of the first word for each level."""
        if path not in self.inner:
            held = self.containers[path]
            held.append(phrases)
            if _rows(held) <= self.burst:
                return
            held[:] = [_merged(held)]
            if _rows(held) <= self.burst // 2 or len(path) > LEVELS:
                return
            self.inner.add(path)
            phrases = self.containers.pop(path)[0]
        digits = phrases["w0"].to_numpy() >> 6 * (len(path) - 1) & 63
        order = np.argsort(digits, kind="stable")
        ends = np.cumsum(np.bincount(digits, minlength=64))
        phrases = phrases.take(order)
        for digit, (start, end) in enumerate(zip([0, *ends], ends)):
            if start < end:
                self.add(phrases.slice(start, end - start), (*path, digit))

    def spill(self, room: int) -> Iterator[tuple[str, pa.Table]]:
        """Removes containers until at most ``room`` phrases are left; gives their language and phrases."""
        size = sum(map(_rows, self.containers.values()))
        for path in sorted(self.containers, key=lambda p: _rows(self.containers[p]), reverse=True):
            if size <= room:
                return
            taken = self.containers.pop(path)
            size -= _rows(taken)
            yield path[0], _merged(taken)


def _rows(parts: list[pa.Table]) -> int:
    return sum(p.num_rows for p in parts)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """A language and the words of some of its texts, with ``.`` between pieces; about a megabyte each."""
    waiting: dict[str, list[bytes]] = defaultdict(list)
    size: Counter = Counter()

    def words(lang: str) -> list[bytes]:
        size[lang] = 0
        return b" . ".join([*waiting.pop(lang), b""]).split()

    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            for piece in (text.as_py() or "").encode().translate(_FOLD).split(b"."):
                waiting[lang].append(piece)
                size[lang] += len(piece) + 1
                if size[lang] > CHUNK_BYTES:
                    yield lang, words(lang)
            if sum(size.values()) > 8 * CHUNK_BYTES:  # many languages with little text each
                for other in list(waiting):
                    yield other, words(other)
    for lang in list(waiting):
        yield lang, words(lang)


def _as_text(lang: str, phrases: pa.Table, words: pa.Array) -> pa.RecordBatch:
    """The phrases of a container spelled out, as a sorted run."""
    numbers = [phrases[c].to_numpy() for c in phrases.column_names[:-1]]
    spelled = [words.take(pa.array(n, mask=n == NO_WORD)) for n in numbers]
    text = pc.binary_join_element_wise(*spelled, b" ", null_handling="skip").cast(pa.string())
    run = pa.table({"lang": pa.repeat(lang, len(text)), "phrase": text, "n": phrases["n"]}).sort_by("phrase")
    return run.combine_chunks().to_batches()[0]


def _count(phrases_of: Callable[[str, np.ndarray, dict], list[pa.Table]], room: int, burst: int):
    """Counts what ``phrases_of`` finds in each chunk; writes sorted runs, in which a phrase may occur again."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: defaultdict[bytes, int] = defaultdict()
        ids.default_factory = ids.__len__
        trie = PhraseTrie(burst)

        def runs(keep: int) -> Iterator[pa.RecordBatch]:
            words = None
            for lang, taken in trie.spill(keep):
                words = pa.array(ids, pa.binary()) if words is None else words
                yield _as_text(lang, taken, words)

        for lang, tokens in _chunks(batches):
            if not ids:
                ids[b"."]  # gets number 0
            found = np.fromiter(map(ids.__getitem__, tokens), np.int64, len(tokens))
            for phrases in phrases_of(lang, found, ids):
                trie.add(phrases, (lang,))
            yield from runs(room)
            if len(ids) > min(room, MOST_WORDS):
                yield from runs(0)
                ids.clear()
        yield from runs(0)

    return run


def _words_and_pairs(lang: str, found: np.ndarray, ids: dict) -> list[pa.Table]:
    """The pairs and words, with the number of all words as that of the mark between pieces."""
    pair = np.flatnonzero((found[:-1] != _STOP) & (found[1:] != _STOP))
    counts = np.bincount(found, minlength=1)
    counts[_STOP] = len(found) - counts[_STOP]
    single = np.flatnonzero(counts)
    return [_phrases([found[pair], found[pair + 1]]), _phrases([single, np.full(len(single), NO_WORD)], counts[single])]


def _pair_bits(lang: str, first: np.ndarray, second: np.ndarray, bits: int) -> list[np.ndarray]:
    """The places of pairs (given by the hashes of their words) in a filter of ``bits`` bits."""
    seed = np.uint64(xxhash.xxh3_64_intdigest(lang))
    mixed = ((first ^ seed) * np.uint64(0x9E3779B97F4A7C15) + second) * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return [(mixed >> np.uint64(shift)) & np.uint64(bits - 1) for shift in (0, 17, 34)]


def _hashes(words: Iterator[bytes]) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(w) for w in words], np.uint64)


def _packed(cells: pa.Table) -> pa.Table:
    """The cells of one block of the filter as bytes."""
    block = cells["block"][0].as_py()
    filled = np.zeros(BLOCK_BYTES, np.uint8)
    filled[cells["cell"].to_numpy() - block * BLOCK_BYTES] = cells["bit"].to_numpy()
    return pa.table({"block": [block], "filled": [filled.tobytes()]})


def filter_blocks(pairs: DataFrame, bits: int) -> DataFrame:
    """The parts of a Bloom filter of ``pairs`` (``lang``, ``phrase``) that are not empty, ``BLOCK_BYTES`` in each."""

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_lang = defaultdict(list)
            for lang, phrase in zip(batch["lang"].to_pylist(), batch["phrase"].to_pylist()):
                by_lang[lang].append(phrase.encode().split(b" "))
            for lang, words in by_lang.items():
                places = np.concatenate(_pair_bits(lang, *map(_hashes, zip(*words)), bits)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(places >> 3), pa.array(1 << (places & 7))], ["cell", "bit"])

    found = pairs.select("lang", "phrase").mapInArrow(cells, "cell long, bit long").groupBy("cell").agg(F.bit_or("bit").alias("bit"))
    block = F.floor(F.col("cell") / BLOCK_BYTES).alias("block")
    return found.select(block, "cell", "bit").groupBy("block").applyInArrow(_packed, "block long, filled binary")


def pair_filter(pairs: DataFrame) -> np.ndarray:
    """A Bloom filter, as bytes of 8 bits, of the pairs in ``pairs`` (``lang``, ``phrase``).

    Tasks put its blocks together, so the driver never holds more than the filter itself.
    """
    bits = 1 << min(MOST_BITS.bit_length() - 1, max(10, (PAIR_BITS * pairs.count()).bit_length()))
    filled = np.zeros(bits >> 3, np.uint8)
    for row in materialize(filter_blocks(pairs, bits), "pair-filter").toLocalIterator():
        part = filled[row["block"] * BLOCK_BYTES :][:BLOCK_BYTES]
        part[:] = np.frombuffer(row["filled"], np.uint8)[: len(part)]
    return filled


def _longer_phrases(frequent) -> Callable[[str, np.ndarray, dict], list[pa.Table]]:
    """Counts the phrases of three and more words all of whose pairs are in the filter."""
    hashed = np.empty(0, np.uint64)

    def phrases_of(lang: str, found: np.ndarray, ids: dict) -> list[pa.Table]:
        nonlocal hashed
        if len(ids) < len(hashed):  # the words are numbered anew
            hashed = hashed[:0]
        hashed = np.concatenate([hashed, _hashes(islice(ids, len(hashed), None))])
        filled, word = frequent.value, hashed[found]
        good = (found[:-1] != _STOP) & (found[1:] != _STOP)
        for place in _pair_bits(lang, word[:-1], word[1:], 8 * len(filled)):
            good &= (filled[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
        found, run, tables = found.astype(np.int32), good, []
        for size in range(3, LONGEST + 1):
            run = run[:-1] & good[size - 2 :]
            at = np.flatnonzero(run)
            none = np.full(len(at), NO_WORD)
            tables.append(_phrases([found[at + k] if k < size else none for k in range(LONGEST)]))
        return tables

    return phrases_of


def count_phrases(docs: DataFrame, least: int = LEAST_COUNT, room: int = ROOM, burst: int = BURST) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of every phrase of up to four words that occurs ``least`` times or more.

    ``ALL_WORDS`` stands for all words of a language together.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")

    def merged(counter: Callable) -> DataFrame:
        runs = texts.mapInArrow(counter, COUNTS)
        return runs.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("phrase") == ALL_WORDS))

    short = materialize(merged(_count(_words_and_pairs, room, burst)), "short-phrases")
    frequent = docs.sparkSession.sparkContext.broadcast(pair_filter(short.where(F.contains("phrase", F.lit(" ")))))
    return materialize(short.unionByName(merged(_count(_longer_phrases(frequent), room, burst))), "phrases")


def _part(first: int | Column, length: Column) -> Column:
    return F.array_join(F.slice("words", first, length), " ")


def find_collocations(docs: DataFrame, least: int = LEAST_COUNT, covered_percent: int = COVERED_PERCENT, **counting) -> DataFrame:
    """Every phrase of two to four words that occurs ``least`` times, with its score.

    ``docs`` needs ``text`` and ``lang``; a NULL text is empty, a NULL language is ``und``,
    and each language stands alone. A phrase ``a`` times in the text is cut in two where its
    parts, ``l`` and ``r`` times in the text, are most frequent; its score is
    ``floor(2000000 * a / (l + r))``, so a million if the parts never occur apart. Phrases
    that mostly occur inside one longer phrase are left out. ``n`` is the number of all
    words of the language. Repeated rows count each time.
    """
    counts = count_phrases(docs, least, **counting)
    known = counts.select("lang", F.col("phrase").alias("part"), F.col("n").alias("part_n"))
    found = counts.where(F.contains("phrase", F.lit(" "))).select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    size = F.size("words")

    cuts = found.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _part(1, F.col("k")).alias("head"), _part(F.col("k") + 1, size - F.col("k")).alias("tail"))
    cuts = cuts.join(known.withColumnsRenamed({"part": "head", "part_n": "l"}), ["lang", "head"])
    cuts = cuts.join(known.withColumnsRenamed({"part": "tail", "part_n": "r"}), ["lang", "tail"])
    score = F.expr("2000000 * cast(a AS decimal(19, 0)) div (cast(l AS decimal(19, 0)) + r)").alias("score")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut"))

    inner = F.explode(F.flatten(F.transform(
        F.sequence(F.lit(2), size - 1),
        lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda start: F.array_join(F.slice("words", start, n), " ")),
    )))
    covered = found.where(size > 2).select("lang", "a", inner.alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    whole = F.col("a").cast("decimal(19, 0)") * covered_percent
    apart = F.col("longer").isNull() | (F.col("longer").cast("decimal(19, 0)") * 100 < whole)
    totals = counts.where(F.col("phrase") == ALL_WORDS).select("lang", "n")
    kept = scored.join(covered, ["lang", "phrase"], "left").where(apart).join(totals, "lang")
    return kept.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def top_collocations(spark: SparkSession, tables_dir: str, most: int = 2000) -> DataFrame:
    """The ``most`` best collocations of each language in ``documents``, ranked from 1."""
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = find_collocations(read_table(spark, tables_dir, "documents")).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= most).select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
