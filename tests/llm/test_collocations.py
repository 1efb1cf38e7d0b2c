import random
import re
from collections import Counter

import numpy as np
import pytest

from banklens.llm import collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, n int"


def brute_force(rows, least):
    """Counts every phrase with plain loops; ``rows`` are languages and texts."""
    count, total = Counter(), Counter()
    for lang, text in rows:
        known = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[known] += len(words)
            count.update((known, tuple(words[i : i + size])) for size in range(1, 5) for i in range(len(words) - size + 1))
    frequent = {key: n for key, n in count.items() if n >= least and len(key[1]) > 1}
    for (lang, words), a in frequent.items():
        around = (n for (other, longer), n in frequent.items() if other == lang and len(longer) > len(words) and f" {' '.join(words)} " in f" {' '.join(longer)} ")
        if any(100 * n >= 80 * a for n in around):
            continue
        parts = [(count[lang, words[:k]], count[lang, words[k:]]) for k in range(1, len(words))]
        score, _, left, right = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(parts))
        yield lang, " ".join(words), a, left, right, total[lang], score


@pytest.mark.parametrize("room, burst, chunk", [(4_000_000, 500_000, 1 << 20), (40, 20, 200)])
def test_collocations_equal_brute_force(spark, monkeypatch, room, burst, chunk):
    """Also when the tries are split and written out all the time."""
    monkeypatch.setattr(collocations, "CHUNK_BYTES", chunk)
    rng = random.Random(2)
    words = ["the", "The", "of", "new", "york", "new york city", "É", "é", "a.b", "x\ty", "\x1cz", "well;known", "\x0b", "漢"]
    rows = [(rng.choice(["en", "en", "fr", None, ""]), " ".join(rng.choices(words, k=rng.randint(0, 40)))) for _ in range(300)]
    rows += [("en", None), (None, None), ("en", ""), ("de", "no  phrase"), ("en", "the city " * 3000), rows[0], rows[0]]
    docs = spark.createDataFrame([(1, text, lang, "p", 3) for lang, text in rows], SCHEMA).repartition(3)
    found = collocations.find_collocations(docs, least=12, room=room, burst=burst).collect()
    expected = sorted(brute_force(rows, 12))
    assert sorted(map(tuple, found)) == expected and len(expected) > 50


def test_pair_filter_reaches_the_driver_in_blocks(spark):
    pairs = spark.range(20_000).selectExpr("if(id % 2 = 0, 'en', 'é') AS lang", "concat('w', id, ' x', id % 7) AS phrase")
    filled = collocations.pair_filter(pairs)
    bits = 8 * len(filled)
    expected = np.zeros(bits, bool)
    for lang, phrase in pairs.collect():
        first, second = (collocations._hashes([word.encode()]) for word in phrase.split())
        expected[np.concatenate(collocations._pair_bits(lang, first, second, bits)).astype(np.int64)] = True
    assert (np.unpackbits(filled, bitorder="little") == expected).all()
    assert collocations.filter_blocks(pairs, bits).count() == len(filled) // collocations.BLOCK_BYTES


def test_no_documents(spark):
    assert collocations.find_collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_scores_past_64_bits(spark, monkeypatch):
    n = 4 * 10**18
    counts = spark.createDataFrame([("en", "a b", n), ("en", "a", n), ("en", "b", n + 1), ("en", ".", 2 * n)], "lang string, phrase string, n long")
    monkeypatch.setattr(collocations, "count_phrases", lambda docs, least: counts)
    assert [tuple(r) for r in collocations.find_collocations(None).collect()] == [("en", "a b", n, n, n + 1, 2 * n, 999_999)]
