"""The text operators against brute-force versions, on small texts made up for these tests."""

import collections
import hashlib
import itertools
import os
import random
import zlib
from fractions import Fraction

import numpy as np
import pytest

from banklens.llm import (
    components, decontamination, fingerprints, lines, mixing, near_duplicates, quality, repeats, suffix_sort, tokens, toxicity, training, urls,
)
from banklens.sources.storage import materialize

SCHEMA = "doc_id long, text string, source string"
VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def frame(spark, texts, schema=SCHEMA):
    return spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], schema)


def odd_rows(spark):
    """NULLs, an empty and a long text, repeated rows and ids, and columns named like results."""
    rows = [(1, None), (2, ""), (3, "a b c d e f"), (3, "a b c d e f"), (3, "other words here"), (None, "no id at all"), (None, None), (4, "long text. " * 20_000)]
    return spark.createDataFrame([(i, t, None, 7, "x") for i, t in rows], SCHEMA + ", n_lines int, row string")


def by_id(df):
    return sorted(tuple(r) for r in df.collect())


def random_text(rng, letters, most):
    return "".join(rng.choices(letters, k=rng.randint(0, most)))


def test_suffix_array_equals_sorting():
    rng = random.Random(1)
    for _ in range(1500):
        text = random_text(rng, "abc\0"[: rng.randint(1, 4)], 24)
        assert suffix_sort.suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def brute_repeats(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = collections.Counter(b[i : i + length] for b in data for i in range(len(b) - length + 1))
    for b in data:
        covered = np.zeros(len(b), bool)
        for i in range(len(b) - length + 1):
            if seen[b[i : i + length]] > 1:
                covered[i : i + length] = True
        spans = int((np.diff(covered.astype(int), prepend=0) == 1).sum())
        yield len(b), int(covered.sum()), spans, bytes(np.frombuffer(b, np.uint8)[~covered])


@pytest.mark.parametrize("largest_group", [4000, 3])
def test_repeated_passages(spark, monkeypatch, largest_group):
    monkeypatch.setattr(repeats, "MAX_GROUP", largest_group)
    rng = random.Random(4)
    shared = random_text(random.Random(9), "abcdefg é", 90).ljust(60, "h")
    texts = [None, "", "a" * 50, "a" * 50, "ab" * 40, "The " * 9]
    texts += [random_text(rng, "ab ", 20) + shared[rng.randint(0, 20) : rng.randint(30, 60)] + random_text(rng, "ab ", 30) for _ in range(50)]
    cut = repeats.remove_repeats(frame(spark, texts), 16).orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in cut] == list(brute_repeats(texts, 16))


def test_frequent_lines_go(spark):
    texts = ["Menu\n one \nx", "menu \ntwo", "\tMENU\n\n", None, "", "two\nmenu\nmenu", "É\né"]
    kept = by_id(lines.drop_frequent_lines(frame(spark, texts), 4))
    assert kept == [
        (0, 3, 1, " one \nx"), (1, 2, 1, "two"), (2, 3, 1, "\n"), (3, 1, 0, ""), (4, 1, 0, ""), (5, 3, 2, "two"), (6, 2, 0, "É\né"),
    ]


def test_url_rules(spark):
    rules = spark.createDataFrame(urls.CRAWL_RULES, "host string, path string, verdict string")
    cases = {
        "http://A.Example.org/en/12?q": ("a.example.org", "/en/12", "example.org/en/1", "block"),
        "https://example.org/en/2#/es/": ("example.org", "/en/2", "org/", "allow"),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "http://x.com/de/": ("x.com", "/de/", "com/de/", "block"),
        "http://x.net": ("x.net", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(cases)) + [(0, "http://A.Example.org/en/12?q")], "page_id long, url string")
    judged = urls.judge_urls(pages, rules).collect()
    assert len(judged) == len(cases) + 1
    assert {(r.page_id, *r[1:]) for r in judged} == {(i, *expected) for i, expected in enumerate(cases.values())}
    assert {r.verdict for r in urls.judge_urls(pages, rules.limit(0), "block").collect()} == {"block"}


def test_tokens_round_trip(spark, workdir):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(VOCABULARY)
    rng = random.Random(3)
    texts = [None, "", "It's 12 dogs', don't.", "<|endoftext|> <|ENDOFTEXT|>"] + [random_text(rng, "aBc'sT.,! \ńéÉß1漢퀀𐐨-_<|>Σ\x85", 40) for _ in range(300)]
    docs, path = frame(spark, texts), f"{workdir}/tokens"
    tokens.write_tokens(docs, path, VOCABULARY, end_id=1)
    stored, start = spark.read.orc(path), 0
    found = {r.doc_id: list(r.ids) for r in stored.collect()}
    places = {r.doc_id: r for r in tokens.document_offsets(stored).collect()}
    for i, text in enumerate(texts):
        ids = whole.encode(text or "", add_special_tokens=False).ids + [1]
        assert found[i] == ids
        assert tuple(places[i]) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert tokens.read_documents(spark, path, [2]).count() == 1


def test_merkle_trees_locate_edits(spark):
    before = fingerprints.merkle_trees(frame(spark, ["one\ntwo\n\nthree\nfour", "same", None]))
    after = fingerprints.merkle_trees(frame(spark, ["one\ntwo\n\nthree\nFOUR", "same", ""]))
    assert by_id(fingerprints.edited_paragraphs(before, after)) == [(0, 1, 1)]
    versions = spark.createDataFrame([(1, "a b c. d e f.", "a b c. d e f.", "x"), (2, None, "", "z z z"), (3, "a b c. d e f.", "a b c. x y z.", None)], "doc_id long, text string, edited string, other string")
    found = {r.doc_id: r for r in fingerprints.compare_versions(versions).collect()}
    assert found[1].fingerprint == found[1].edited_fingerprint and found[1].near_edited == found[2].near_edited == 1
    assert found[3].near_edited == 0.5 and found[1].near_other == found[2].near_other == found[3].near_other == 0


def shingles(text, n):
    words = [w for w in "".join(c if c in " \t\n\x0b\x0c\r" else c.lower() if c.isascii() else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
    return {tuple(words)} if 0 < len(words) < n else {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(5)
    texts = [None, "", "Two words", "two WORDS", "three more words", "É é", "é é"]
    for size in (30, 60, 90):
        base = [f"w{rng.randint(0, 500)}" for _ in range(size)]
        for _ in range(40):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(size)] = f"e{rng.randint(0, 9999)}"
            texts.append(" ".join(copy))
    sets = [shingles(t, 3) for t in texts]
    parent = list(range(len(texts)))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and y and 100 * len(x & y) >= 85 * len(x | y):
                a, b = find(i), find(j)
                parent[max(a, b)] = min(a, b)
    found = by_id(near_duplicates.near_duplicates(frame(spark, texts), n_words=3, percent=85, miss=1e-6))
    assert found == [(i, len(s), find(i), find(i) == i) for i, s in enumerate(sets)]


def test_paired_texts_reach_python_in_small_batches(spark, monkeypatch):
    def all_alike(n_words, percent):
        def run(batches):
            for batch in batches:
                assert batch.num_rows <= 20
                yield batch.select(["a", "b"])

        return run

    monkeypatch.setattr(near_duplicates, "PAIRED_TEXTS", 20)
    monkeypatch.setattr(near_duplicates, "_similar", all_alike)
    usual = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    base = " ".join(f"w{i}" for i in range(100))
    found = near_duplicates.near_duplicates(frame(spark, [f"{base} e{i % 150}" for i in range(300)]))
    assert found.where("kept").count() == 1
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == usual


def test_copies_under_one_id_are_compared_once(spark, monkeypatch):
    compared = []

    def counted(df, label="step"):
        written = materialize(df, label)
        if label == "similar":
            compared.append(written.count())
        return written

    monkeypatch.setattr(near_duplicates, "materialize", counted)
    text = " ".join(f"w{i}" for i in range(100))
    docs = spark.createDataFrame([(i % 2, text + " end" * (i % 2)) for i in range(60)], "doc_id long, text string")
    assert set(by_id(near_duplicates.near_duplicates(docs).select("doc_id", "component_id"))) == {(0, 0), (1, 0)}
    assert compared[0] == 1


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(100, 50), (50, 100)], "a long, b long")
    assert by_id(components.connected_components(links)) == [(i, 1) for i in range(2, 41)] + [(100, 50)]


def edits(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        column = [i]
        for j, b in enumerate(text, 1):
            column.append(min(row[j] + 1, column[-1] + 1, row[j - 1] + (a != b)))
        row = column
    return min(row)


def test_leaks_and_edit_distance(spark):
    rng = random.Random(6)
    for _ in range(500):
        item, text = random_text(rng, "ab c", 12) or "a", random_text(rng, "abc ", 20)
        assert decontamination.best_distance(item, text) == edits(item, text)
    item = " ".join(f"word{i * 7919 % 1000}" for i in range(20))
    edited = item.replace("word919", "wrd919").replace("word838", "word8388")
    texts = ["before " + item + " after", "x " + edited.upper().replace(" ", "\n") + " y", item[: len(item) // 2], None]
    benchmark = spark.createDataFrame([(10, item), (11, None), (12, "short"), (13, "z" * 60)], "item_id long, text string")
    assert by_id(decontamination.find_leaks(frame(spark, texts), benchmark)) == [(0, 10, 0), (1, 10, 2)]
    assert decontamination.find_leaks(frame(spark, texts), benchmark.limit(0)).count() == 0


def test_short_items_leak_as_whole_words(spark):
    texts = ["Q: What is  2+2?", "what is 2+2?", "somewhat is 2+2?", "what is 2+3?", "the cat", "cats", "concat", "(cat)", "concat cat"]
    benchmark = spark.createDataFrame([(1, "What is 2+2?"), (2, "cat"), (3, " "), (4, None)], "item_id long, text string")
    assert by_id(decontamination.find_leaks(frame(spark, texts), benchmark)) == [(0, 1, 0), (1, 1, 0), (4, 2, 0), (7, 2, 0), (8, 2, 0)]


@pytest.mark.parametrize(
    "weights",
    [{"a": 5, "b": 3, "c": 1.23, "d": 0.77, "e": 1e-9}, *({"hot": 0.5} | {str(i): 0.5 / (n - 1) for i in range(1, n)} for n in (20, 50))],
)
def test_schedule_stays_within_one_block(weights):
    """Over a long run, measured against the weights as given."""
    total, done = sum(map(Fraction, weights.values())), dict.fromkeys(weights, 0)
    schedule = mixing.fair_schedule(weights, dict.fromkeys(weights, 10**9))
    for turn, (source, block) in enumerate(itertools.islice(schedule, 20_000), 1):
        assert block == done[source]
        done[source] += 1
        if turn % 7 == 0 or turn < 1000:
            assert all(abs(done[s] - turn * Fraction(w) / total) < 1 for s, w in weights.items())


def test_sources_that_run_out_leave_their_turns_to_the_others():
    weights, blocks = {"a": 3, "b": 2, "c": 1}, {"a": 30, "b": 200, "c": 300}
    done, due = dict.fromkeys(weights, 0), dict.fromkeys(weights, Fraction(0))
    for source, block in mixing.fair_schedule(weights, blocks):
        assert block == done[source]
        done[source] += 1
        left = Fraction(1)
        while left and (active := [s for s in weights if due[s] < blocks[s]]):
            share = sum(weights[s] for s in active)
            step = min([left, *((blocks[s] - due[s]) * share / weights[s] for s in active)])
            due |= {s: due[s] + step * weights[s] / share for s in active}
            left -= step
        assert all(abs(done[s] - due[s]) < 1 for s in weights)
    assert done == blocks


def test_mixed_order_follows_weights(spark):
    rows = [(i, "x" * 10, "big" if i % 4 else None) for i in range(4000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mixing.mix(docs, {"big": 3, "": 1}, docs.text.substr(1, 10).cast("string").isNotNull().cast("int"), block_size=10)
    placed = sorted((r.turn, r.place, r.row.doc_id, r.source) for r in mixed.collect())
    assert sorted(p[2] for p in placed) == list(range(4000))
    for n in range(10, 4000, 10):
        share = sum(p[3] == "big" for p in placed[:n])
        assert abs(share - 0.75 * n) <= 12


def labelled_texts(spark, mark):
    rng = random.Random(8)
    texts, labels = [], []
    for i in range(400):
        words = ["".join(rng.choices("aeioubcdlmnrst", k=rng.randint(2, 7))) for _ in range(rng.randint(5, 80))]
        label = int(rng.random() < 0.5)
        texts.append(mark(words, label, rng))
        labels.append((i, label, label))
    return frame(spark, texts), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def accuracy(scores, labels, least):
    joined = scores.where("held_out").join(labels, "doc_id").collect()
    assert len(joined) > 50
    return sum((r.score >= least) == r.quality for r in joined) / len(joined)


def test_quality_on_held_out_texts(spark):
    docs, labels = labelled_texts(spark, lambda words, good, rng: " ".join(words) if good else "!!! ".join(w.upper() for w in words))
    score = quality.quality_model(docs, labels)
    assert accuracy(docs.select("doc_id", training.held_out().alias("held_out"), score("text").alias("score")), labels, 0.7) > 0.95
    odd = odd_rows(spark)
    assert odd.select(score("text").alias("s")).where("s between 0 and 1").count() == odd.count()
    unlabelled = quality.quality_model(docs, labels.limit(0))
    assert {r.s for r in docs.select(unlabelled("text").alias("s")).collect()} == {0.5}


def test_toxicity_on_held_out_texts(spark):
    def insult(words, toxic, rng):  # "zork..." is a made-up insult that only the labels reveal
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(["idiot", "zorkan", "zorkel"]))
        return " ".join(words)

    docs, labels = labelled_texts(spark, insult)
    assert accuracy(toxicity.score_toxicity(docs, labels), labels, 0.3) > 0.95
    alone = toxicity.score_toxicity(frame(spark, ["you idiot", "good day", None]), labels.limit(0))
    assert [r.score for r in alone.orderBy("doc_id").collect()] == [0.5, 0, 0]


@pytest.mark.parametrize("empty", [False, True])
def test_odd_and_empty_tables(spark, workdir, empty):
    docs = odd_rows(spark).limit(0) if empty else odd_rows(spark)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    rows = docs.count()
    assert lines.drop_frequent_lines(docs).count() == rows
    assert repeats.remove_repeats(docs).count() == rows
    assert near_duplicates.near_duplicates(docs).count() == rows
    assert fingerprints.merkle_trees(docs).count() == rows
    assert toxicity.score_toxicity(docs, labels).count() == rows
    assert mixing.mix(docs, {"": 1.0} if rows else {}, docs.n_lines).count() == rows
    # The items are rows of the table itself: one text that occurs twice, each time in two rows, and one that occurs once.
    assert decontamination.find_leaks(docs, docs.selectExpr("doc_id item_id", "text").where("item_id < 4")).count() == (5 if rows else 0)
    tokens.write_tokens(docs, f"{workdir}/t", VOCABULARY, end_id=1)
    assert rows == 0 or tokens.document_offsets(spark.read.orc(f"{workdir}/t")).count() == rows


def test_line_hashes_are_hex_of_text(spark, small_dir):
    found = {r.doc_id: r for r in lines.line_dedup(spark, small_dir).collect()}
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    for r in docs:
        if found[r.doc_id].n_dropped == 0:
            assert found[r.doc_id].kept_sha256 == hashlib.sha256(r.text.encode()).hexdigest()
