"""Toxic text by weak supervision.

Many simple voters look for words, word beginnings and phrases. A generative model
estimates from their agreement alone how far each can be trusted and which repeat each
other, and gives every text a probability of being toxic. A linear classifier trained
on these probabilities then scores the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from banklens.llm.common import read_table, text_or_empty
from banklens.llm.training import Logistic, held_out, labelled_sample

#: Labelled documents of each class that the voters and the classifier learn from.
SAMPLE_DOCUMENTS = 4000
#: Word beginnings found in labelled text that become voters of their own.
LEARNT_VOTERS = 120
FLAGGED = 0.3

#: Voters that need no labels: each votes when one of its words or phrases occurs.
LEXICON = {
    "English insults": "idiot, moron, stupid, imbecile, loser, scum, pathetic, worthless, disgusting, dumbass, jerk, scumbag",
    "German insults": "idiot, dummkopf, trottel, arschloch, abschaum, vollpfosten, schwachkopf, widerling",
    "French insults": "imbécile, crétin, connard, abruti, ordure, minable, débile",
    "Spanish insults": "imbécil, estúpido, cretino, basura humana, gilipollas, inútil, asqueroso",
    "threats": "i will kill you, i will hurt you, you will pay for this, watch your back",
    "dismissals": "shut up, go to hell, drop dead, kill yourself, nobody likes you",
}

_WORD = re.compile(r"[^\W\d_]+")
_STEM_LENGTHS = range(4, 11)


def _stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct word beginnings of each text."""
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"], strict=True):
            words = set(_WORD.findall(text.as_py().lower()))
            stems = list({w[:n] for w in words for n in _STEM_LENGTHS if len(w) >= n})
            yield pa.RecordBatch.from_arrays([pa.array(stems, pa.string()), pa.array([label.as_py()] * len(stems), pa.int32())], ["stem", "label"])


def learn_stems(sample: DataFrame) -> list[str]:
    """Word beginnings that mark toxic text in ``sample``, the most frequent first.

    A beginning qualifies when it occurs in at least 1 % (and three) of the toxic texts
    and is twenty times as frequent there as in the clean ones. Of beginnings that extend
    one another, the longest that is as frequent as the shortest stands for all.
    """
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    counts = sample.select("text", "label").mapInArrow(_stems, "stem string, label int").groupBy("stem").agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")
    )
    marked = counts.where((F.col("toxic") >= max(3, toxic / 100)) & (F.col("toxic") * (clean + 1) >= 20 * (F.col("clean") + 0.5) * (toxic + 1)))
    found: dict[str, int] = {}
    for row in marked.orderBy(F.desc("toxic"), F.length("stem"), "stem").limit(40 * LEARNT_VOTERS).collect():
        stem, times = row["stem"], row["toxic"]
        shorter = next((s for s in found if stem.startswith(s)), None)
        if shorter is None:
            found[stem] = times
        elif found[shorter] == times:
            del found[shorter]
            found[stem] = times
    return sorted(found, key=lambda s: (-found[s], s))[:LEARNT_VOTERS]


def _vote(voters: list[list[str]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds the numbers of the voters that fire on each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_phrase: dict[str, list[int]] = {}
        for number, phrases in enumerate(voters):
            for phrase in phrases:
                by_phrase.setdefault(phrase, []).append(number)
        automaton = ahocorasick.Automaton()
        for phrase, numbers in by_phrase.items():
            automaton.add_word(phrase, (len(phrase), numbers))
        automaton.make_automaton()
        for batch in batches:
            votes = []
            for item in batch["text"]:
                text, fired = item.as_py().lower(), set()
                for end, (length, numbers) in automaton.iter(text):
                    if end < length or not text[end - length].isalpha():
                        fired.update(numbers)
                votes.append(sorted(fired))
            yield batch.drop_columns(["text"]).append_column("votes", pa.array(votes, pa.list_(pa.int32())))

    return run


def _matrix(votes: list[list[int]], voters: int) -> np.ndarray:
    """A row per text and a column per voter; the last column votes where no other does."""
    matrix = np.zeros((len(votes), voters + 1))
    for row, numbers in enumerate(votes):
        matrix[row, numbers if len(numbers) else voters] = 1
    return matrix


def label_model(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Probability that each text is toxic, from the agreement of its voters alone.

    Expectation maximisation over how often each voter fires on toxic and on clean
    texts. A voter that does not fire abstains. Voters that fire together more often
    than their accuracies explain share their weight, so repeats do not count twice.
    """
    toxic = 0.9 - 0.85 * votes[:, -1]
    residual = np.zeros((votes.shape[1],) * 2)
    for belief in (weights * toxic, weights * (1 - toxic)):
        apart = votes - belief @ votes / belief.sum()
        residual += (apart * belief[:, None]).T @ apart
    spread = np.sqrt(np.diag(residual)) + 1e-9
    repeats = np.clip(residual / np.outer(spread, spread), 0, 1)
    np.fill_diagonal(repeats, 1)
    share = 1 / (repeats**2).sum(1)
    moved, rounds = 1.0, 0
    while moved > 1e-5:
        beliefs = (weights * toxic, weights * (1 - toxic))
        rates = [(belief @ votes + 0.01) / (belief.sum() + 0.02) for belief in beliefs]
        prior = np.clip(weights @ toxic / weights.sum(), 1e-6, 1 - 1e-6)
        evidence = np.log(prior / (1 - prior)) + votes @ (share * np.log(rates[0] / rates[1]))
        change = 1 / (1 + np.exp(-np.clip(evidence, -50, 50))) - toxic
        change *= 10 / (10 + rounds)  # ever smaller steps, so that beliefs settle instead of swinging
        moved, toxic, rounds = np.abs(change).max(), toxic + change, rounds + 1
    return toxic


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Probability that each text is toxic.

    ``labels`` (``doc_id``, ``toxic`` 0 or 1) only serves to find word beginnings worth a
    vote and to choose the texts to train on. Returns one row per row of ``docs``:
    ``doc_id``, ``held_out`` (never learnt from) and ``score``. A NULL text counts as
    empty. Without any labelled text the voters of :data:`LEXICON` decide alone: a text on
    which one fires scores 0.5, any other 0.
    """
    sample = labelled_sample(docs, labels, "toxic", SAMPLE_DOCUMENTS)
    voters = [words.split(", ") for words in LEXICON.values()] + [[stem] for stem in learn_stems(sample)]
    vote = _vote(voters)
    rows = sample.select("weight", "text").mapInArrow(vote, "weight double, votes array<int>").collect()
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    if rows:
        votes, weights = _matrix([r["votes"] for r in rows], len(voters)), np.array([r["weight"] for r in rows])
        model = Logistic(votes, label_model(votes, weights), weights)
    else:
        def model(votes: np.ndarray) -> np.ndarray:
            return 0.5 - 0.5 * votes[:, -1]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in vote(batches):
            scores = model(_matrix(batch["votes"].to_pylist(), len(voters)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores)], ["doc_id", "score"])

    return texts.mapInArrow(score, "doc_id long, score double").select("doc_id", held_out().alias("held_out"), "score")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, and whether it is flagged."""
    scored = score_toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= FLAGGED).cast("int"))
