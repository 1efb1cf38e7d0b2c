"""Document fingerprints as Merkle trees over sections and paragraphs.

The hash of a paragraph covers its exact text, that of a section its paragraphs and
the root all sections. Equal texts have equal roots; where roots differ, only the
branches that differ need a closer look, which locates the edits. Sections end at
blank lines, paragraphs at line feeds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from banklens.llm.common import text_or_empty

_SECTION_START = r"(?<=\n\n)(?=[^\n])"
_PARAGRAPH_START = r"(?<=\n)(?=[^\n])"
#: Up to three words with the white space behind them; a phrase ends with its sentence or line.
_PHRASE = r"(?:\S*[^\s.!?] +){0,2}\S+\s*|\s+"


def _sections(text: Column) -> Column:
    """Array of sections, each with its ``hash`` and the hashes of its ``paragraphs``."""
    hashed = F.transform(
        F.split(text, _SECTION_START, -1),
        lambda section: F.transform(F.split(section, _PARAGRAPH_START, -1), lambda p: F.sha2(p, 256)),
    )
    return F.transform(
        hashed, lambda paragraphs: F.struct(F.sha2(F.array_join(paragraphs, ""), 256).alias("hash"), paragraphs.alias("paragraphs"))
    )


def phrases(text: Column) -> Column:
    """Hashes of the distinct short phrases of ``text``, which grade how much of a branch is new."""
    found = F.regexp_extract_all(text, F.lit(_PHRASE), F.lit(0))
    return F.array_distinct(F.transform(found, lambda phrase: F.xxhash64(phrase)))


def root(sections: Column) -> Column:
    return F.sha2(F.array_join(F.transform(sections, lambda s: s["hash"]), ""), 256)


def likeness(root_a: Column, phrases_a: Column, root_b: Column, phrases_b: Column) -> Column:
    """1 for equal roots, else the part of the larger text's phrases that both texts have."""
    larger = F.greatest(F.size(phrases_a), F.size(phrases_b), F.lit(1))
    return F.when(root_a == root_b, 1.0).otherwise(F.size(F.array_intersect(phrases_a, phrases_b)) / larger)


def merkle_trees(docs: DataFrame) -> DataFrame:
    """The tree of every document: ``doc_id``, ``fingerprint`` (the root) and ``sections``.

    A NULL text counts as empty, which is one section with one empty paragraph. Rows
    that repeat get a tree each.
    """
    trees = docs.select("doc_id", _sections(text_or_empty()).alias("sections"))
    return trees.select("doc_id", root(F.col("sections")).alias("fingerprint"), "sections")


def edited_paragraphs(before: DataFrame, after: DataFrame) -> DataFrame:
    """Where two versions of a corpus differ: paragraphs of ``after`` that ``before`` lacks.

    Takes two results of :func:`merkle_trees` and returns ``doc_id``, ``section`` and
    ``paragraph`` (both from 0). Documents with equal roots and sections with equal
    hashes are left out before any paragraph is looked at. A document that only
    ``after`` has counts as new throughout; a removed paragraph shows no position.
    """
    changed = after.join(before.select("doc_id", "fingerprint"), ["doc_id", "fingerprint"], "left_anti")
    old = before.select("doc_id", F.explode("sections").alias("s"))
    sections = changed.select("doc_id", F.posexplode("sections").alias("section", "s")).select("doc_id", "section", "s.hash", "s.paragraphs")
    sections = sections.join(old.select("doc_id", "s.hash"), ["doc_id", "hash"], "left_anti")
    paragraphs = sections.select("doc_id", "section", F.posexplode("paragraphs").alias("paragraph", "hash"))
    return paragraphs.join(
        old.select("doc_id", F.explode("s.paragraphs").alias("hash")), ["doc_id", "hash"], "left_anti"
    ).select("doc_id", "section", "paragraph")


def compare_versions(versions: DataFrame) -> DataFrame:
    """Fingerprints of each text and its edited version, and how alike they are.

    ``versions`` has ``doc_id``, ``text``, ``edited`` and ``other`` (an unrelated text
    to compare with). Returns ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_other``. NULL
    texts count as empty; two empty texts are alike, an empty and another text are not.
    """
    names = ("text", "edited", "other")
    texts = versions.select("doc_id", *(F.coalesce(n, F.lit("")).alias(n) for n in names))
    parts = texts.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        *(root(_sections(F.col(n))).alias(f"{n}_root") for n in names),
        *(phrases(F.col(n)).alias(f"{n}_phrases") for n in names),
    )

    def near(other: str) -> Column:
        return likeness(F.col("text_root"), F.col("text_phrases"), F.col(f"{other}_root"), F.col(f"{other}_phrases"))

    return parts.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        F.col("text_root").alias("fingerprint"),
        F.col("edited_root").alias("edited_fingerprint"),
        near("edited").alias("near_edited"),
        near("other").alias("near_other"),
    )
