"""URL filtering against allow and block rules, looked up by hash.

A rule is a host with a path prefix, such as ``example.org/news/``. Each URL is
expanded into the host suffixes and path prefixes that a rule could have; the
expansions meet the rules in an equi-join on a short hash prefix, and the full
digest confirms a hit. The longest rule that fits decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from banklens.llm.common import ascii_lower, read_table
from banklens.sources.storage import materialize

#: Host, path prefix and verdict of the rules applied to crawled pages.
CRAWL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

#: Hexadecimal digits of the digest that the join compares; the rest confirms the hit.
PREFIX_DIGITS = 8

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``; empty without ``://``."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")))


def url_path(url: Column) -> Column:
    """From the end of the host to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def _n_labels(host: Column) -> Column:
    return F.size(F.split(host, r"\.", -1))


def _keyed(df: DataFrame) -> DataFrame:
    digest = F.sha2("rule", 256)
    return df.withColumns({"digest": digest, "prefix": F.substring(digest, 1, PREFIX_DIGITS)})


def rule_hits(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The deciding rule of each distinct ``url`` that any of ``rules`` fits.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``. Returns ``url``,
    ``rule`` and ``verdict``. The longest rule wins; of equally long ones the one with
    the longer host, then a block.
    """
    known = _keyed(rules.select("verdict", F.length("host").alias("host_length"), F.concat("host", "path").alias("rule")))
    # Only numbers of labels and path lengths that some rule has can match; URL syntax bounds both.
    shapes = rules.agg(
        F.collect_set(_n_labels(F.col("host"))).alias("labels"), F.collect_set(F.length("path")).alias("lengths")
    ).first()
    if not shapes["labels"]:
        return urls.select("url", F.lit("").alias("rule"), F.lit("").alias("verdict")).limit(0)
    parts = urls.where(F.col("url").isNotNull()).distinct().select(
        "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")
    )
    suffixes = parts.select("url", "path", F.explode(F.array(*[
        F.when(_n_labels(F.col("host")) >= n, F.substring_index("host", ".", -n)) for n in sorted(shapes["labels"])
    ])).alias("suffix")).where(F.col("suffix").isNotNull())
    expanded = suffixes.select("url", "suffix", F.explode(F.array(*[
        F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in sorted(shapes["lengths"])
    ])).alias("start")).where(F.col("start").isNotNull())
    found = _keyed(expanded.select("url", F.concat("suffix", "start").alias("rule"))).alias("u").join(
        known.alias("k"),
        (F.col("u.prefix") == F.col("k.prefix")) & (F.col("u.digest") == F.col("k.digest")),
    )
    rank = F.struct(F.length("k.rule"), F.col("k.host_length"), F.col("k.verdict"), F.col("k.rule").alias("rule"))
    best = found.groupBy("u.url").agg(F.max(rank).alias("best"))
    return best.select("url", "best.rule", "best.verdict")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Verdict on the URL of every row of ``pages``.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (NULL where none fits) and
    ``verdict`` (the rule's, else ``default``). A NULL URL or one without ``://`` has
    an empty host and path and gets the default. Each distinct URL is looked up once;
    the hits are written first, so that adaptive execution can split a URL that very
    many rows share.
    """
    hits = materialize(rule_hits(pages.select("url"), rules), "url-hits")
    return pages.select("page_id", "url").join(hits, "url", "left").select(
        "page_id",
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
        "rule",
        F.coalesce("verdict", F.lit(default)).alias("verdict"),
    )


def url_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts on all crawled pages under :data:`CRAWL_RULES`."""
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, tables_dir, "pages"), rules)
