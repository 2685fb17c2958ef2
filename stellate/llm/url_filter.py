"""URL filtering by rules and by a list of unwanted pages.

Rules name a host with its subdomains and the beginning of a path; the longest
fitting rule decides. All other URLs are looked up in a list of unwanted
canonical URLs: a blocked Bloom filter, small enough for every executor, lets
possible hits pass to an exact join that removes its false positives. Only
those possible hits are shuffled.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint
from ..sources.tables import read_table


class Rule(NamedTuple):
    host: str
    path: str
    verdict: str


RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)

# Each block has four words of 64 bits; a URL sets one bit in each.
WORDS = 4
URLS_PER_BLOCK = 16
# Keeps the filter under 32 MB. A longer list still gives right results, with more false positives to join.
MOST_BLOCKS = 1 << 19

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_and_path(url: str = "url") -> tuple[Column, Column]:
    """Lower-case host and the path of a URL; both empty for NULL or without ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(F.col(url).cast("string"), _URL, k), F.lit(""))
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def canonical(url: str = "url") -> Column:
    """One spelling for URLs of the same page: no scheme, mobile or www prefix, fragment, tracking parameter or final slash."""
    host, path = host_and_path(url)
    query = F.regexp_extract(F.coalesce(F.col(url).cast("string"), F.lit("")), r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(r"^(utm_\w*|ref|fbclid|gclid)=")))
    return F.concat(F.regexp_replace(host, r"^(www|m)\.", ""), F.regexp_replace(path, r"/+$", ""), F.lit("?"), F.array_join(kept, "&"))


def fitting_rule(rules: tuple[Rule, ...]) -> tuple[Column, Column]:
    """Name and verdict of the longest rule that fits the columns host and path, else NULL."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: (len(r.host) + len(r.path), len(r.host))):
        fits = ((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path)
        name, verdict = F.when(fits, r.host + r.path).otherwise(name), F.when(fits, r.verdict).otherwise(verdict)
    return name, verdict


def _bits(url: str) -> list[Column]:
    """For each word of a block, the bit that a URL sets there."""
    return [F.expr(f"shiftleft(1L, cast(pmod(xxhash64({url}, {k}), 64) as int))") for k in range(WORDS)]


def listed_rows(rows: DataFrame, listed: DataFrame) -> DataFrame:
    """Those ``rows`` whose ``canonical`` column is in ``listed`` (canonical), each once.

    NULLs match nothing and repeats in the list change nothing.
    """
    # The list may be costly to make and is needed three times.
    listed = checkpoint(listed.where("canonical is not null").distinct())
    count = listed.count()
    blocks = min(MOST_BLOCKS, 1 << max(4, math.ceil(math.log2(count / URLS_PER_BLOCK + 1))))
    block = F.pmod(F.xxhash64("canonical"), F.lit(blocks)).alias("_block")
    bloom = listed.select(block, *[b.alias(f"_word{k}") for k, b in enumerate(_bits("canonical"))])
    bloom = bloom.groupBy("_block").agg(*[F.bit_or(f"_word{k}").alias(f"_word{k}") for k in range(WORDS)])
    hit = F.lit(True)
    for k, b in enumerate(_bits("canonical")):
        hit = hit & (F.col(f"_word{k}").bitwiseAND(b) != 0)
    possible = rows.withColumn("_block", block).join(F.broadcast(bloom), "_block").where(hit).select(rows.columns)
    # The second key makes both sides exchange rows, so that one very frequent URL can be split.
    pad = F.length("canonical").alias("_pad")
    return possible.withColumn("_pad", pad).join(listed.select("canonical", pad), ["canonical", "_pad"], "left_semi").select(rows.columns)


def junk_urls(pages: DataFrame, runs: int = 20) -> DataFrame:
    """Canonical URLs of pages whose html is littered with signs: ``runs`` or more threefold ``# * $ % &``."""
    littered = F.regexp_count(F.col("html").cast("string"), F.lit(r"([#*$%&])\1\1")) >= runs
    return pages.where(littered).select(canonical().alias("canonical"))


def judge_urls(pages: DataFrame, listed: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """page_id, host, path, rule, verdict and listed for every page.

    The longest fitting rule gives the verdict. Without one, listed URLs are blocked and all
    others, NULL URLs included, allowed. Needs page_id and url; page_id must be unique.
    """
    host, path = host_and_path()
    name, verdict = fitting_rule(rules)
    seen = pages.select("page_id", host.alias("host"), path.alias("path"), canonical().alias("canonical"))
    seen = seen.withColumn("rule", name).withColumn("verdict", verdict)
    found = listed_rows(seen.select("page_id", "canonical"), listed).select("page_id").distinct().withColumn("listed", F.lit(True))
    return seen.join(found, "page_id", "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("verdict", F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"),
        F.coalesce("listed", F.lit(False)).alias("listed"),
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every stored page's URL; every capture of a URL is blocked once one of them is junk."""
    pages = read_table(spark, folder, "pages")
    return judge_urls(pages.select("page_id", "url"), junk_urls(pages))
