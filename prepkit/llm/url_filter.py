"""Filtering web pages by rules for hosts and by a list of blocked URLs.

The list may be long, and most pages aren't on it. A blocked Bloom filter of the listed URLs,
small enough to send everywhere, lets possible hits through; only those are joined with the
list itself, which removes what the filter passed by mistake.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rules as (verdict, host, path).
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
# The filter has at most so many blocks of 64 bits, about 40 MB as a broadcast table; a longer
# list fills them more, which lets more pages through to the join but changes no result.
MOST_BLOCKS = 1 << 20
URLS_PER_BLOCK = 5
BITS_PER_URL = 4

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, _CAPITALS, _SMALL), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: Column) -> Column:
    """Host and path without ``www.``, ``m.``, a page's extension and slashes at the end.

    Scheme, query and fragment don't count. Null and URLs without a host give null.
    """
    name = F.regexp_replace(host(url), r"^(www|m)\.", "")
    place = F.regexp_replace(path(url), r"(\.html?|/index\.html?)?/*$", "")
    return F.when(host(url) != "", F.concat(name, place))


def rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits, as ``struct<rule, verdict>``; null if none does.

    A rule fits its host and all hosts below it, if the path starts with the rule's.
    """
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, name, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(start)
        out = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def _bits(url: Column) -> Column:
    """The bits that a URL sets in its block: four of 64, by four parts of one hash."""
    out = F.lit(0).cast("bigint")
    for i in range(BITS_PER_URL):
        place = F.shiftrightunsigned(F.xxhash64(url, F.lit("bits")), 6 * i).bitwiseAND(63).cast("int")
        out = out.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), place))
    return out


def _block(url: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(url), F.lit(blocks)).cast("int")


def judge(pages: DataFrame, listed: DataFrame, url: str = "url", listed_url: str = "url", rules=RULES) -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) to each page.

    The longest rule that fits decides. Where none does, a page is blocked if its canonical
    URL is that of a listed one. A null URL, or one without a host, is allowed. Repeated
    pages and listed URLs change nothing. Columns already so named are replaced.
    """
    wanted = listed.select(canonical(F.col(listed_url)).alias("_url")).where("_url is not null").distinct()
    blocks = max(1, min(MOST_BLOCKS, wanted.count() // URLS_PER_BLOCK))
    bloom = wanted.groupBy(_block(F.col("_url"), blocks).alias("_block")).agg(F.bit_or(_bits(F.col("_url"))).alias("_set"))

    judged = pages.withColumns({"host": host(F.col(url)), "path": path(F.col(url))}) \
        .withColumn("_rule", rule(F.col("host"), F.col("path"), rules)) \
        .withColumn("_url", F.when(F.col("_rule").isNull(), canonical(F.col(url)))) \
        .withColumn("_block", _block(F.col("_url"), blocks)) \
        .join(F.broadcast(bloom), "_block", "left")
    own = _bits(F.col("_url"))
    passed = F.coalesce(F.col("_set").bitwiseAND(own) == own, F.lit(False))
    # Only possible hits are joined with the list; in one outer join, all other pages would
    # be shuffled too, under one null key.
    hits = judged.where(passed).join(wanted.withColumn("_listed", F.lit(True)), "_url", "left")
    return hits.unionByName(judged.where(~passed).withColumn("_listed", F.lit(False))).withColumns({
        "rule": F.col("_rule.rule"),
        "verdict": F.coalesce("_rule.verdict", F.when(F.col("_listed"), "block"), F.lit("allow")),
    }).drop("_rule", "_url", "_block", "_set", "_listed")
