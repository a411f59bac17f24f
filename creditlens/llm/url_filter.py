"""URL rules by a blocked Bloom filter and an exact join.

Every rule is a key of host and path. The filter is a table of blocks, each with
eight 64-bit words; a key belongs to one block and sets one bit in each word.
A URL asks for the keys that could cover it. Only those whose eight bits are all
set go on to the exact join with the rules, which removes false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.llm.tables import small_side

BLOCKS = 1 << 16
WORDS = [f"word{i}" for i in range(8)]


def url_host(url: str = "url") -> Column:
    """What stands between the first :// and the next /, ? or #, with A-Z lower-cased; empty without ://."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: str = "url") -> Column:
    """What follows the host up to ? or #; empty without ://."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", blocks: int = BLOCKS) -> DataFrame:
    """Judges each row of (page_id, url) by the longest rule that covers it.

    `rules` has host, path and verdict. A rule covers its host and all
    subdomains where the URL's path starts with the rule's. Returns page_id,
    host, path, rule (host and path, or null) and verdict (`default` without a
    rule). Null URLs and those without :// have neither host nor path, and no
    rule. Equal rules count once, by the alphabetically last verdict; rules
    without a host are ignored. The filter has at most `blocks` rows however
    many rules there are. Other columns are ignored.
    """
    listed = (rules.where("host <> ''").groupBy("host", F.coalesce("path", F.lit("")).alias("path"))
              .agg(F.max("verdict").alias("verdict")))
    judged = pages.select("page_id", url_host().alias("host"), url_path().alias("path"))
    lengths = sorted(r.n for r in listed.select(F.length("path").alias("n")).distinct().collect())
    labels = F.split("host", r"\.")
    depths = sorted(r.n for r in listed.select(F.size(F.split("host", r"\.")).alias("n")).distinct().collect())
    # Only suffixes with as many labels as some rule has, so that a long host costs no more than its length.
    suffixes = F.transform(F.filter(F.array(*map(F.lit, depths)).cast("array<int>"), lambda n: n <= F.size(labels)),
                           lambda n: F.array_join(F.slice(labels, -n, n), "."))
    prefixes = F.transform(F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.length("path")),
                           lambda n: F.substring("path", F.lit(1), n))
    asked = (judged.where("host <> ''").select("host", "path").distinct()
             .select("host", "path", F.explode(suffixes).alias("rule_host"), prefixes.alias("prefixes"))
             .select("host", "path", "rule_host", F.explode("prefixes").alias("rule_path")))

    possible = (_keyed(asked, "rule_host", "rule_path", blocks)
                .join(F.broadcast(bloom_filter(listed, blocks)), "block")
                .where(" and ".join(f"{w} & filter_{w} = {w}" for w in WORDS))
                .select("host", "path", "rule_host", "rule_path"))
    exact = small_side(listed.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "verdict"))
    rule = F.concat("rule_host", "rule_path")
    best = (possible.join(exact, ["rule_host", "rule_path"]).groupBy("host", "path")
            .agg(F.max(F.struct(F.length(rule).alias("size"), rule.alias("rule"), "verdict")).alias("best")))
    return judged.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def bloom_filter(rules: DataFrame, blocks: int = BLOCKS) -> DataFrame:
    """The filter's blocks that have any bit set: block and filter_word0 to filter_word7."""
    return _keyed(rules, "host", "path", blocks).groupBy("block").agg(
        *(F.bit_or(w).alias(f"filter_{w}") for w in WORDS))


def _keyed(rows: DataFrame, host: str, path: str, blocks: int) -> DataFrame:
    """Adds the block of each key and its bit in each of the block's words."""
    bits = F.xxhash64(F.lit(1), host, path)
    return rows.withColumn("bits", bits).withColumns(
        {"block": F.pmod(F.xxhash64(host, path), F.lit(blocks))}
        | {w: F.expr(f"shiftleft(1L, cast(shiftright(bits, {6 * i}) & 63 as int))") for i, w in enumerate(WORDS)})
