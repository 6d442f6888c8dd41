"""URL verdicts: host and path rules first, then a list of URLs behind a blocked Bloom filter.

The filter is a small table: one row per block of eight 64-bit words, in which every listed URL sets one bit per
word. Its number of blocks is bounded, so it can always be broadcast; a list that outgrows it only lets more URLs
through to the next step. That step joins the possible hits to the list itself, which removes false positives, so
verdicts are exact whatever the filter says.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starfold.session import checkpoint_root

#: 131,072 blocks of 64 bytes: 8 MB to broadcast at most, room for about 4 million URLs at 16 bits each.
MOST_BLOCKS = 1 << 17
BITS_PER_URL = 16
WORDS = 8
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Query parameters that do not change the page.
TRACKING = r"(?i)(^|&)(utm_[^=&]*|gclid|fbclid|ref)(=[^&]*)?(?=&|$)"


@dataclass(frozen=True)
class Rule:
    """Verdict for a host with all its subdomains, where the path starts with ``path``."""
    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (Rule("org", "/", "allow"), Rule("example.org", "/es/", "block"), Rule("example.org", "/en/1", "block"),
         Rule("com", "/fr/", "allow"), Rule("com", "/de/", "block"))


def after_scheme(url: Column) -> Column:
    """What follows the first ``://``; empty for null and for text without it."""
    at = F.locate("://", url)
    return F.when(at > 0, F.substr(url, at + 3)).otherwise("")


def host_of(rest: Column) -> Column:
    return F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER)


def path_of(rest: Column) -> Column:
    return F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def canonical(url: Column) -> Column:
    """Host without ``www.`` and port, path without closing slashes, query without tracking; null if no host."""
    rest = after_scheme(url)
    host = F.regexp_replace(host_of(rest), r"^www\.|:\d+$", "")
    asked = F.regexp_replace(F.regexp_extract(rest, r"^[^?#]*\?([^#]*)", 1), TRACKING, "")
    asked = F.regexp_replace(asked, "^&+", "")
    return F.when(host != "", F.concat(host, F.regexp_replace(path_of(rest), "/+$", ""),
                                       F.when(asked != "", F.concat(F.lit("?"), asked)).otherwise("")))


def marks(url: Column, blocks: int) -> list[Column]:
    """The block of a URL, and its bit in each of the block's words."""
    bits = F.xxhash64(url, F.lit(1))
    return [F.pmod(F.xxhash64(url), F.lit(blocks)).alias("block"),
            *[F.call_function("shiftleft", F.lit(1).cast("long"),
                              F.shiftrightunsigned(bits, 6 * i).bitwiseAND(63).cast("int")).alias(f"w{i}")
              for i in range(WORDS)]]


def bloom_filter(listed: DataFrame, blocks: int) -> DataFrame:
    """One row per block that has a URL."""
    return (listed.select(*marks(F.col("canonical"), blocks)).groupBy("block")
            .agg(*[F.bit_or(f"w{i}").alias(f"f{i}") for i in range(WORDS)]))


def judge_urls(pages: DataFrame, listed: DataFrame, rules: tuple[Rule, ...] = RULES,
               most_blocks: int = MOST_BLOCKS) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict (allow or block) and listed.

    The longest fitting rule decides. Where none fits, pages whose canonical URL is listed are blocked and all
    others allowed. ``listed`` has a column ``url``; repeated, null and host-less entries in it count for nothing.
    Null URLs have an empty host and path and are allowed.
    """
    checkpoint_root(pages.sparkSession)
    block = listed.select(canonical(F.col("url")).alias("canonical")).where("canonical is not null").distinct().checkpoint()
    blocks = min(most_blocks, max(1, block.count() * BITS_PER_URL // (64 * WORDS) + 1))
    rest = after_scheme(F.col("url"))
    found = pages.select("page_id", "url", host_of(rest).alias("host"), path_of(rest).alias("path"))
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.name)):
        fits = ((F.col("host") == r.host) | F.endswith(F.col("host"), F.lit("." + r.host))) & F.startswith(F.col("path"), F.lit(r.path))
        name, verdict = F.when(fits, r.name).otherwise(name), F.when(fits, r.verdict).otherwise(verdict)
    ruled = found.select("page_id", "host", "path", name.alias("rule"), verdict.alias("verdict"),
                         F.coalesce(canonical(F.col("url")), F.lit("")).alias("canonical"))
    probed = (ruled.select("*", *marks(F.col("canonical"), blocks))
              .join(F.broadcast(bloom_filter(block, blocks)), "block", "left"))
    hit = F.lit(True)
    for i in range(WORDS):
        hit = hit & (F.col(f"f{i}").bitwiseAND(F.col(f"w{i}")) != 0)
    probed = probed.select(*ruled.columns, F.coalesce(hit, F.lit(False)).alias("possible"))
    sure = (probed.where("possible").join(block.withColumn("listed", F.lit(True)), "canonical", "left")
            .unionByName(probed.where("not possible").withColumn("listed", F.lit(False))))
    return sure.select("page_id", "host", "path", "rule",
                       F.coalesce("verdict", F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"),
                       F.coalesce("listed", F.lit(False)).alias("listed"))
