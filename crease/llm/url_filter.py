"""URL filter: a blocked Bloom filter in front of an exact join with the listed URLs.

A listed entry is a canonical URL prefix: host without scheme, and the start of a path.
It covers its host, every subdomain and every longer path. A page's URL is looked up
under each host suffix and path length that the list has. The Bloom filter rejects
nearly all look-ups of unlisted prefixes; the exact join removes its false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.llm.storage import saved

#: Most 64-bit blocks of the filter (16 MB as rows), and listed entries per block.
MOST_BLOCKS = 1 << 20
ENTRIES_PER_BLOCK = 4
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def _filter_bits(key: Column) -> tuple[Column, Column]:
    """Block number (before its modulus) and the four bits of a key in that block."""
    h = F.xxhash64(key)
    bit = lambda shift: F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(h, shift).bitwiseAND(F.lit(63).cast("long")).cast("int"))
    return F.xxhash64(key, F.lit("block")), bit(0).bitwiseOR(bit(6)).bitwiseOR(bit(12)).bitwiseOR(bit(18))


def judge_urls(pages: DataFrame, listed: DataFrame, id_column: str = "page_id", url_column: str = "url", default: str = "allow") -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``.

    ``listed`` has ``host``, ``path`` and ``verdict``. The longest entry that covers a URL
    decides; ``rule`` is its host and path in one text, as in ``example.net/en/``. A URL without an entry has a null rule and ``default``.

    Null URLs and texts without ``://`` have an empty host and path, which only an entry
    for the empty host covers. Repeated pages stay repeated; a repeated entry counts once
    (the smallest verdict). Other columns are ignored.
    """
    rule = F.concat(F.translate("host", _UPPER, _LOWER), "path")
    entries = listed.where("host is not null and path is not null").groupBy(rule.alias("rule")).agg(
        F.min("verdict").alias("verdict"), F.first(F.size(F.split("host", r"\."))).alias("labels"), F.first(F.length("path")).alias("path_length")
    )
    entries = saved(entries, "listed-urls")
    shapes = entries.agg(F.count("*"), F.collect_set("labels"), F.collect_set("path_length")).first()  # lengths in a URL: a few thousand at most
    blocks = min(MOST_BLOCKS, max(1, shapes[0] // ENTRIES_PER_BLOCK + 1))
    block, bits = _filter_bits(F.col("rule"))
    bloom = entries.groupBy(F.pmod(block, F.lit(blocks)).alias("block")).agg(F.bit_or(bits).alias("filter"))

    host, path = url_parts(F.col(url_column))
    own = pages.select(F.col(id_column).alias("page_id"), host.alias("host"), path.alias("path"))
    urls = own.select("host", "path").distinct()
    labels = F.split("host", r"\.")
    up_to = lambda sizes, most: F.filter(F.lit(sorted(sizes)).cast("array<int>"), lambda n: n <= most)
    suffixes = F.transform(up_to(shapes[1], F.size(labels)), lambda n: F.array_join(F.slice(labels, F.size(labels) - n + 1, n), "."))
    starts = F.transform(up_to(shapes[2], F.length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n))
    asked = urls.select("host", "path", F.explode(suffixes).alias("suffix"))
    asked = asked.select("host", "path", F.explode(F.transform(starts, lambda s: F.concat("suffix", s))).alias("rule"))
    possible = asked.withColumn("block", F.pmod(block, F.lit(blocks))).join(F.broadcast(bloom), "block").where(bits.bitwiseAND(F.col("filter")) == bits)
    found = possible.select("host", "path", "rule").join(entries, "rule").groupBy("host", "path").agg(F.max(F.struct(F.length("rule").alias("n"), "rule", "verdict")).alias("best"))
    found = saved(found.select("host", "path", "best.rule", "best.verdict"), "judged-urls")
    return own.join(found, ["host", "path"], "left").select("page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))
