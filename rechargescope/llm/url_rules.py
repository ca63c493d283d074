"""Judge urls by a list of hosts and paths through a blocked Bloom filter and an exact join.

The filter has a fixed size, so it can be sent to every executor however long
the list grows.  Only keys that may be listed reach the join, which decides.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rechargescope.llm.shared import same

#: 65,536 blocks of eight 64-bit words: 4 MiB, for some 3 million entries at one false hit in a hundred.
BLOCKS, WORDS = 1 << 16, 8


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased, and path without query and fragment; both empty for a null or a url without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def bloom_filter(keys: DataFrame) -> np.ndarray:
    """Filter words (BLOCKS, WORDS) of a table with a 64-bit ``key``; its size doesn't depend on the table's.

    The upper 16 bits of a key name its block; six of the lower 48 bits name the bit to set in each of the eight words.
    """
    word = F.explode(F.sequence(F.lit(0), F.lit(WORDS - 1)))
    bits = keys.select("key", word.alias("word")).select(
        F.expr("cast(shiftrightunsigned(key, 48) as int)").alias("block"), "word",
        F.expr("shiftleft(1L, cast(shiftright(key, 6 * word) & 63 as int))").alias("bit"))
    table = np.zeros((BLOCKS, WORDS), dtype=np.int64)
    for row in bits.groupBy("block", "word").agg(F.bit_or("bit").alias("bits")).toLocalIterator():
        table[row["block"], row["word"]] = row["bits"]
    return table


def may_hold(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each 64-bit key may be in the filter; never False for one that is."""
    keys = keys.astype(np.int64).view(np.uint64)
    bit = (keys[:, None] >> np.arange(0, 6 * WORDS, 6, dtype=np.uint64)) & np.uint64(63)
    return ((table.view(np.uint64)[(keys >> np.uint64(48)).astype(np.int64)] >> bit) & np.uint64(1)).all(axis=1)


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """One row per page: page_id, host, path, rule and verdict.

    ``rules`` has host, path and verdict (``allow`` or ``block``).  A rule fits
    its host and all subdomains if the page's path starts with the rule's.  The
    longest rule that fits decides; of equally long ones that with the longer
    host, and of contradictory entries ``block``.  Urls that no rule fits get a
    null rule and the verdict ``otherwise``.  Null urls have an empty host and
    path, which no rule fits; repeated pages are judged each.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    listed = rules.where("host <> ''").groupBy("host", "path").agg(F.max("verdict").alias("verdict")).select(
        F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "verdict", F.xxhash64("host", "path").alias("key"))
    # The few (labels in the host, characters in the path) that rules have say which keys a url can match.
    shapes = [(r[0], r[1]) for r in listed.select(
        F.size(F.split("rule_host", r"\.")), F.length("rule_path")).distinct().collect()]
    shape = F.explode(F.array(*[F.struct(F.lit(n).alias("labels"), F.lit(m).alias("chars")) for n, m in shapes])
                      .cast("array<struct<labels:int,chars:int>>"))
    keys = parts.select("host", "path").distinct().select("host", "path", shape.alias("shape")).where(
        "size(split(host, '[.]')) >= shape.labels and length(path) >= shape.chars").select(
        "host", "path", F.expr("substring_index(host, '.', -shape.labels)").alias("rule_host"),
        F.expr("left(path, shape.chars)").alias("rule_path"))
    table = pages.sparkSession.sparkContext.broadcast(bloom_filter(listed))

    @F.pandas_udf("boolean")
    def listed_perhaps(key: pd.Series) -> pd.Series:
        return pd.Series(may_hold(table.value, key.to_numpy()))

    hits = keys.where(listed_perhaps(F.xxhash64("rule_host", "rule_path"))).join(
        listed.drop("key"), ["rule_host", "rule_path"])
    longest = F.struct(F.length("rule_host") + F.length("rule_path"), F.length("rule_host"))
    verdicts = hits.groupBy("host", "path").agg(
        F.max_by(F.struct(F.concat("rule_host", "rule_path").alias("rule"), "verdict"), longest).alias("found")).select(
        F.col("host").alias("_host"), F.col("path").alias("_path"), "found")
    return parts.join(verdicts, same(parts, verdicts, ["host", "path"]), "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", F.lit(otherwise)).alias("verdict"))
