"""URL rules looked up in a cascade of Bloom filters, exact for every URL of the corpus.

A rule is a host and the start of a path, such as ``example.net/en/``. The keys
of a URL are its host and parent domains, each with every path start as long as
some rule's. ``build_cascade`` encodes the rules' keys in a first Bloom filter, the
corpus keys that pass it wrongly in a second, the rules that pass that one in a
third, and so on until no key passes wrongly. A lookup walks the levels inside a
Spark expression: no join, and no false answer for any key of the corpus.

The more keys the corpus has for each listed one, the more bits and hashes the first filter gets, so that about
half as many keys pass it wrongly as are listed. So the cascade grows with the rules and the logarithm of the corpus.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantsync.sources import materialize

BITS_PER_KEY = 10
HASHES = 5
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass
class Level:
    """One Bloom filter: its bits in words of 32, the number of the level, which seeds its hashes, and how many those are."""

    number: int
    words: list[int]
    hashes: int = HASHES

    def positions(self, key: Column) -> list[Column]:
        return _positions(key, self.number, 32 * len(self.words), self.hashes)

    def passes(self, key: Column) -> Column:
        bits = F.from_json(F.lit(json.dumps(self.words)), "array<bigint>")
        tests = [
            F.shiftrightunsigned(F.get(bits, F.shiftright(p, 5).cast("int")), 0).bitwiseAND(_bit(p)) != 0
            for p in self.positions(key)
        ]
        out = tests[0]
        for test in tests[1:]:
            out = out & test
        return out


def _positions(key: Column, number: int, size: int, hashes: int) -> list[Column]:
    return [F.pmod(F.xxhash64(F.lit(number), F.lit(k), key), F.lit(size)) for k in range(hashes)]


def _bit(position: Column) -> Column:
    """The bit of a position in its word of 32, as a power of two."""
    return F.pow(F.lit(2.0), position.bitwiseAND(F.lit(31))).cast("long")


@dataclass
class Cascade:
    """Exact membership of the listed keys among all keys that it was built over."""

    levels: list[Level] = field(default_factory=list)

    def contains(self, key: Column) -> Column:
        answer = F.lit(len(self.levels) % 2 == 1)
        for i in reversed(range(len(self.levels))):
            answer = F.when(~self.levels[i].passes(key), F.lit(i % 2 == 1)).otherwise(answer)
        return answer


def _encode(keys: DataFrame, number: int, count: int, hashes: int = HASHES) -> Level:
    size = 32 * max(1, math.ceil(count * BITS_PER_KEY * hashes / HASHES / 32))
    words = (
        keys.select(F.explode(F.array(*_positions(F.col("key"), number, size, hashes))).alias("at"))
        .groupBy(F.shiftright("at", 5).alias("word"))
        .agg(F.bit_or(_bit(F.col("at"))).alias("bits"))
        .collect()  # the filter itself: some ten bits for each encoded key
    )
    out = [0] * (size // 32)
    for row in words:
        out[row["word"]] = row["bits"]
    return Level(number, out, hashes)


def build_cascade(listed: DataFrame, universe: DataFrame, run_dir: str) -> Cascade:
    """A cascade that tells the ``listed`` keys from all others of ``universe``; both have a column ``key``.

    Null keys are left out; repeated ones count once. With no listed key, nothing is a member.
    """
    spark = listed.sparkSession
    inside = listed.where("key is not null").distinct()
    count = inside.count()
    if not count:
        return Cascade()
    others = universe.agg(F.approx_count_distinct("key")).first()[0]
    # With two bits for each hash, every hash lets less than half of the other keys pass.
    hashes = max(HASHES, math.ceil(math.log2(2 * max(others, 1) / count)))
    cascade = Cascade([_encode(inside, 0, count, hashes)])
    outside = universe.where(F.col("key").isNotNull() & cascade.levels[0].passes(F.col("key"))).distinct()
    outside = materialize(spark, outside.join(inside, "key", "left_anti"), run_dir, "passes-1")
    while count := outside.count():
        cascade.levels.append(_encode(outside, len(cascade.levels), count))
        wrong = inside.where(cascade.levels[-1].passes(F.col("key")))
        inside, outside = outside, materialize(spark, wrong, run_dir, f"passes-{len(cascade.levels)}")
    return cascade


def host_of(url: Column) -> Column:
    """What lies between ``://`` and the path, query or fragment, with A-Z lower-cased; empty without ``://``."""
    return F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """The path with its slash, without query and fragment; empty if there is none."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    start = F.instr(url, "://")
    return F.coalesce(F.when(start > 0, url.substr(start + 3, F.length(url))), F.lit(""))


def url_keys(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """All keys under which a rule of these shapes could fit the URL."""
    depth = max((h.count(".") + 1 for h, _ in rules), default=0)
    lengths = sorted({len(p) for _, p in rules})
    keys = [
        F.when(
            (F.length(host) > 0) & (F.length(path) >= n), F.concat(F.substring_index(host, ".", -k), F.left(path, F.lit(n)))
        )
        for k in range(1, depth + 1)
        for n in lengths
    ]
    return F.array_distinct(F.array_compact(F.array(*keys))) if keys else F.array().cast("array<string>")


def judge_urls(urls: DataFrame, rules: dict[tuple[str, str], str], run_dir: str, default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to rows with a ``url``.

    ``rules`` maps (host, path start) to ``allow`` or ``block``. A rule fits its host
    and all subdomains; the longest that fits decides (host and path together), and
    ``default`` where none does. A null URL, or one without ``://``, has an empty host
    and fits no rule. Columns of these names in ``urls`` are replaced.
    """
    spark = urls.sparkSession
    parsed = urls.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    keys = url_keys(F.col("host"), F.col("path"), list(rules))

    def table(verdicts: set[str]) -> DataFrame:
        listed = [F.lit(host + path) for (host, path), verdict in rules.items() if verdict in verdicts]
        return spark.range(1).select(F.explode(F.array(*listed).cast("array<string>")).alias("key"))

    known = build_cascade(
        table({"allow", "block"}), parsed.select(F.explode(keys).alias("key")), f"{run_dir}/rules"
    )
    blocked = build_cascade(table({"block"}), table({"allow"}), f"{run_dir}/blocked")
    fitting = F.filter(keys, known.contains)
    longest = F.array_max(F.transform(fitting, lambda key: F.struct(F.length(key).alias("n"), key.alias("key"))))
    return parsed.withColumn("rule", longest["key"]).withColumn(
        "verdict",
        F.when(F.col("rule").isNull(), F.lit(default))
        .when(blocked.contains(F.col("rule")), F.lit("block"))
        .otherwise(F.lit("allow")),
    )
