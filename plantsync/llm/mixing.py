"""Mixing text sources to target shares with a low-discrepancy schedule.

``share_targets`` turns weights into words per source. Each source's documents are
shuffled by a hash, laid end to end and cut into blocks of equal size. The
schedule is a row of slots: slot ``i`` takes the ``i``-th point of a golden-ratio
sequence through the cumulative shares to its source, so every stretch of the
schedule is close to the target mix. The r-th slot of a source takes its block
r, starting over when the blocks are used up. Running sums and ranks are taken
in parts whose totals are summed first, so a source that holds a third of all
words is spread over many tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantsync.llm.text import word_count
from plantsync.sources import materialize

#: A prime and its golden section: multiples of the second modulo the first spread evenly.
_POINTS = 2_147_483_647
_GOLDEN = 1_327_217_885
_CELLS = 4096
#: Documents of a source that one task sorts and sums; slots that one task ranks.
PART_ROWS = 4096


def share_targets(
    sizes: dict[str | None, int], weights: tuple[int, ...] = (5, 2, 1), most_repeats: int = 3
) -> dict[str | None, float]:
    """Words to take from each source, as many in all as the sources have.

    Sources are ordered by code point, null last, and take the weights in turn. None
    gives more than ``most_repeats`` times its size; what it can't give is shared
    among the others by weight.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    targets: dict[str | None, float] = {}
    rest, free = float(sum(sizes.values())), set(names)
    while free:
        unit = rest / sum(weight[s] for s in free)
        full = {s for s in free if unit * weight[s] > most_repeats * sizes[s]}
        if not full:
            return targets | {s: unit * weight[s] for s in free}
        targets |= {s: float(most_repeats * sizes[s]) for s in full}
        rest -= sum(most_repeats * sizes[s] for s in full)
        free -= full
    return targets


def _source_key(source: Column) -> Column:
    """The source as a key that joins; null has one of its own."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def _sums_before(rows: DataFrame, key: str, part: str, order: str, value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over a key's earlier rows, by (part, order), and the row's place in its part."""
    totals = rows.groupBy(key, part).agg(F.sum(value).alias("_total"))
    earlier = Window.partitionBy(key).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select(key, part, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_base"))
    inside = Window.partitionBy(key, part).orderBy(order)
    return (
        rows.withColumn("place", F.row_number().over(inside))
        .withColumn("_sum", F.sum(value).over(Window.partitionBy(key, part).orderBy("place")) - F.col(value))
        .join(bases, [key, part])
        .withColumn(name, F.col("_base") + F.col("_sum"))
        .drop("_base", "_sum")
    )


def schedule(sources: DataFrame, slots: int) -> DataFrame:
    """Slots 0 to slots - 1 as rows of (slot, key, rank): which source each takes, and its how many-th slot it is.

    ``sources`` has key, low and high: the source's stretch of the points 0 to 2**31 - 2.
    """
    spark = sources.sparkSession
    # A point finds its stretch through the cells that the stretch touches.
    cell = lambda point: F.floor(point * _CELLS / F.lit(_POINTS)).cast("int")
    stretches = sources.where("high > low").withColumn(
        "cell", F.explode(F.sequence(cell(F.col("low")), cell(F.col("high") - 1)))
    )
    points = spark.range(slots).select(
        F.col("id").alias("slot"), F.pmod(F.pmod("id", F.lit(_POINTS)) * _GOLDEN, F.lit(_POINTS)).alias("point")
    )
    taken = (
        points.withColumn("cell", cell(F.col("point")))
        .join(F.broadcast(stretches), "cell")  # _CELLS rows and one more for each source at most
        .where("point >= low and point < high")
        .select("slot", "key", F.floor(F.col("slot") / PART_ROWS).alias("stretch"), F.lit(1).alias("one"))
    )
    return _sums_before(taken, "key", "stretch", "slot", "one", "rank").select("slot", "key", "rank")


def mix_sources(docs: DataFrame, run_dir: str, block_words: int = 128, most_repeats: int = 3) -> DataFrame:
    """How much of each document a mix of all sources takes.

    ``docs`` has doc_id, text and source. Returns, for each of its rows, doc_id, source, text_hash,
    size (words), source_size, target (words wanted from the source) and taken (words of
    the document in the mix, repeats counted, at most ``most_repeats`` times its size). A
    source's taken words differ from its target by a few blocks. Documents without
    words are taken 0 times. An empty table gives no rows; the same rows give the
    same mix again.
    """
    spark = docs.sparkSession
    counted = docs.select(
        "doc_id", "source", F.xxhash64("text").alias("text_hash"), _source_key(F.col("source")).alias("key"), word_count(F.col("text")).alias("size")
    ).withColumn("order", F.xxhash64("doc_id", "key"))
    counted = materialize(spark, counted, run_dir, "sizes")
    by_source = counted.groupBy("source", "key").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
    sizes = {r["source"]: r["size"] for r in by_source}
    targets = share_targets(sizes, most_repeats=most_repeats) if by_source else {}

    # One row per source from here on: block size, blocks, and its stretch of the points.
    wanted, at, rows = [], 0.0, []
    for r in by_source:
        blocks = max(1, round(r["size"] / block_words))
        block = max(1, math.ceil(r["size"] / blocks))
        wanted.append((r["source"], r["key"], r["size"], block, math.ceil(r["size"] / block), targets[r["source"]] / block))
    slots = round(sum(w[5] for w in wanted))
    total = sum(w[5] for w in wanted) or 1.0
    for source, key, size, block, blocks, share in wanted:
        low, at = round(at / total * _POINTS), at + share
        rows.append((key, size, targets[source], block, blocks, low, round(at / total * _POINTS)))
    sources = spark.createDataFrame(
        rows, "key string, source_size long, target double, block_size long, blocks long, low long, high long"
    )
    chosen = (
        schedule(sources, slots)
        .join(F.broadcast(sources.select("key", "blocks")), "key")
        .where(F.col("rank") < most_repeats * F.col("blocks"))
        .select("key", F.pmod("rank", "blocks").alias("block"), "slot")
    )

    parts = max(1, sum(r["rows"] for r in by_source) // PART_ROWS)
    placed = _sums_before(
        counted.withColumn("part", F.pmod("order", F.lit(parts))), "key", "part", "order", "size", "start"
    ).join(F.broadcast(sources.drop("low", "high", "blocks")), "key")
    end = F.col("start") + F.col("size")
    first, last = F.floor(F.col("start") / F.col("block_size")), F.floor((end - 1) / F.col("block_size"))
    pieces = placed.withColumn(
        "block", F.explode(F.when(F.col("size") > 0, F.sequence(first, last)).otherwise(F.array(F.lit(-1).cast("long"))))
    ).withColumn(
        "words",
        F.least(end, (F.col("block") + 1) * F.col("block_size"))
        - F.greatest(F.col("start"), F.col("block") * F.col("block_size")),
    )
    return (
        pieces.join(chosen, ["key", "block"], "left")
        .groupBy("key", "part", "place", "doc_id", "source", "text_hash", "size", "source_size", "target")
        .agg(F.coalesce(F.sum(F.when(F.col("slot").isNotNull(), F.col("words"))), F.lit(0)).alias("taken"))
        .drop("key", "part", "place")
    )


def repeat_by_mix(docs: DataFrame, run_dir: str, block_words: int = 128, most_repeats: int = 3) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, rounded to whole documents.

    All columns are kept; rows that repeat doc_id, source and text are taken alike.
    """
    taken = mix_sources(docs, run_dir, block_words, most_repeats).where("size > 0")
    copies = (
        taken.groupBy(F.struct("doc_id", "source", "text_hash").alias("id"))
        .agg(F.round(F.max(F.col("taken") / F.col("size"))).cast("int").alias("copies"))
        .where("copies > 0")
    )
    packed = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
        F.struct("doc_id", "source", F.xxhash64("text").alias("text_hash")).alias("id"),
    )
    repeated = packed.join(copies, "id").select("row", F.explode(F.sequence(F.lit(1), "copies")))
    return repeated.select("row.*")
