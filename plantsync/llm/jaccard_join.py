"""Documents whose sets of word n-grams are similar, by a grouped prefix join.

Two sets can reach a Jaccard similarity only if they share one of the first few
n-grams (the prefix) in some common order. The order puts n-grams that are frequent
over all documents last, going by a sketch of fixed size, so boilerplate rarely
stands in a prefix. Documents with equal sets become one; sets with equal size and
prefix become one group; groups that share a prefix n-gram are candidates.

Links are found in two passes, neither of which lists all pairs of a large family of
copies. First every set is compared with one leader of its group and of each
n-gram in its prefix: linear work, which joins most copies. Then only pairs that are
still in different components are compared, after bounds on size and on the parity
of hashed n-grams have excluded most. Every comparison is exact (up to hash
collisions of 58 bits), so components are those of the full similarity graph.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from plantsync.llm.components import connected_components
from plantsync.llm.text import bound_batches, find_words, hash_ngrams, hash_words, lower_ascii, mix, slices, utf8
from plantsync.sources import materialize

N_WORDS = 5
#: Least intersection / union of two linked sets, as two integers.
THRESHOLD = (80, 100)
SKETCH_CELLS = 1 << 22
_BLOCKS = 64
_LEAST_CELLS = 512
_CLASS_BITS = 6


def _shingles(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The n-gram hashes of each text of a slice, repeats included."""
    data, offsets = utf8(texts)
    words = find_words(lower_ascii(data), offsets)
    hashes = hash_words(words)
    grams, first = hash_ngrams(hashes, words.offsets, n)
    ends = np.searchsorted(first, words.offsets)
    for i in range(len(texts)):
        a, b = words.offsets[i], words.offsets[i + 1]
        if 0 < b - a < n:  # a short text is one shingle, whatever its length
            whole = np.uint64(b - a)
            for h in hashes[a:b]:
                whole = mix(np.array([whole ^ h]))[0]
            yield np.array([whole])
        else:
            yield grams[ends[i] : ends[i + 1]]


def _count_cells(n: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(SKETCH_CELLS, np.uint32)
        for batch in batches:
            for part in slices(batch.column(0)):
                grams = np.concatenate([np.zeros(0, np.uint64), *_shingles(part, n)])
                places = (grams >> np.uint64(_CLASS_BITS)) & np.uint64(SKETCH_CELLS - 1)
                np.add.at(cells, places.astype(np.intp), np.uint32(1))
        # A task's count stops at 255: that is far above the average, and only the order depends on it.
        blocks = [b.tobytes() for b in np.split(np.minimum(cells, 255).astype(np.uint8), _BLOCKS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(_BLOCKS), pa.int32()), pa.array(blocks)], ["block", "counts"])

    return count


def _add_blocks(rows: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(x.as_py(), np.uint8).astype(np.int64) for x in rows.column("counts"))
    total = np.minimum(total, np.iinfo(np.int32).max).astype("<i4")
    return pa.table({"block": rows.column("block")[:1], "counts": pa.array([total.tobytes()])})


def frequency_classes(texts: DataFrame, n: int) -> np.ndarray:
    """For each cell of n-gram hashes, how frequent they are: 0, or more from twice the average on.

    Every task counts its own n-grams in an array of ``SKETCH_CELLS`` bytes; the arrays are added in blocks.
    """
    counted = texts.select("text").mapInArrow(_count_cells(n), "block int, counts binary")
    added = counted.groupBy("block").applyInArrow(_add_blocks, "block int, counts binary").collect()
    if not added:
        return np.zeros(SKETCH_CELLS, np.uint8)
    cells = np.concatenate([np.frombuffer(r["counts"], "<i4") for r in sorted(added)])
    return np.clip(np.log2(np.maximum(cells, 1) / max(1.0, cells.mean())), 0, 50).astype(np.uint8)


class _Sets:
    """Turns texts into sets of ordered n-gram tokens; ``classes`` is a broadcast array."""

    def __init__(self, spark, classes: np.ndarray, n: int, threshold: tuple[int, int]):
        shared = spark.sparkContext.broadcast(classes)

        def tokens(texts: pa.Array) -> Iterator[np.ndarray]:
            for part in slices(texts):
                for grams in _shingles(part, n):
                    low = grams >> np.uint64(_CLASS_BITS)
                    frequency = shared.value[low & np.uint64(SKETCH_CELLS - 1)].astype(np.uint64)
                    yield np.unique(low | (frequency << np.uint64(64 - _CLASS_BITS)))

        def key_of(values: np.ndarray) -> int:
            with np.errstate(over="ignore"):
                total = mix(values).sum(dtype=np.uint64) ^ np.uint64(len(values))
            return int(mix(np.array([total]))[:1].view(np.int64)[0])

        def describe(texts: pa.Array) -> pa.Array:
            rows = []
            for values in tokens(texts):
                size = len(values)
                prefix = values[: size - -(-size * threshold[0] // threshold[1]) + 1] if size else values
                cells = max(_LEAST_CELLS, 1 << (size - 1).bit_length())
                parity = np.bincount(values & np.uint64(cells - 1), minlength=cells) & 1
                rows.append(
                    {
                        "key": key_of(values),
                        "size": size,
                        "common": int((prefix >> np.uint64(64 - _CLASS_BITS)).sum()),
                        "prefix": prefix.view(np.int64),
                        "parity": np.packbits(parity.astype(np.uint8)).view(np.int64),
                    }
                )
            kind = pa.struct(
                [("key", pa.int64()), ("size", pa.int32()), ("common", pa.int32()),
                 ("prefix", pa.list_(pa.int64())), ("parity", pa.list_(pa.int64()))]
            )
            return pa.array(rows, kind)

        def whole(texts: pa.Array) -> pa.Array:
            rows = [{"key": key_of(v), "tokens": v.view(np.int64)} for v in tokens(texts)]
            return pa.array(rows, pa.struct([("key", pa.int64()), ("tokens", pa.list_(pa.int64()))]))

        longs = ArrayType(LongType())
        self.describe = F.arrow_udf(
            describe,
            StructType(
                [StructField("key", LongType()), StructField("size", IntegerType()), StructField("common", IntegerType()),
                 StructField("prefix", longs), StructField("parity", longs)]
            ),
        )
        self.whole = F.arrow_udf(whole, StructType([StructField("key", LongType()), StructField("tokens", longs)]))


def _may_link(a: str, b: str, threshold: tuple[int, int]) -> Column:
    """False only for sets that can't reach the threshold: too different in size, or in the parity of their cells.

    A set has about one cell for each n-gram, a power of two; each n-gram in just one of two
    sets changes the parity of one cell at most. The longer of two parities is folded to the other's length.
    """
    over, under = threshold
    sizes = F.least(f"{a}.size", f"{b}.size") * under >= F.greatest(f"{a}.size", f"{b}.size") * over

    def folded(own: str, other: str) -> Column:
        cells, half = F.col(f"{own}.parity"), F.size(f"{other}.parity")
        halves = F.zip_with(F.slice(cells, 1, half), F.slice(cells, half + 1, half), lambda x, y: x.bitwiseXOR(y))
        return F.when(F.size(cells) > half, halves).otherwise(cells)

    differing = F.aggregate(
        F.zip_with(folded(a, b), folded(b, a), lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x
    )
    return F.when(sizes, differing * (under + over) <= (F.col(f"{a}.size") + F.col(f"{b}.size")) * (under - over))


def similar_documents(
    docs: DataFrame, run_dir: str, n: int = N_WORDS, threshold: tuple[int, int] = THRESHOLD
) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``docs`` (doc_id, text).

    Words are lower-cased (A-Z) and ``n`` in a row make a shingle; a text with fewer words is
    one shingle, and a null or empty one has none and links with nothing. Documents link when
    intersection / union >= threshold, given as two integers. ``component_id`` is the
    smallest doc_id that links lead to; it is the row's own where nothing is linked, and
    null only where all are null.
    """
    return _classes(docs, run_dir, n, threshold).select(
        "doc_id",
        F.col("size").cast("long").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def keep_one_of_each(
    docs: DataFrame, run_dir: str, n: int = N_WORDS, threshold: tuple[int, int] = THRESHOLD
) -> DataFrame:
    """The rows of ``docs`` without those linked to another: of each component, the first by doc_id stays.

    Texts without words are linked with nothing and stay. All columns are kept.
    """
    first = (
        _classes(docs, run_dir, n, threshold)
        .where((F.col("size") == 0) | (F.struct("doc_id", "text_hash") == F.col("first")))
        .select(F.struct("doc_id", "text_hash").alias("id"), (F.col("size") == 0).alias("wordless"))
        .distinct()
    )
    packed = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
        F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("id"),
    )
    place = F.row_number().over(Window.partitionBy("id").orderBy("id"))  # rows may be repeated
    return packed.join(first, "id").withColumn("place", place).where("wordless or place = 1").select("row.*")


def _classes(docs: DataFrame, run_dir: str, n: int, threshold: tuple[int, int]) -> DataFrame:
    """For each row: doc_id, text_hash, size of its set, and the component's smallest doc_id and first document."""
    spark = docs.sparkSession
    bound_batches(spark)
    texts = docs.select("doc_id", "text")
    sets = _Sets(spark, frequency_classes(texts, n), n, threshold)
    described = materialize(
        spark,
        texts.select("doc_id", F.xxhash64("text").alias("text_hash"), sets.describe(F.col("text")).alias("set")).select(
            "doc_id", "text_hash", "set.*"
        ),
        run_dir,
        "described",
    )
    filled = described.where("size > 0")
    # One row per distinct set, then the groups of equal size and prefix.
    distinct = filled.drop("text_hash").dropDuplicates(["key"])
    grouped = materialize(
        spark, distinct.withColumn("group", F.xxhash64("size", "prefix")), run_dir, "sets"
    )
    groups = grouped.groupBy("group").agg(
        F.max(F.struct("common", "key")).alias("best"), F.count("*").alias("members")
    )
    heads = groups.join(grouped.select("key", "size", "prefix", "common"), F.col("best.key") == F.col("key"))
    # One number keeps the postings small: how common the prefix is, the set's size, and whether its group has more sets.
    rank = F.shiftleft(F.col("common").cast("long"), 33) + F.col("size") * F.lit(2).cast("long") + (F.col("members") > 1).cast("long")
    # One shuffle serves both the leaders and their join with the postings.
    postings = heads.select("key", rank.alias("rank"), F.explode("prefix").alias("token")).repartition("token")
    leaders = (
        postings.groupBy("token")
        .agg(
            F.max(F.struct("rank", "key")).alias("best"),
            F.count("*").alias("n"),
            F.max(F.col("rank").bitwiseAND(F.lit(1).cast("long"))).alias("more"),
        )
        .where("n > 1")
        # Two single sets have nothing left to compare once one was compared with the other.
        .select("token", F.col("best.key").alias("leader"), F.col("best.rank").alias("top"), F.expr("n > 2 or more = 1").alias("open"))
    )
    size, top_size = (F.shiftright(c, 1).bitwiseAND(F.lit((1 << 32) - 1)) for c in ("rank", "top"))
    near_size = F.least(size, top_size) * threshold[1] >= F.greatest(size, top_size) * threshold[0]
    shared = materialize(
        spark,
        postings.join(leaders, "token")
        .select("token", "key", "leader", "open", ((F.col("key") != F.col("leader")) & near_size).alias("compare"))
        .where("open or compare"),
        run_dir,
        "shared",
    )
    in_groups = grouped.join(
        groups.where("members > 1").select("group", F.col("best.key").alias("leader")), "group"
    ).select("group", "key", "leader")
    in_groups = materialize(spark, in_groups, run_dir, "in_groups")
    followers = in_groups.where("key != leader")
    stars = shared.where("compare").select("key", "leader").unionByName(followers.select("key", "leader")).distinct()
    about = grouped.select("key", F.struct("size", "parity").alias("about"))

    def linked(pairs: DataFrame, name: str) -> DataFrame:
        """Of (a, b) that may link, the pairs that reach the threshold; only their texts are read again."""
        pairs = materialize(spark, pairs, run_dir, f"{name}_pairs")
        keys = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
        ids = materialize(spark, grouped.join(keys, "key").select("doc_id").distinct(), run_dir, f"{name}_ids")
        whole = materialize(
            spark,
            texts.join(ids, texts["doc_id"].eqNullSafe(ids["doc_id"]), "left_semi")
            .select(sets.whole(F.col("text")).alias("set"))
            .select("set.*"),
            run_dir,
            f"{name}_sets",
        )
        both = pairs.join(whole.select(F.col("key").alias("a"), F.col("tokens").alias("x")), "a").join(
            whole.select(F.col("key").alias("b"), F.col("tokens").alias("y")), "b"
        )
        common = F.size(F.array_intersect("x", "y"))
        close = (
            both.withColumn("common", common)
            .where(F.col("common") * threshold[1] >= (F.size("x") + F.size("y") - F.col("common")) * threshold[0])
            .select("a", "b")
        )
        return materialize(spark, close, run_dir, f"{name}_links")

    near = (
        stars.join(about.withColumnRenamed("about", "x"), "key")
        .join(about.select(F.col("key").alias("leader"), F.col("about").alias("y")), "leader")
        .where(_may_link("x", "y", threshold))
        .select(F.col("key").alias("a"), F.col("leader").alias("b"))
    )
    edges = linked(near, "star")
    joined = materialize(spark, connected_components(edges, f"{run_dir}/stars"), run_dir, "star_components")
    # Every set under each token; all but the further sets of a group were compared with the token's leader.
    unsettled = shared.where("open").select("token", "key", "leader")
    further = unsettled.withColumnRenamed("key", "head").join(
        followers.select(F.col("leader").alias("head"), "key"), "head"
    )
    entries = (
        unsettled.unionByName(in_groups.select(F.col("group").alias("token"), "key", "leader"))
        .withColumn("compared", F.lit(True))
        .unionByName(further.select("token", "key", "leader", F.lit(False).alias("compared")))
    )
    rest = linked(_open_pairs(entries, joined, about, threshold), "other")
    if not rest.isEmpty():
        joined = connected_components(edges.unionByName(rest), f"{run_dir}/all")
    named = filled.select("doc_id", "text_hash", "key").join(joined.withColumnRenamed("node", "key"), "key", "left")
    named = named.withColumn("component", F.coalesce("component", "key"))
    smallest = named.groupBy("component").agg(
        F.min("doc_id").alias("component_id"), F.min(F.struct("doc_id", "text_hash")).alias("first")
    )
    names = named.select("key", "component").distinct().join(smallest, "component").drop("component")
    return described.select("doc_id", "text_hash", "key", "size").join(names, "key", "left")


def _open_pairs(entries: DataFrame, joined: DataFrame, about: DataFrame, threshold: tuple[int, int]) -> DataFrame:
    """Pairs (a, b) of sets that share an entry's token, may link, and lie in different components.

    ``entries`` are (token, key, leader, compared): compared says that the pair of key and leader is settled.
    """
    placed = entries.join(joined.withColumnRenamed("node", "key"), "key", "left").withColumn(
        "component", F.coalesce("component", "key")
    )
    # Nothing is left to compare where all sets but the leader are in one component, and
    # those not yet compared with the leader are in its component too.
    other = F.when(F.col("key") != F.col("leader"), F.col("component"))
    new = F.when(~F.col("compared"), F.col("component"))
    unsettled = (
        placed.groupBy("token")
        .agg(
            F.min(other).alias("low"), F.max(other).alias("high"), F.min(new).alias("new_low"), F.max(new).alias("new_high"),
            F.max(F.when(F.col("key") == F.col("leader"), F.col("component"))).alias("own"),
        )
        .where("low != high or new_low != own or new_high != own")
        .select("token")
    )
    left = placed.select("token", "key", "component").join(unsettled, "token").join(about, "key")
    x = left.select("token", F.struct("key", "component", "about.*").alias("x"))
    y = left.select("token", F.struct("key", "component", "about.*").alias("y"))
    return (
        x.join(y, "token")
        .where(
            (F.col("x.key") < F.col("y.key"))
            & (F.col("x.component") != F.col("y.component"))
            & _may_link("x", "y", threshold)
        )
        .select(F.col("x.key").alias("a"), F.col("y.key").alias("b"))
        .distinct()
    )
