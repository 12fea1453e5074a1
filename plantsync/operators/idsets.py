"""Large sets of ids in little room.

Ids are handed out in sequence, so a set of them takes one 64-bit word for each 64 neighbouring ids. Such a set is small
enough to go to every task, which then tells the rows of a large table apart where they are, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantsync.sources.sinks import materialize

#: Sets of more words (256 million ids in sequence) are joined by a shuffle instead.
MAX_WORDS_SENT = 4_000_000


def _bit(column: str) -> Column:
    return F.expr(f"shiftleft(1L, cast(`{column}` & 63 as int))")


def _word(column: str) -> Column:
    return F.shiftright(F.col(column).cast("long"), 6).alias("_word")


def _stored(words: DataFrame, run_dir: str, name: str) -> DataFrame:
    words = materialize(words.sparkSession, words, run_dir, name)
    return F.broadcast(words) if words.count() <= MAX_WORDS_SENT else words


def write_id_set(ids: DataFrame, column: str, run_dir: str, name: str) -> DataFrame:
    """The ids in ``column`` as a set, written under ``run_dir``. NULL is in no set."""
    words = ids.where(F.col(column).isNotNull()).groupBy(_word(column)).agg(F.bit_or(_bit(column)).alias("_bits"))
    return _stored(words, run_dir, name)


def write_shared_id_set(left: DataFrame, right: DataFrame, column: str, run_dir: str, name: str) -> DataFrame:
    """The ids in ``column`` that both tables hold, written as by ``write_id_set``.

    Where a table repeats an id, all ids of that id's word are in the set.
    """
    sides = left.select(column, F.lit(True).alias("_left")).unionByName(right.select(column, F.lit(False).alias("_left")))
    parts = {"_l": F.when(F.col("_left"), _bit(column)), "_r": F.when(~F.col("_left"), _bit(column))}
    words = (
        sides.where(F.col(column).isNotNull())
        .groupBy(_word(column))
        .agg(*(f(bit).alias(f"{part}{n}") for part, bit in parts.items() for n, f in (("", F.bit_or), ("_n", F.count))))
        .withColumns({part: F.coalesce(part, F.lit(0)) for part in parts})
    )
    repeated = (F.bit_count("_l") < F.col("_l_n")) | (F.bit_count("_r") < F.col("_r_n"))
    bits = F.when(repeated, F.lit(-1)).otherwise(F.col("_l").bitwiseAND(F.col("_r"))).cast("long")
    return _stored(words.select("_word", bits.alias("_bits")).where("_bits != 0"), run_dir, name)


def mark_members(rows: DataFrame, column: str, id_set: DataFrame, flag: str) -> DataFrame:
    """``rows`` with ``flag``: whether the id in ``column`` is in the set."""
    joined = rows.join(id_set, F.shiftright(F.col(column).cast("long"), 6) == F.col("_word"), "left")
    found = F.getbit("_bits", F.expr(f"cast(`{column}` & 63 as int)")) == 1
    return joined.select(*rows.columns, F.coalesce(found, F.lit(False)).alias(flag))


def only_members(rows: DataFrame, column: str, id_set: DataFrame) -> DataFrame:
    """The rows whose id in ``column`` is in the set."""
    return mark_members(rows, column, id_set, "_member").where("_member").drop("_member")
