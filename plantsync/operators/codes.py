"""Item codes close to a code that the item master lacks.

Two codes at most three edits apart become the same text if up to three characters are deleted from each: those that
an edit inserts, deletes or replaces. So only codes that have such a remainder in common are compared. A remainder
holds nearly the whole code, so that a prefix or number range which many codes share doesn't bring them together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantsync.functions.text import code_key

#: The site's known corrections change at most this many characters.
MAX_EDITS = 3


def code_remainders(codes: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Each ``code`` with a hash of every text that deleting at most ``max_edits`` of its characters leaves (``remainder``)."""
    # Hundreds of rows come from each code, so even a small table is spread over all tasks first.
    tasks = int(codes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left = codes.select("code", F.col("code").alias("rest"), F.lit(1).alias("start")).repartition(tasks, "code")
    for _ in range(max_edits):
        # Characters go from left to right; a cut behind the last one deletes nothing.
        cuts = left.select("*", F.explode(F.expr("sequence(start, length(rest) + 1)")).alias("cut"))
        # Of equal characters in a row the first goes, as any of them leaves the same text.
        cuts = cuts.where("cut = start or substring(rest, cut, 1) != substring(rest, cut - 1, 1)")
        rest = F.expr("concat(substring(rest, 1, cut - 1), substring(rest, cut + 1))")
        left = cuts.select("code", rest.alias("rest"), F.col("cut").alias("start"))
    return left.select("code", F.xxhash64("rest").alias("remainder"))


def suggest_code_corrections(bom_lines: DataFrame, item_master: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """The items nearest to each bill-of-materials code that no item has, if they are at most ``max_edits`` edits away.

    Trailing spaces don't count, case and accents do. All items at the smallest distance appear; a
    code without any gets one row of NULLs.
    """
    items = item_master.select(code_key("item_id").alias("code"), "item_id", "item_desc").where("code is not null")
    codes = bom_lines.groupBy(code_key("material_id").alias("code")).agg(F.count("*").alias("bom_rows"))
    missing = codes.where("code is not null").join(items, "code", "left_anti")
    asked = code_remainders(missing, max_edits).withColumnRenamed("code", "material_id")
    near = (
        # The planner takes the remainders for as few as the codes, and would broadcast them.
        asked.hint("merge").join(code_remainders(items, max_edits), "remainder")
        .select("material_id", "code", F.levenshtein("material_id", "code", max_edits).alias("distance"))
        .where("distance >= 0")
        .distinct()
    )
    by_distance = Window.partitionBy("material_id").orderBy("distance")
    nearest = near.withColumn("place", F.rank().over(by_distance)).where("place = 1")
    suggested = nearest.join(items.distinct(), "code").select(
        "material_id", F.col("item_id").alias("suggested_id"), F.col("item_desc").alias("suggested_desc"), "distance"
    )
    return missing.select(F.col("code").alias("material_id"), "bom_rows").join(suggested, "material_id", "left")


# The same result as a DuckDB statement, for codes in ASCII: every missing code against every item.
SUGGEST_CODE_CORRECTIONS_SQL = """
WITH missing AS (
  SELECT rtrim(material_id) AS material_id, count(*) AS bom_rows FROM bom_lines
  WHERE rtrim(material_id) NOT IN (SELECT rtrim(item_id) FROM item_master) GROUP BY 1
),
near AS (
  SELECT m.material_id, i.item_id AS suggested_id, i.item_desc AS suggested_desc,
         levenshtein(m.material_id, rtrim(i.item_id))::INT AS distance,
         min(levenshtein(m.material_id, rtrim(i.item_id))) OVER (PARTITION BY m.material_id) AS least
  FROM missing m, item_master i
)
SELECT m.material_id, m.bom_rows, n.suggested_id, n.suggested_desc, n.distance
FROM missing m LEFT JOIN near n ON n.material_id = m.material_id AND n.distance = n.least AND n.distance <= 3
"""
