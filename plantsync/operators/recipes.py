"""Board recipes: board materials of each bill of materials, corrected and upserted.

Material codes are compared with trailing spaces removed. The item-master
join and the board keyword filter use the code *as stored*; the site's code
corrections apply afterwards, once and without chaining, so the description
is the uncorrected code's and a bad code missing from the item master is
dropped before it could be corrected.

The correction list is small site data; it compiles to a literal map lookup
inside the projection, so no join or broadcast is involved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantsync.functions.text import code_key, keyword_filter, trim_text
from plantsync.operators.dedup import first_per_key, flag_first_per_key

# Site list of known bad board codes and the code to use instead (old → new),
# applied once to the right-trimmed code.
BOARD_CODE_CORRECTIONS: tuple[tuple[str, str], ...] = (
    ("PL08250610D41", "PLA08250610D41"),
    ("PLA14400535E12", "PLA14400560E12"),
    ("PLA14400575E12", "PLA14400560E12"),
    ("PLA19750185C25", "PLA19750170C25"),
    ("PLA26200170D41", "PLA16600170D41"),
    ("PLA16600170D41", "PLA15800190D47"),
    ("PLA29900205C25", "PLA29900205C29"),
)

# A board's description holds this keyword (any case) ...
BOARD_KEYWORDS = ("PLACA",)
# ... and none of these: adhesive boards are a different material.
NON_BOARD_KEYWORDS = ("ADHESIVO",)

RECIPE_KEY = ("product_id", "material_id")
RECIPE_COLUMNS = ("product_id", "material_id", "material_desc", "material_qty")


def _corrections_map(corrections: Sequence[tuple[str, str]]) -> Column | None:
    pairs = {}
    for old, new in corrections:
        k = old.rstrip(" ")
        if k in pairs and pairs[k] != new:
            raise ValueError(f"two corrections for code {k!r}")
        pairs[k] = new
    if not pairs:
        return None
    return F.create_map(*[F.lit(x) for kv in pairs.items() for x in kv])


def correct_code(c: Column | str, corrections: Sequence[tuple[str, str]] = BOARD_CODE_CORRECTIONS) -> Column:
    """Right-trim a code, then replace it once by its correction, if it has one."""
    key = code_key(c)
    m = _corrections_map(corrections)
    if m is None:
        return key
    return F.coalesce(m[key], key)


def has_correction(c: Column | str, corrections: Sequence[tuple[str, str]] = BOARD_CODE_CORRECTIONS) -> Column:
    m = _corrections_map(corrections)
    if m is None:
        return F.lit(False)
    return m[code_key(c)].isNotNull()


def board_items(item_master: DataFrame, include=BOARD_KEYWORDS, exclude=NON_BOARD_KEYWORDS) -> DataFrame:
    """Item-master rows whose description marks them as boards."""
    return item_master.where(keyword_filter("item_desc", include, exclude)).select("item_id", "item_desc")


def bom_with_items(bom_lines: DataFrame, item_master: DataFrame) -> DataFrame:
    """BOM lines paired with the item-master row of their code as stored; unmatched lines drop."""
    items = item_master.select(code_key("item_id").alias("_item_key"), "item_desc")
    j = bom_lines.join(items, code_key(bom_lines["material_id"]) == items["_item_key"], "inner")
    return j.select("product_id", "line_no", "material_id", "material_qty", "item_desc")


def corrected_bom_codes(bom_lines: DataFrame, corrections=BOARD_CODE_CORRECTIONS) -> DataFrame:
    return bom_lines.select("product_id", "line_no", "material_id", correct_code("material_id", corrections).alias("corrected_id"))


def board_bom(
    bom_lines: DataFrame,
    item_master: DataFrame,
    corrections=BOARD_CODE_CORRECTIONS,
    distinct: bool = False,
    keep_original: bool = False,
) -> DataFrame:
    """Board rows of every BOM with corrected material codes.

    ``distinct=True`` gives the standalone extract: no line number, distinct
    over the four recipe columns. ``keep_original`` adds the trimmed
    uncorrected code as ``original_id``.
    """
    boards = board_items(item_master).select(code_key("item_id").alias("_item_key"), F.col("item_desc").alias("material_desc"))
    j = bom_lines.join(boards, code_key(bom_lines["material_id"]) == boards["_item_key"], "inner")
    cols = [
        "product_id",
        "line_no",
        correct_code("material_id", corrections).alias("material_id"),
        "material_desc",
        "material_qty",
    ]
    if keep_original:
        cols.append(code_key("material_id").alias("original_id"))
    out = j.select(*cols)
    if distinct:
        return out.select(*RECIPE_COLUMNS).distinct()
    return out


def last_bom_row_per_key(board: DataFrame) -> DataFrame:
    """One row per (product, corrected material): the largest line number wins.

    Quantities of codes merged by a correction are not summed.
    """
    return first_per_key(board.select("product_id", "line_no", "material_id", "material_desc", "material_qty"), RECIPE_KEY, ["line_no"], last=True)


def _rounded_quantity() -> Column:
    return F.round(F.col("material_qty"), 3)


def _storable_quantity() -> Column:
    """True for NULL and for quantities that fit the target's decimal(10,3)."""
    return F.col("material_qty").isNull() | _rounded_quantity().try_cast("decimal(10,3)").isNotNull()


def recipe_source(board: DataFrame) -> DataFrame:
    """The sync's source rows: last row per key, quantity rounded to the target's scale.

    ``storable`` is false where the target can't hold the quantity, which is then NULL (see ``recipe_rejects``).
    """
    return last_bom_row_per_key(board).select(
        "product_id",
        "material_id",
        "material_desc",
        _rounded_quantity().try_cast("decimal(10,3)").alias("material_qty"),
        _storable_quantity().alias("storable"),
    )


def recipe_rejects(board: DataFrame) -> DataFrame:
    """The source rows that the target can't hold, with the reason."""
    return last_bom_row_per_key(board).where(~_storable_quantity()).withColumn(
        "reason", F.lit("material_qty exceeds decimal(10,3)")
    )


def dedup_board_recipes(board_recipes: DataFrame) -> DataFrame:
    """Every stored row with ``kept`` true for one row per key (first by description, quantity)."""
    return flag_first_per_key(board_recipes.select(*RECIPE_COLUMNS), RECIPE_KEY, ["material_desc", "material_qty"], "kept")


def recipe_target(board_recipes: DataFrame) -> DataFrame:
    """The stored table reduced to one row per key, as the sync sees it."""
    return first_per_key(board_recipes.select(*RECIPE_COLUMNS), RECIPE_KEY, ["material_desc", "material_qty"])


def diff_recipes(source: DataFrame, target: DataFrame) -> DataFrame:
    """Full comparison of source and target keys.

    Returns key columns, ``action`` (insert, update, unchanged, target_only, rejected)
    and the next row's ``material_desc`` and ``material_qty``. A row changes
    when the outer-trimmed descriptions differ (case-sensitive) or the
    quantities differ; NULL equals only NULL. A source row that the target can't hold
    (``storable`` is false) leaves the stored row of its key unchanged, and is rejected if there is none.
    """
    storable = F.col("storable") if "storable" in source.columns else F.lit(True)
    s = source.select(*RECIPE_KEY, storable.alias("storable"), F.col("material_desc").alias("_s_desc"), F.col("material_qty").alias("_s_qty"), F.lit(True).alias("_in_s"))
    t = target.select(*RECIPE_KEY, F.col("material_desc").alias("_t_desc"), F.col("material_qty").alias("_t_qty"), F.lit(True).alias("_in_t"))
    j = s.join(t, list(RECIPE_KEY), "full")
    same = trim_text("_s_desc").eqNullSafe(trim_text("_t_desc")) & F.col("_s_qty").eqNullSafe(F.col("_t_qty"))
    in_s = F.col("_in_s").isNotNull()
    in_t = F.col("_in_t").isNotNull()
    fits = F.col("storable")
    action = (
        F.when(in_s & ~in_t, F.when(fits, F.lit("insert")).otherwise(F.lit("rejected")))
        .when(in_s & in_t & fits & ~same, F.lit("update"))
        .when(in_s & in_t, F.lit("unchanged"))
        .otherwise(F.lit("target_only"))
    )
    j = j.withColumn("action", action)
    from_source = F.col("action").isin("insert", "update")
    return j.select(
        *RECIPE_KEY,
        "action",
        F.when(from_source, F.col("_s_desc")).otherwise(F.col("_t_desc")).alias("material_desc"),
        F.when(from_source, F.col("_s_qty")).otherwise(F.col("_t_qty")).cast("decimal(10,3)").alias("material_qty"),
    )


def upsert_recipes(board: DataFrame, board_recipes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(next board_recipes, per-key diff). One row per key; stored keys gone from
    the source are kept unchanged."""
    diff = diff_recipes(recipe_source(board), recipe_target(board_recipes))
    return next_recipes(diff), diff


def next_recipes(diff: DataFrame) -> DataFrame:
    """The recipe table after the changes of ``diff_recipes``."""
    return diff.where("action != 'rejected'").select(*RECIPE_COLUMNS)


def dropped_by_corrections(diff: DataFrame, former_board: DataFrame, new_board: DataFrame) -> DataFrame:
    """``diff_recipes`` after a change of the correction list: ``delete`` for stored keys that only the former list gives.

    A key counts as given even if the target can't hold its quantity. Keys that neither list gives stay.
    """
    former, new = (board.select(*RECIPE_KEY).distinct() for board in (former_board, new_board))
    gone = former.join(new, list(RECIPE_KEY), "left_anti").withColumn("_gone", F.lit(True))
    action = F.when((F.col("action") == "target_only") & F.col("_gone"), "delete").otherwise(F.col("action"))
    return diff.join(gone, list(RECIPE_KEY), "left").withColumn("action", action).select(*diff.columns)


def correction_merges(board_with_original: DataFrame) -> DataFrame:
    """Keys whose rows carry two or more distinct original codes."""
    return (
        board_with_original.groupBy(*RECIPE_KEY)
        .agg(F.count_distinct("original_id").alias("codes"), F.count(F.lit(1)).alias("rows"))
        .where(F.col("codes") >= 2)
    )


def _case_sql(column: str, corrections=BOARD_CODE_CORRECTIONS) -> str:
    arms = " ".join(f"WHEN rtrim({column}) = '{o}' THEN '{n}'" for o, n in corrections)
    return f"CASE {arms} ELSE rtrim({column}) END"


# Check SQL (DuckDB dialect) over the tables registered as views.
BOARD_BOM_SQL = f"""
SELECT b.product_id, b.line_no, {_case_sql('b.material_id')} AS material_id,
       i.item_desc AS material_desc, b.material_qty
FROM bom_lines b JOIN item_master i ON rtrim(i.item_id) = rtrim(b.material_id)
WHERE upper(i.item_desc) LIKE '%PLACA%' AND upper(i.item_desc) NOT LIKE '%ADHESIVO%'
"""

BOARD_BOM_DISTINCT_SQL = f"""
SELECT DISTINCT product_id, material_id, material_desc, material_qty FROM ({BOARD_BOM_SQL})
"""

BOARD_ITEMS_SQL = """
SELECT item_id, item_desc FROM item_master
WHERE upper(item_desc) LIKE '%PLACA%' AND upper(item_desc) NOT LIKE '%ADHESIVO%'
"""

BOM_WITH_ITEMS_SQL = """
SELECT b.product_id, b.line_no, b.material_id, b.material_qty, i.item_desc
FROM bom_lines b JOIN item_master i ON rtrim(i.item_id) = rtrim(b.material_id)
"""

CORRECTED_BOM_CODES_SQL = f"""
SELECT product_id, line_no, material_id, {_case_sql('material_id')} AS corrected_id FROM bom_lines
"""

LAST_BOM_ROW_PER_KEY_SQL = f"""
SELECT DISTINCT product_id, line_no, material_id, material_desc, material_qty FROM (
  SELECT *, max(line_no) OVER (PARTITION BY product_id, material_id) AS top FROM ({BOARD_BOM_SQL})
) WHERE line_no = top
"""

RECIPES_ONLY_IN_TARGET_SQL = f"""
SELECT DISTINCT r.product_id, r.material_id FROM board_recipes r
WHERE NOT EXISTS (
  SELECT 1 FROM ({LAST_BOM_ROW_PER_KEY_SQL}) s
  WHERE s.product_id = r.product_id AND s.material_id = r.material_id
)
"""
