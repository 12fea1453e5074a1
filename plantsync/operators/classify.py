"""Rule-based labelling of text: the production stage of a process."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantsync.functions.text import contains_text

# Ordered (keyword, stage) rules applied to the upper-cased process
# description; the first keyword found wins. The packing rule maps to the
# catch-all stage on purpose and shadows the two rules after it.
STAGE_RULES: tuple[tuple[str, str], ...] = (
    ("CALA", "CALADO"),
    ("EMPLA", "EMPLACADO"),
    ("ENCOL", "ENCOLADO"),
    ("IMPR", "IMPRESION"),
    ("MULTI", "MULTIPLE"),
    ("PEGA", "PEGADO"),
    ("PLIZ", "PLIZADO"),
    ("EMBAL", "OTRO"),
    ("TROQUE", "TROQUELADO"),
    ("TROZ", "TROZADO"),
)
DEFAULT_STAGE = "OTRO"


def classify_keywords(c: Column | str, rules: Sequence[tuple[str, str]] = STAGE_RULES, default: str = DEFAULT_STAGE) -> Column:
    """Label text by the first rule whose keyword it contains, ignoring case.

    NULL or unmatched text gets ``default``. The rules compile to one chained
    CASE WHEN, evaluated JVM-side.
    """
    expr = None
    for keyword, label in rules:
        cond = contains_text(c, keyword)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def classify_processes(processes: DataFrame, rules: Sequence[tuple[str, str]] = STAGE_RULES, default: str = DEFAULT_STAGE) -> DataFrame:
    """One row per process with the stage its description falls in."""
    return processes.select(
        "process_id", "process_desc", "run_time", classify_keywords("process_desc", rules, default).alias("stage")
    )
