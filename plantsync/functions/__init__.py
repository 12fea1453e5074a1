"""Column expressions shared by every job.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from plantsync.functions.dates import iso_date, months_before, parse_iso_date, due_date_problem
from plantsync.functions.numbers import narrow, null_default, percent
from plantsync.functions.text import (
    blank_to_null,
    code_key,
    contains_text,
    keyword_filter,
    trim_text,
    upper_text,
)

__all__ = [
    "blank_to_null",
    "code_key",
    "contains_text",
    "due_date_problem",
    "iso_date",
    "keyword_filter",
    "months_before",
    "narrow",
    "null_default",
    "parse_iso_date",
    "percent",
    "trim_text",
    "upper_text",
]
