r"""Chat transcripts as training text, with Spark expressions only.

The turns of a conversation are collected and sorted, adjacent turns of one
role share a header, and the result is one string::

    <|start|>user<|text|>first<|next|>second<|end|><|start|>assistant<|text|>...<|end|>

Text that looks like a control string, of this template or of other common ones,
gets a backslash after its first character, so ``<|end|>`` in a text becomes
``<\|end|>`` and ``<\|`` becomes ``<\\|``. ``unescape`` takes one backslash away:
every text comes back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TEXT, NEXT, END = "<|start|>", "<|text|>", "<|next|>", "<|end|>"
#: What follows the first character of a control string: <|...|>, <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>.
_REST = r"(?=\||/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    """Make sure that no control string stands in a text."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _REST, r"$1\\$2")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _REST, "$1$2")


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: ``formatted`` and ``loss_spans``.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns are
    sorted by number, then role and text; repeated rows are turns of their own, a
    null number comes first, a null role or text counts as empty, and rows with a null
    conv_id form one conversation. ``loss_spans`` gives start (from 0) and length, in code
    points of ``formatted``, of each text of ``learned_role``, in order.
    """
    turn = F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def piece(t: Column, i: Column) -> Column:
        before = F.get(F.col("turns"), i - 1)["role"]
        opening = F.concat(F.lit(START), escape(t["role"]), F.lit(TEXT))
        head = F.when(i == 0, opening).when(before == t["role"], F.lit(NEXT)).otherwise(F.concat(F.lit(END), opening))
        return F.struct(head.alias("head"), escape(t["text"]).alias("text"), (t["role"] == learned_role).alias("learned"))

    def advance(done: Column, p: Column) -> Column:
        start = done["at"] + F.length(p["head"])
        span = F.array(F.struct(start.alias("start"), F.length(p["text"]).alias("length")))
        return F.struct(
            (start + F.length(p["text"])).alias("at"),
            F.when(p["learned"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"),
        )

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    pieces = sorted_turns.select("conv_id", F.transform("turns", piece).alias("pieces"))
    return pieces.select(
        "conv_id",
        F.concat(
            F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["text"])), ""), F.lit(END)
        ).alias("formatted"),
        F.aggregate("pieces", nothing, advance, lambda done: done["spans"]).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, in order, as an array of (role, text)."""
    blocks = F.filter(F.split(formatted, r"<\|start\|>"), lambda _, i: i > 0)

    def turns_of(block: Column) -> Column:
        parts = F.split(F.left(block, F.length(block) - len(END)), r"<\|text\|>")
        return F.transform(
            F.split(parts[1], r"<\|next\|>"),
            lambda text: F.struct(unescape(parts[0]).alias("role"), unescape(text).alias("text")),
        )

    return F.flatten(F.transform(blocks, turns_of))


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(
        F.transform(loss_spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), ""
    )
