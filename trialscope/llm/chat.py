"""Conversations as training text that can be read back exactly.

A turn is written as `<|im_start|>role<|im_sep|>text<|im_end|>`.  Each turn is
first written as it is and read again; if that does not give back the same role
and text, because they contain control strings, these are escaped.  An escaped
control string has a backslash after its first character, and one more for each
that stood there before, so any text can be restored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Control strings, without their first character: those of this format and of other common ones.
REST = r"(\|im_start\|>|\|im_sep\|>|\|im_end\|>|/?s>|/?INST\])"
PLAIN_CONTROL = r"[<\[]" + REST
TURNS = "array<struct<role:string,text:string>>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + REST, r"$1$2\\$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)\\" + REST, "$1$2$3")


def _write(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit(MIDDLE), text, F.lit(END))


def _read_turn(turn: Column) -> Column:
    halves = F.split(turn, r"<\|im_sep\|>", 2)
    role, text = F.regexp_replace(halves[0], r"^<\|im_start\|>", ""), F.get(halves, F.lit(1))
    sound = turn.startswith(START) & ~role.rlike(PLAIN_CONTROL) & ~text.rlike(PLAIN_CONTROL)
    return F.when(sound, F.struct(unescape(role).alias("role"), unescape(text).alias("text")))


def read_turns(formatted: Column) -> Column:
    """The roles and texts of a formatted conversation; null for a turn that is not well formed."""
    ended = F.split(formatted, r"<\|im_end\|>", -1)
    return F.transform(F.slice(ended, F.lit(1), F.size(ended) - 1), _read_turn)


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substr(formatted, s["start"] + 1, s["length"]))), "")


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """conv_id, formatted and loss_spans for each conversation in `turns` (conv_id, turn, role, text).

    loss_spans lists start (from 0) and length, in characters of `formatted`, of
    the texts whose role is `learned_role`.  Turns follow their number; equal or
    missing numbers are ordered by role and text.  A missing role or text is
    empty.  Rows without a conv_id form one conversation.
    """
    plain = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    role, text = F.col("role"), F.col("text")
    same = read_turns(_write(role, text)).eqNullSafe(F.array(F.struct(role.alias("role"), text.alias("text"))))
    ready = plain.withColumn("same", same).select(
        "conv_id",
        "turn",
        "role",
        "text",
        F.when(F.col("same"), role).otherwise(escape(role)).alias("role_out"),
        F.when(F.col("same"), text).otherwise(escape(text)).alias("text_out"),
    )
    written = ready.withColumn("written", _write(F.col("role_out"), F.col("text_out")))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = F.coalesce(F.sum(F.char_length("written")).over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    head = F.char_length("role_out") + len(START) + len(MIDDLE)
    span = F.struct((before + head).cast("int").alias("start"), F.char_length("text_out").alias("length"))
    placed = written.select("conv_id", "role", "written", F.row_number().over(in_order).alias("n"), span.alias("span"))
    whole = placed.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("n", "written"))).alias("parts"),
        F.sort_array(F.collect_list(F.when(F.col("role") == learned_role, F.col("span")))).alias("loss_spans"),
    )
    return whole.select("conv_id", F.array_join("parts.written", "").alias("formatted"), "loss_spans")
