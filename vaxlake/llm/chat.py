"""Formats conversations for training on one reply at a time.

Every assistant turn becomes an example: all turns before it are context, and
only its own text carries loss. Turns are marked by control strings, and
control strings inside a text are escaped so that the text can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """``text`` without any ``<|``: one backslash is put before the bar, and before bars that have some already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Undoes ``escape``."""
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def _turn(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), escape(role), F.lit("\n"), escape(text), F.lit(f"{END}\n"))


def format_examples(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                    text: str = "text") -> DataFrame:
    """One row for each assistant turn: its conversation, ``example`` number, ``context``, ``target`` and ``rest``.

    The three strings joined are the formatted example; only ``target`` is
    trained on. ``example`` counts from 1. Turns after the last reply, which
    no reply follows, form a last row without a target, so nothing is lost.
    Null roles and texts count as empty, rows with equal turn numbers are
    ordered by role and text, and conversations without an id form one.
    """
    texts = turns.select(
        F.col(conversation).alias("conv_id"),
        F.struct(F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
                 F.coalesce(text, F.lit("")).alias("text")).alias("t"))
    whole = texts.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    trained = F.filter(F.sequence(F.lit(1), F.size("turns")),
                       lambda i: (F.get("turns", i - 1).role == TRAINED_ROLE) | (i == F.size("turns")))
    one = whole.select("conv_id", "turns", F.posexplode(trained).alias("place", "upto")).withColumn(
        "last", F.get("turns", F.col("upto") - 1)).withColumn("is_reply", F.col("last.role") == TRAINED_ROLE)
    before = F.slice("turns", 1, F.when(F.col("is_reply"), F.col("upto") - 1).otherwise(F.col("upto")))
    context = F.array_join(F.transform(before, lambda t: _turn(t.role, t.text)), "")
    return one.select(
        "conv_id", (F.col("place") + 1).alias("example"),
        F.concat(context, F.when(F.col("is_reply"), F.lit(f"{START}{TRAINED_ROLE}\n")).otherwise("")).alias("context"),
        F.when(F.col("is_reply"), escape(F.col("last.text"))).alias("target"),
        F.when(F.col("is_reply"), F.lit(f"{END}\n")).otherwise("").alias("rest"))


def read_turns(formatted: Column) -> Column:
    """The turns, as an array of ``role`` and ``text``, that a formatted example was made of."""
    parts = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda _, i: i > 0)
    bodies = F.transform(parts, lambda p: F.regexp_replace(p, r"<\|im_end\|>\n\z", ""))
    return F.transform(bodies, lambda b: F.struct(
        unescape(F.substring_index(b, "\n", 1)).alias("role"),
        unescape(F.substr(b, F.instr(b, "\n") + 1)).alias("text")))


def digest(examples: DataFrame) -> DataFrame:
    """What was formatted for each conversation, read back from its examples.

    Columns: ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, newline, text
    and newline of every turn), ``loss_chars`` and ``loss_sha256`` (of all text
    that is trained on, unescaped), ``formatted_chars`` and ``n_examples``.
    """
    whole = F.concat("context", F.coalesce("target", F.lit("")), "rest")
    per = examples.groupBy("conv_id").agg(
        F.max_by(whole, "example").alias("longest"),
        F.sort_array(F.collect_list(F.when(F.col("target").isNotNull(), F.struct("example", "target")))).alias("targets"),
        F.sum(F.length(whole)).alias("formatted_chars"), F.count("target").alias("n_examples"))
    read = per.withColumn("turns", read_turns(F.col("longest"))).withColumn(
        "loss", F.array_join(F.transform("targets", lambda x: unescape(x.target)), ""))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars", "n_examples")
