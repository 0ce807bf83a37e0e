"""Rule-based quality filter: counts and thresholds compiled into one projection.

Counts come from built-in array functions over the words and lines of the
whole text, so a scan, this projection and a write are the whole job: nothing
is shuffled and no Python runs.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaxlake.llm.text import SPACE, words


class Rule(NamedTuple):
    """A document passes if ``low <= measure <= high``; None leaves a side open."""

    measure: str
    low: float | None
    high: float | None


RULES = (
    Rule("mean_word_chars", 2.5, 12),
    Rule("symbols_per_word", None, 0.1),
    Rule("marks_per_word", None, 0.5),
    Rule("stop_word_share", 0.05, None),
    Rule("dup_line_share", None, 0.4),
    Rule("words_per_line", 3, None),
)

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in is that for with be by on it as are was this an at from "
    "le la les de des du et un une en que qui est pour dans par sur au ne pas "
    "der die das und den von zu mit sich ist nicht ein eine auf dem im für "
    "el los las del y por con una se no es al lo como más"
).split()


def _between(value: Column, rule: Rule) -> Column:
    ok = F.lit(True)
    if rule.low is not None:
        ok = ok & (value >= rule.low)
    if rule.high is not None:
        ok = ok & (value <= rule.high)
    return ok


# Words in a window of three that occurs twice or more. Each window becomes one
# number, hash bits on top and its position below, so that equal windows are
# neighbours once sorted. The words of those with an equal neighbour are then
# compared, as different windows may share their hash bits in a very long text.
# The positions say how many words the repeated windows cover.
_WINDOWS = """sort_array(slice(transform(
    w, (x, i) -> shiftleft(xxhash64(x, get(w, i + 1), get(w, i + 2)), bits) | i), 1, greatest(n - 2, 0)))"""
_ALIKE = """sort_array(transform(
    filter(windows, (x, i) -> coalesce((x ^ get(windows, i - 1)) between 0 and mask, false)
                           or coalesce((x ^ get(windows, i + 1)) between 0 and mask, false)),
    x -> struct(array(get(w, cast(x & mask as int)), get(w, cast(x & mask as int) + 1), get(w, cast(x & mask as int) + 2)) as words,
                x & mask as at)))"""
_REPEATED_AT = """sort_array(transform(
    filter(alike, (x, i) -> coalesce(x.words = get(alike, i - 1).words, false) or coalesce(x.words = get(alike, i + 1).words, false)),
    x -> x.at))"""
_COVERED = "aggregate(transform(at, (x, i) -> least(3L, coalesce(get(at, i + 1) - x, 3L))), 0L, (a, x) -> a + x)"


def measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``measures`` of counts and ratios of the whole text.

    A null or empty text has zero in every count and ratio. An input column
    named ``measures`` is replaced.
    """
    raw = F.coalesce(F.col(text).cast("string"), F.lit(""))
    kept = [c for c in docs.columns if c != "measures"]
    row = F.struct(*kept).alias("row") if kept else F.struct(F.lit(1)).alias("row")
    # Each select holds what the next uses more than once, so nothing is computed twice.
    step = docs.select(row, raw.alias("text"), words(raw).alias("w"), F.split(raw, "\n").alias("lines"))
    step = step.select(
        "row", "text", "w", F.size("w").alias("n"),
        F.filter("lines", lambda x: x.rlike(f"[^{SPACE[1:]}")).alias("lines"))
    step = step.withColumn("bits", F.length(F.bin("n")))
    step = step.withColumns({"windows": F.expr(_WINDOWS), "mask": F.expr("shiftleft(1L, bits) - 1")})
    step = step.withColumn("alike", F.expr(_ALIKE)).withColumn("at", F.expr(_REPEATED_AT))
    stops = sorted({*STOP_WORDS, *(w.capitalize() for w in STOP_WORDS)})
    step = step.select(
        "row",
        F.struct(
            F.col("n").cast("long").alias("n_words"),
            F.length(F.array_join("w", "")).cast("long").alias("word_chars"),
            (F.size(F.split("text", r"[#*$%&|<>]")) - 1).cast("long").alias("n_symbols"),
            (F.size(F.split("text", r"[!?=_~^+]")) - 1).cast("long").alias("n_marks"),
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.expr(_COVERED).alias("n_repeat_words"),
            F.size(F.filter("w", lambda x: x.isin(stops))).cast("long").alias("n_stop_words"),
        ).alias("m"))
    m = F.col("m")
    per_word = F.greatest(m.n_words, F.lit(1))
    per_line = F.greatest(m.n_lines, F.lit(1))
    counts = F.struct(
        "m.*",
        (m.word_chars / per_word).alias("mean_word_chars"),
        (m.n_symbols / per_word).alias("symbols_per_word"),
        (m.n_marks / per_word).alias("marks_per_word"),
        (m.n_stop_words / per_word).alias("stop_word_share"),
        (m.n_dup_lines / per_line).alias("dup_line_share"),
        (m.n_words / per_line).alias("words_per_line"))
    # Exploded from an array of one, as a filter on a plain column would be moved below
    # all steps, where each use of a step computes it again.
    return step.select(*([F.col("row")[c].alias(c) for c in kept]), F.explode(F.array(counts)).alias("measures"))


def verdict(rules: tuple[Rule, ...] = RULES) -> Column:
    """True where ``measures`` meet every rule."""
    ok = F.lit(True)
    for rule in rules:
        ok = ok & _between(F.col("measures")[rule.measure], rule)
    return ok
