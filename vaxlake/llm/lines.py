"""Removes passages that repeat, by windows of whole sentences and lines.

Windows of all documents are compared by hash. The first occurrence of a
window, by document id and then by place, stays; every later one marks the
sentences it covers, and overlapping marks merge into whole passages. A removed
sentence therefore always has an equal one that stays somewhere before it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaxlake.llm.text import fresh, words

WINDOW_LINES = 3
LONG_WORDS = 50

# Between a sentence and the white space before the next one. That is looked for
# first, as a look back from every character takes several times longer.
_SENTENCE_END = r"(?=[ \t\r\x0B\f])(?<=[.!?\u3002\uFF01\uFF1F])(?=[ \t\r\x0B\f]+[^ \t\r\x0B\f])"

# Windows as first and last sentence. Those with the fewest sentences that have
# `least` words, from each first and to each last one, cover every longer run of
# sentences. Shorter ones count if they are `lines` lines.
_WINDOWS = """filter(concat(
    transform(starts, (p, i) -> struct(i as a, get(owners, p + {least} - 1) as b)),
    transform(starts, (p, i) -> struct(get(owners, p + at[i].words - {least}) as a, i as b)),
    transform(heads, (i, j) -> struct(
        i as a, if(j + {lines} > size(heads), null, coalesce(get(heads, j + {lines}), size(at)) - 1) as b))),
    (w, n) -> w.a is not null and w.b is not null and case
        when n < size(at) then true
        when n < 2 * size(at) then get(owners, starts[w.a] + {least} - 1) != w.b
        else starts[w.b] + at[w.b].words - starts[w.a] < {least} end)"""
_HASHED = """transform({windows}, w -> struct(at[w.a].unit as first, at[w.b].unit as last,
    aggregate(slice(at, w.a + 1, w.b - w.a + 1), 0L, (h, y) -> xxhash64(h, y.hash)) as hash))"""


def _sentences(text: Column) -> Column:
    """The sentences of each line with the white space before them; an empty line has an empty one."""
    return F.flatten(F.transform(F.split(text, "\n"), lambda x, i: F.transform(
        F.split(x, _SENTENCE_END), lambda s, j: F.struct(i.alias("line"), j.alias("part"), s.alias("text")))))


def _counted(text: Column) -> Column:
    """The sentences that have words, each with its place, its line, the number of its words and its hash."""
    trimmed = F.filter(F.transform(_sentences(text), lambda x, i: F.struct(
        i.alias("unit"), x.line.alias("line"), F.btrim(x.text, F.lit(" \t\r\v\f")).alias("text"))), lambda x: x.text != "")

    def sized(count: Callable[[Column], Column]) -> Column:
        return F.transform(trimmed, lambda x: F.struct(
            x.unit.alias("unit"), x.line.alias("line"), count(x.text).alias("words"), F.xxhash64(x.text).alias("hash")))

    # Where single spaces alone part words, counting them is several times faster than splitting.
    other = reduce(or_, map(text.contains, ("  ", "\t", "\r", "\v", "\f")))
    return F.when(other, sized(lambda x: F.size(words(x)))).otherwise(
        sized(lambda x: F.octet_length(x) - F.octet_length(F.replace(x, F.lit(" "), F.lit(""))) + 1))


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                        lines: int = WINDOW_LINES, long_words: int = LONG_WORDS) -> DataFrame:
    """``docs`` with repeated passages removed from ``text``; every row stays.

    A passage repeats if it has ``lines`` lines in a row, or whole sentences in a
    row with at least half of ``long_words`` words, that also stand earlier in
    the same or in another document. Half, because a passage of over
    ``long_words`` words may begin and end within a sentence; those two parts
    stay, and so does a passage whose whole sentences have fewer words. A line's
    end also ends a sentence. Sentences are compared without white space at their
    ends. Null and empty texts stay as they are, and a text that only repeats
    becomes empty. Equal rows count as one document and are treated alike. Rows
    whose id is null come first.
    """
    key, shown, covered = fresh(docs, "text_hash", "shown_id", "covered")
    docs = docs.withColumn(key, F.xxhash64(F.col(doc_id), F.col(text)))
    found = _HASHED.format(windows=_WINDOWS.format(lines=lines, least=max(1, long_words // 2)))
    windows = (
        docs.select(F.col(doc_id).alias("id"), F.col(key).alias("key"), _counted(F.col(text)).alias("at"))
        # The sentence of each word, then the first word of each sentence and the first sentence of each line.
        .select("*", F.expr("flatten(transform(at, (x, i) -> array_repeat(i, x.words)))").alias("owners"))
        .select("*", F.expr("filter(transform(owners, (i, p) -> if(p > 0 and owners[p - 1] = i, null, p)), p -> p is not null)").alias("starts"),
                F.expr("filter(sequence(0, size(at)), i -> i < size(at) and (i = 0 or at[i - 1].line != at[i].line))").alias("heads"))
        .select("id", "key", F.explode(F.expr(found)).alias("w")).select("id", "key", "w.*")
    )
    # Windows are costly to find, so they are found and shuffled once. All places of
    # a window meet in one task, as small rows that it can spill.
    places = windows.repartition("hash").select("hash", F.struct("id", "key", "first").alias("place"), "last")
    marks = (
        places.withColumn("kept", F.min("place").over(Window.partitionBy("hash"))).where("place != kept")
        .select("place.id", "place.key", F.explode(F.sequence("place.first", "last")).alias("unit"))
        .groupBy("id", "key").agg(F.collect_set("unit").alias(covered))
        .select(F.col("id").alias(shown), F.col("key").alias(key), covered)
    )
    both = docs.alias("d").join(
        marks.alias("m"), F.col(f"d.{key}").eqNullSafe(F.col(f"m.{key}"))
        & F.col(f"d.{doc_id}").eqNullSafe(F.col(f"m.{shown}")), "left")
    return both.select(*(
        F.when(F.col(covered).isNull(), F.col(f"d.{c}")).otherwise(_without(F.col(f"d.{c}"), F.col(covered))).alias(c)
        if c == text else F.col(f"d.`{c}`") for c in docs.columns if c != key))


def _without(text: Column, covered: Column) -> Column:
    """``text`` without the sentences numbered in ``covered``; lines that had nothing else go too."""
    def left(units: Column) -> Column:
        return F.transform(F.array_except(F.sequence(F.lit(0), F.size(units) - 1), covered), lambda i: F.get(units, i))

    def joined(kept: Column) -> Column:
        return F.array_join(F.transform(kept, lambda x, i: F.when(
            F.get(kept, i - 1).line == x.line, x.text).otherwise(F.concat(
                F.when(i > 0, "\n").otherwise(""), F.when(x.part > 0, F.ltrim(x.text)).otherwise(x.text)))), "")

    # Arrays of one element, so that each step is computed once for a text.
    return F.transform(F.transform(F.array(_sentences(text)), left), joined)[0]
