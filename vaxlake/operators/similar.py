"""Finding values that are nearly the same, through keys that near values share.

Each search cuts the values into pieces, so that equal pieces meet in an
equi-join or a grouping and no two unrelated values are ever compared.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

EARTH_RADIUS = 6_371_008.8  # metres


def shortened(text: str) -> Column:
    """A text and what is left of it without one of its characters, each once."""
    places = F.slice(F.sequence(F.lit(1), F.length(text) + 1), 1, F.length(text))  # none for an empty text
    without = F.transform(places, lambda i: F.concat(F.substring(F.col(text), F.lit(1), i - 1), F.substring(F.col(text), i + 1, F.length(text))))
    return F.array_distinct(F.concat(without, F.array(text)))


def one_edit_pairs(values: DataFrame, group: list[str], text: str, carry: str) -> DataFrame:
    """Unordered pairs of texts in one ``group`` that differ by one replaced, inserted or deleted character.

    ``values`` has each text once for a group. The result has ``text`` and
    ``carry`` of both, as ``_a`` and ``_b``, the smaller text first. Each text
    is dealt to itself and to what is left without one of its characters. Texts
    one edit apart meet there exactly once, and few others do: at most one for
    each place and character of the alphabet.
    """
    own = F.struct(F.col(text).alias("t"), F.col(carry).alias("n"))
    spread = values.select(*group, own.alias("own"), F.explode(shortened(text)).alias("__left"))
    met = spread.groupBy(*group, "__left").agg(F.collect_list("own").alias("met")).where(F.size("met") > 1)
    pairs = F.flatten(F.transform("met", lambda x: F.transform(
        F.filter("met", lambda y: (x.t < y.t) & (F.levenshtein(x.t, y.t) == 1)), lambda y: F.struct(x.alias("a"), y.alias("b")))))
    return met.select(*group, F.explode(pairs).alias("p")).select(
        *group, F.col("p.a.t").alias(f"{text}_a"), F.col("p.b.t").alias(f"{text}_b"),
        F.col("p.a.n").alias(f"{carry}_a"), F.col("p.b.n").alias(f"{carry}_b"))


@F.arrow_udf(ArrayType(StringType()))
def letter_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The distinct runs of three characters in a text with a space at both ends, accents aside.

    Spark can't decompose letters, so this takes Python; use it on distinct values.
    """
    for batch in batches:
        found = []
        for text in batch.to_pylist():
            plain = "".join(c for c in unicodedata.normalize("NFD", text or "") if not unicodedata.combining(c))
            found.append(None if text is None else list(dict.fromkeys(f" {plain} "[i:i + 3] for i in range(len(plain)))))
        yield pa.array(found, pa.list_(pa.string()))


def nearest_texts(values: DataFrame, candidates: DataFrame, group: str, text: str, candidate: str) -> DataFrame:
    """For each distinct ``text`` of a ``group`` the candidate that shares the largest part of its three-letter pieces.

    Adds ``candidate`` and ``parecido``, the pieces in common over all pieces of
    both, to the ``group`` and ``text``. Equal ones go to the smallest candidate;
    texts that share no piece with any aren't returned.
    """
    left = values.select(group, text).distinct().withColumn("p", letter_pieces(text))
    right = candidates.select(group, candidate).distinct().withColumn("p", letter_pieces(candidate))
    left = left.select(group, text, F.size("p").alias("n"), F.explode("p").alias("piece"))
    right = right.select(group, candidate, F.size("p").alias("m"), F.explode("p").alias("piece"))
    shared = left.join(right, [group, "piece"]).groupBy(group, text, candidate).agg(
        F.count("*").alias("k"), F.first("n").alias("n"), F.first("m").alias("m"))
    alike = F.col("k") / (F.col("n") + F.col("m") - F.col("k"))
    best = F.min(F.struct((-alike).alias("d"), F.col(candidate).alias("c")))
    return shared.groupBy(group, text).agg(best.alias("b")).select(
        group, text, F.col("b.c").alias(candidate), (-F.col("b.d")).alias("parecido"))


def places_within(places: DataFrame, metres: float, code: str, lat: str, lon: str) -> DataFrame:
    """Unordered pairs of different codes at most ``metres`` apart on the globe, and the least distance between them.

    Space is cut into cubes with sides of ``metres``, so near places are in the
    same cube or in neighbouring ones, also across the date line and at the
    poles. Places without coordinates aren't near anything.
    """
    points = places.select(F.col(code).alias("c"), F.radians(lat).alias("y"), F.radians(lon).alias("x")).dropna().distinct()
    sides = [F.cos("y") * F.cos("x"), F.cos("y") * F.sin("x"), F.sin("y")]
    cube = [F.floor(side * (EARTH_RADIUS / metres)).alias(f"s{i}") for i, side in enumerate(sides)]
    around = F.sequence(F.lit(-1), F.lit(1))
    near = F.flatten(F.flatten(F.transform(around, lambda i: F.transform(around, lambda j: F.transform(
        around, lambda k: F.struct((F.col("s0") + i).alias("s0"), (F.col("s1") + j).alias("s1"), (F.col("s2") + k).alias("s2")))))))
    left = points.select("*", *cube).select(F.col("c").alias(f"{code}_a"), F.col("y").alias("y1"), F.col("x").alias("x1"), F.explode(near).alias("s"))
    right = points.select(F.col("c").alias(f"{code}_b"), F.col("y").alias("y2"), F.col("x").alias("x2"), F.struct(*cube).alias("s"))
    h = F.pow(F.sin((F.col("y2") - F.col("y1")) / 2), 2) + F.cos("y1") * F.cos("y2") * F.pow(F.sin((F.col("x2") - F.col("x1")) / 2), 2)
    apart = 2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(h, F.lit(1.0))))
    return (left.join(right, "s").where(F.col(f"{code}_a") < F.col(f"{code}_b")).withColumn("metros", apart).where(F.col("metros") <= metres)
            .groupBy(f"{code}_a", f"{code}_b").agg(F.min("metros").alias("metros")))
