"""Exact quantiles of values with as many distinct ones as rows, such as coordinates.

Spark's ``median`` and ``percentile`` keep a group's distinct values with their
counts in one task. That suits ages and day counts, whose values are few. Here
approximate quantiles (``percentile_approx``, mergeable sketches) bracket every
requested position; values below a bracket are only counted and the exact walk
covers the values inside it, a small share of the group. A bracket that misses
its target rank falls back to all values of that group, so the result is still
exact. The input is read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_G = "__grp"


def _walk(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Add first and last 0-based rank of each histogram row given ``__below`` smaller values."""
    w = Window.partitionBy(*keys).orderBy("__v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = F.sum("__c").over(w)
    return rows.withColumn("__first", F.col("__below") + cum - F.col("__c")).withColumn(
        "__last", F.col("__below") + cum - 1)


def _pick(walked: DataFrame, keys: list[str]) -> DataFrame:
    lo_ok = (F.col("__first") <= F.col("__lo")) & (F.col("__lo") <= F.col("__last"))
    hi_ok = (F.col("__first") <= F.col("__hi")) & (F.col("__hi") <= F.col("__last"))
    return walked.groupBy(*keys).agg(
        F.max(F.when(lo_ok, F.col("__v"))).cast("double").alias("__vlo"),
        F.max(F.when(hi_ok, F.col("__v"))).cast("double").alias("__vhi"),
        F.max("__frac").alias("__frac"),
    )


def exact_quantiles(df: DataFrame, value: str, groups: list[str], qs: dict[str, float],
                    accuracy: int = 10_000, margin: float | None = None) -> DataFrame:
    """Exact quantiles with linear interpolation between closest ranks.

    For n non-NULL values sorted ascending (ranks 0..n-1) and quantile q, the
    position is q·(n−1); the result interpolates between the values at its
    floor and ceiling, so q = 0.5 is the usual median. Groups without
    non-NULL values are absent. Output: ``groups`` + one DOUBLE per ``qs`` entry.

    ``accuracy`` sizes the bracketing sketches; each bracket spans quantiles
    q ± ``margin`` (default 2 / accuracy, twice the sketch's rank error).
    """
    names = list(qs)
    keys = list(groups) or [_G]
    vals = df.where(F.col(value).isNotNull()).select(
        *[F.col(g) for g in groups], *([F.lit(0).alias(_G)] if not groups else []), F.col(value).alias("__v"))
    hist = vals.groupBy(*keys, "__v").agg(F.count(F.lit(1)).alias("__c"))
    margin = 2.0 / accuracy if margin is None else margin
    bounds = [max(0.0, q - margin) for q in qs.values()] + [min(1.0, q + margin) for q in qs.values()]
    summary = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__n"), F.percentile_approx("__v", bounds, accuracy).alias("__b"))
    per_q = []
    for i, (name, q) in enumerate(qs.items()):
        pos = F.lit(q) * (F.col("__n") - 1)
        per_q.append(F.struct(
            F.lit(i).alias("__i"), F.col("__b")[i].alias("__blo"), F.col("__b")[len(names) + i].alias("__bhi"),
            F.floor(pos).alias("__lo"), F.ceil(pos).alias("__hi"), (pos - F.floor(pos)).alias("__frac")))
    # One row per group and quantile; adaptive execution broadcasts it when small.
    targets = summary.select(*keys, "__n", F.explode(F.array(*per_q)).alias("__t")).select(*keys, "__n", "__t.*")

    # Histogram rows meet their group's targets; each row counts toward the
    # values below a bracket or falls inside it.
    joined = hist.join(targets, keys)
    below = joined.groupBy(*keys, "__i").agg(
        F.coalesce(F.sum(F.when(F.col("__v") < F.col("__blo"), F.col("__c"))), F.lit(0)).alias("__below"))
    inside = joined.where((F.col("__v") >= F.col("__blo")) & (F.col("__v") <= F.col("__bhi")))
    inside = inside.join(below, keys + ["__i"])
    picked = _pick(_walk(inside, keys + ["__i"]), keys + ["__i"])

    # Groups whose bracket missed a target rank walk their whole histogram.
    found = picked.select(*keys, "__i", "__vlo", "__vhi")
    missed = targets.join(found, keys + ["__i"], "left").where(
        F.col("__vlo").isNull() | F.col("__vhi").isNull()).select(*keys, "__i", "__lo", "__hi", "__frac")
    full = hist.join(missed, keys).withColumn("__below", F.lit(0).cast("long"))
    repaired = _pick(_walk(full, keys + ["__i"]), keys + ["__i"])
    ok = picked.where(F.col("__vlo").isNotNull() & F.col("__vhi").isNotNull())
    result = ok.unionByName(repaired)

    return _spread(result, keys, groups, names)


def _spread(result: DataFrame, keys: list[str], groups: list[str], names: list[str]) -> DataFrame:
    value_at = (F.col("__vlo") + F.col("__frac") * (F.col("__vhi") - F.col("__vlo")))
    out = result.groupBy(*keys).agg(
        *[F.max(F.when(F.col("__i") == i, value_at)).alias(name) for i, name in enumerate(names)])
    return out.select(*groups, *names)
