"""Order-dependent operators that stay distributed: prefix maxima and row numbering.

A window without ``partitionBy`` runs in a single task. These operators
instead cut the order key into contiguous ranges, solve each range locally,
and combine with a per-range summary whose size is the number of ranges,
not the number of rows.

Range bounds are approximate quantiles of the key, computed once and then
applied as a pure expression, so a re-executed task (after a lost executor)
puts every row in the same range again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "__bucket"


def range_bounds(df: DataFrame, order_col: str, buckets: int) -> list:
    """Up to ``buckets - 1`` ascending cut points of ``order_col`` (a small list on the driver).

    The sketch's rank error is kept at a tenth of a bucket, so buckets stay
    near equal in size however many there are. The order key should be close
    to unique (a row id): rows with equal keys always share a bucket.
    """
    if buckets <= 1:
        return []
    qs = [i / buckets for i in range(1, buckets)]
    accuracy = max(10_000, 10 * buckets)
    row = df.agg(F.percentile_approx(order_col, qs, accuracy).alias("b")).first()
    cuts = row["b"] if row is not None and row["b"] is not None else []
    return sorted(set(cuts))


def bucket_of(col: Column, bounds: list) -> Column:
    """Index of the range holding ``col``: the number of cut points below it.

    A binary search, whose steps are the powers of two up to the number of cut points.
    """
    if not bounds:
        return F.lit(0)
    cuts = F.array(*[F.lit(b) for b in bounds])
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(bounds).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda below, step: F.when(
        F.get(cuts, below + step - 1) < col, below + step).otherwise(below))


def _bucketed(df: DataFrame, order_col: str, buckets: int | None, bounds_from: DataFrame | None = None) -> DataFrame:
    n = buckets or max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    source = df if bounds_from is None else bounds_from
    bounds = range_bounds(source.where(F.col(order_col).isNotNull()), order_col, n)
    return df.withColumn(_B, bucket_of(F.col(order_col), bounds))


def prefix_max_before(df: DataFrame, order_col: str, value_col: str, out: str,
                      buckets: int | None = None, bounds_from: DataFrame | None = None) -> DataFrame:
    """Add ``out``: the maximum of ``value_col`` over rows with a strictly smaller ``order_col``.

    Rows are first reduced to one maximum per key (combined map-side, so a
    key held by a third of the rows costs one row per task). Over the
    distinct keys, a running maximum within each key range gives the local
    part and the maxima of all earlier ranges give the rest; the result is
    joined back on the key. The key must be integral. Rows with a NULL key
    are dropped. Range cut points only steer the work, so ``bounds_from``
    may name a cheaper frame with the same ``order_col`` to compute them from.
    """
    rows = df.where(F.col(order_col).isNotNull())
    per_key = rows.groupBy(order_col).agg(F.max(value_col).alias("__kmax"))
    parts = _bucketed(per_key, order_col, buckets, bounds_from)
    local_w = Window.partitionBy(_B).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = parts.withColumn("__local", F.max("__kmax").over(local_w))
    summary = parts.groupBy(_B).agg(F.max("__kmax").alias("__pmax"))
    # One row per range: a global window here is over a handful of rows.
    before_w = Window.orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("__before", F.max("__pmax").over(before_w)).select(_B, "__before")
    keyed = local.join(F.broadcast(summary), _B, "left").select(
        order_col, F.greatest("__local", "__before").alias(out))
    return rows.join(keyed, order_col, "left")


def number_rows(df: DataFrame, order_col: str, out: str = "rnum", buckets: int | None = None,
                salt: int = 64) -> DataFrame:
    """Number rows 1..N in non-decreasing ``order_col`` order without a single-task sort.

    Rows are grouped into cells of (key, salt), the salt a hash of the whole
    row, so a key held by many rows spreads over ``salt`` cells. Cells are
    numbered in (key, salt) order by range buckets of the key plus per-bucket
    offsets; each row's number is its cell's offset plus its position inside
    the cell. Rows with equal keys take consecutive numbers in an order fixed
    by their content. NULL keys come first.
    """
    cols = df.columns
    keyed = df.withColumn("__s", F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(salt)))
    cells = keyed.groupBy(order_col, "__s").agg(F.count(F.lit(1)).alias("__cnt"))
    cells = _bucketed(cells, order_col, buckets).withColumn(
        _B, F.when(F.col(order_col).isNull(), F.lit(-1)).otherwise(F.col(_B)))
    within_w = (Window.partitionBy(_B).orderBy(F.col(order_col).asc_nulls_first(), "__s")
                .rowsBetween(Window.unboundedPreceding, -1))
    cells = cells.withColumn("__within", F.coalesce(F.sum("__cnt").over(within_w), F.lit(0)))
    totals = cells.groupBy(_B).agg(F.sum("__cnt").alias("__tot"))
    off_w = Window.orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("__boff", F.coalesce(F.sum("__tot").over(off_w), F.lit(0))).select(_B, "__boff")
    # Cells and rows meet on plain equality of (key present, key, salt), the
    # same columns the per-cell window uses, so the rows are shuffled once.
    def cell_key(frame):
        return frame.withColumns({"__nk": F.col(order_col).isNull(),
                                  "__ck": F.coalesce(F.col(order_col).cast("string"), F.lit(""))})

    cells = cell_key(cells.join(F.broadcast(offsets), _B)).select(
        "__nk", "__ck", "__s", (F.col("__boff") + F.col("__within")).alias("__off"))
    joined = cell_key(keyed).join(cells, ["__nk", "__ck", "__s"], "left")
    # Content order inside a cell keeps numbering identical when a task is
    # recomputed; the row hash decides almost every comparison.
    tiebreak = [F.xxhash64(*[F.col(c) for c in cols], F.lit(1))] + [F.col(c).asc_nulls_first() for c in cols]
    cell_w = Window.partitionBy("__nk", "__ck", "__s").orderBy(*tiebreak)
    numbered = joined.withColumn(out, (F.col("__off") + F.row_number().over(cell_w)).cast("long"))
    return numbered.drop("__s", "__off", "__nk", "__ck")
