"""Mixes sources to target weights along a curriculum that changes over training.

Each source has a target number of words and a weight that moves in a
straight line from the start of training to its end. The integral of that
weight says how much of the target is due by any moment, so its inverse turns
a document's place in its source into a moment of training. Sorting all
documents by that moment gives the training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaxlake.llm.text import fresh
from vaxlake.session import checkpointed

MAX_REPEATS = 3
# Each source is dealt into this many cells of random documents, so that a source
# with a third of all rows is summed up by many tasks.
CELLS = 1024


def cyclic_weights(sources: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, 1, ... for sources in code point order, null last; they start at 1 in every source.

    ``sources`` has one row per source. The result adds ``start`` and ``end``
    (the weight at either end of training) and ``weight`` (its share of the total).
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = ((place - 1) % 3 + 1).cast("double")
    return sources.withColumn("weight", weight).withColumns({"start": F.lit(1.0), "end": F.col("weight")})


def targets(sources: DataFrame, most: int = MAX_REPEATS) -> DataFrame:
    """``sources`` with ``target``: all words shared out by ``weight``, none above ``most`` times its ``words``.

    What a source can't take goes to the others by weight until none is above.
    """
    sources = checkpointed(sources)
    limit = F.col("words") * most
    total, weights = sources.agg(F.sum("words"), F.sum("weight")).first()
    if not total:
        return sources.withColumn("target", F.lit(0.0))
    per_weight, full = total / weights, -1
    while True:
        over = F.col("weight") * per_weight > limit
        now, taken, rest = sources.agg(
            F.count_if(over), F.coalesce(F.sum(F.when(over, limit)), F.lit(0)),
            F.sum(F.when(~over, F.col("weight")))).first()
        if now == full:
            return sources.withColumn("target", F.least(F.col("weight") * per_weight, limit.cast("double")))
        per_weight, full = (total - taken) / rest, now


def mix(docs: DataFrame, size: Column, weigh=cyclic_weights, doc_id: str = "doc_id", source: str = "source",
        most: int = MAX_REPEATS, seed: int = 0) -> DataFrame:
    """``docs`` with a struct ``mix``: ``size``, ``source_size``, ``target``, ``taken`` and ``moments``.

    ``size`` counts a document's words (null: 0) and ``weigh`` adds weights to a
    table of sources. Documents of a source are taken in a random order that
    ``seed`` fixes, again from the start up to ``most`` times, while the middle
    of the document lies within the target. ``moments`` has one entry, 0 to 1,
    for each time; none for a document without words. A null source is a
    source. Equal rows are taken each on its own. An input column ``mix`` is
    replaced.
    """
    docs = docs.drop("mix")
    n, order, cell, before, joined, scell = fresh(docs, "size", "order", "cell", "before", "joined", "scell")
    sized = docs.withColumn(n, F.coalesce(size, F.lit(0)).cast("long"))
    sized = sized.withColumn(order, F.xxhash64(F.lit(seed), F.col(doc_id)))
    sized = sized.withColumn(cell, F.shiftrightunsigned(order, 54))
    cells = checkpointed(sized.groupBy(F.col(source).alias("source"), F.col(cell).alias("cell"))
                         .agg(F.sum(n).alias("words")))
    demand = targets(weigh(cells.groupBy("source").agg(F.sum("words").alias("words"))), most)
    cells = cells.withColumn("past", F.sum("words").over(Window.partitionBy("source").orderBy("cell")) - F.col("words"))
    cells = cells.drop("words").alias("c").join(
        demand.alias("t"), F.col("c.source").eqNullSafe(F.col("t.source"))).select(
        F.col("c.source").alias(joined), F.col("cell").alias(scell), F.struct("past", "words", "target", "start", "end").alias("s"))
    running = F.sum(n).over(Window.partitionBy(source, cell).orderBy(order, doc_id, n)
                            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = sized.withColumn(before, running - F.col(n)).join(
        cells, F.col(source).eqNullSafe(F.col(joined)) & (F.col(cell) == F.col(scell)))
    s = F.col("s")
    middles = F.transform(F.sequence(F.lit(0), F.lit(most - 1)),
                          lambda k: k * s.words + s.past + F.col(before) + F.col(n) / 2)
    taken = F.when(F.col(n) > 0, F.filter(middles, lambda m: m <= s.target)).otherwise(F.array().cast("array<double>"))
    start, end = s.start, s.end

    def moment(middle):  # inverts the weight's integral
        part = middle / s.target
        return (start + end) * part / (start + F.sqrt(start * start * (1 - part) + end * end * part))

    moments = F.transform(taken, moment)
    return placed.select(*(F.col(f"`{c}`") for c in docs.columns), F.struct(
        F.col(n).alias("size"), s.words.alias("source_size"), s.target.alias("target"),
        (F.col(n) * F.size(taken)).alias("taken"), moments.alias("moments")).alias("mix"))


def training_order(mixed: DataFrame) -> DataFrame:
    """One row for each time that a document is taken, sorted by its ``moment`` over all partitions."""
    due = mixed.withColumn("moment", F.explode("mix.moments")).drop("mix")
    return due.repartitionByRange("moment").sortWithinPartitions("moment")
