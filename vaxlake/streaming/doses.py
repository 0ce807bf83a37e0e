"""Continuous landing and daily counts from a stream of dose files.

Both jobs read Parquet files as they arrive with the declared source schema
and process each micro-batch with ``foreachBatch``. Every micro-batch writes
lake batches named by its epoch id, so a micro-batch replayed after a
failure or restart (Structured Streaming re-runs the last uncommitted epoch
from its checkpoint) is skipped where it already landed: no row is lost or
counted twice. No watermark is used, so late rows count whenever they
arrive.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vaxlake.functions import real_date
from vaxlake.operators.cleaning import to_calendar_dates
from vaxlake.operators.persons import id_as_number, person_id
from vaxlake.operators.quality import keep_first_by_key
from vaxlake.sources.lake import Lake, new_rows_by_key
from vaxlake.sources.schemas import COVID_EVENTS, LANDED_EVENTS

LANDING_KEY = ["fecha_aplicacion", "unicodigo", "num_iden", "dosis_aplicada"]
LANDED = "lk_vacunacion_covid_stream"
DAILY_COUNTS = "stream_daily_counts"
DAILY_PERSONS = "stream_daily_persons"
DAILY_RESULT = "stream_daily_result"
DAILY_SCHEMA = "unicodigo string, fecha date, dosis bigint, personas bigint, mes date"
# About how many rows of a micro-batch one task gets from a shuffle.
ROWS_A_TASK = 100_000


def dose_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Dose files arriving in ``folder``, read as a stream with the declared schema."""
    reader = spark.readStream.schema(COVID_EVENTS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def _epoch(epoch_id: int) -> str:
    return f"e{epoch_id:012d}"


@contextmanager
def enough_partitions(batch: DataFrame) -> Iterator[None]:
    """While this is open, shuffles have at least one partition for every ``ROWS_A_TASK`` rows of ``batch``.

    After a long stop a micro-batch can be very large, and adaptive execution
    only merges the partitions of an aggregation, it doesn't split them.
    """
    conf, name = batch.sparkSession.conf, "spark.sql.shuffle.partitions"
    before = conf.get(name)
    conf.set(name, str(max(int(before), -(-batch.count() // ROWS_A_TASK))))
    try:
        yield
    finally:
        conf.set(name, before)


def land_micro_batch(lake: Lake, batch: DataFrame, epoch_id: int, table: str = LANDED) -> None:
    """Append the micro-batch's rows whose landing key is new; one row per key within the batch."""
    if lake.has_batch(table, _epoch(epoch_id)):
        return
    rows = to_calendar_dates(batch)
    one = keep_first_by_key(rows, {f"__k{i}": F.col(k) for i, k in enumerate(LANDING_KEY)}, id_as_number())
    with enough_partitions(batch):
        one = one.persist()
        try:
            new = one
            if lake.exists(table):
                target = lake.read(table, LANDED_EVENTS).where(in_months("fecha_aplicacion", touched_months(one, "fecha_aplicacion")))
                new = new_rows_by_key(one, target, LANDING_KEY, null_safe=True)
            lake.append(table, new.sortWithinPartitions("fecha_aplicacion"), batch_id=_epoch(epoch_id))
        finally:
            one.unpersist()


def touched_months(batch: DataFrame, column: str) -> list[dt.date | None]:
    """First days of the calendar months in ``column``, and None if it has NULL dates."""
    return [r[0] for r in batch.select(F.trunc(column, "month")).distinct().collect()]


def in_months(column: str, months: list[dt.date | None]) -> Column:
    """Whether a date lies in one of ``months``, as ranges that scans can skip files by.

    Months in a row make one range, so a late row adds a range of its own and
    doesn't widen the others.
    """
    c, known = F.col(column), sorted(m for m in months if m is not None)
    ranges: list[list[dt.date]] = []
    for first in known:
        after = (first.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
        if ranges and ranges[-1][1] == first:
            ranges[-1][1] = after
        else:
            ranges.append([first, after])
    found = [(c >= F.lit(since)) & (c < F.lit(until)) for since, until in ranges]
    if len(known) < len(months):
        found.append(c.isNull())
    return reduce(or_, found, F.lit(False))


def start_landing(spark: SparkSession, folder: str, lake: Lake, checkpoint: str,
                  files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the landing stream; the landed table is ``lake.read(LANDED)``."""
    lake.create_if_absent(LANDED, LANDED_EVENTS)
    w = dose_stream(spark, folder, files_per_trigger).writeStream.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.foreachBatch(lambda df, epoch: land_micro_batch(lake, df, epoch)).start()


def daily_micro_batch(lake: Lake, batch: DataFrame, epoch_id: int) -> None:
    """Fold one micro-batch into the daily state: partial dose counts and first-seen persons."""
    d = real_date("fecha_aplicacion")
    rows = batch.where(d.isNotNull()).select("unicodigo", d.alias("fecha"), person_id().alias("persona"))
    with enough_partitions(batch):
        rows = rows.persist()
        try:
            _fold_daily(lake, rows, _epoch(epoch_id))
        finally:
            rows.unpersist()


def _fold_daily(lake: Lake, rows: DataFrame, e: str) -> None:
    months = touched_months(rows, "fecha")
    _fold_state(lake, rows, months, e)
    if months:
        refresh_months(lake, months)


def refresh_months(lake: Lake, months: list) -> None:
    """Recompute the result rows of ``months`` from the state and overwrite only their partitions.

    The result table is partitioned by month; each touched month is written
    as one file (a month holds at most days x facilities rows).
    """
    totals = _totals(lake, in_months("fecha", months)).withColumn("mes", F.trunc("fecha", "month"))
    (totals.repartition("mes").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("mes").parquet(lake.path(DAILY_RESULT)))


def _fold_state(lake: Lake, rows: DataFrame, months: list, e: str) -> None:
    counts = rows.groupBy("unicodigo", "fecha").agg(F.count(F.lit(1)).alias("dosis"))
    lake.append(DAILY_COUNTS, counts.sortWithinPartitions("fecha"), batch_id=e)
    if lake.has_batch(DAILY_PERSONS, e):
        return
    persons = rows.where(F.col("persona").isNotNull()).distinct()
    if lake.exists(DAILY_PERSONS):
        seen = lake.read(DAILY_PERSONS).where(in_months("fecha", months))
        persons = new_rows_by_key(persons, seen, ["unicodigo", "fecha", "persona"], True)
    lake.append(DAILY_PERSONS, persons.sortWithinPartitions("fecha"), batch_id=e)


def start_daily_counts(spark: SparkSession, folder: str, lake: Lake, checkpoint: str,
                       files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the daily-count stream; ``daily_result(lake)`` reads the result table it keeps current."""
    lake.create_if_absent(DAILY_COUNTS, "unicodigo string, fecha date, dosis bigint")
    lake.create_if_absent(DAILY_PERSONS, "unicodigo string, fecha date, persona string")
    w = dose_stream(spark, folder, files_per_trigger).writeStream.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.foreachBatch(lambda df, epoch: daily_micro_batch(lake, df, epoch)).start()


def _totals(lake: Lake, days=None) -> DataFrame:
    counts, persons = lake.read(DAILY_COUNTS), lake.read(DAILY_PERSONS)
    if days is not None:
        counts, persons = counts.where(days), persons.where(days)
    counts = counts.groupBy("unicodigo", "fecha").agg(F.sum("dosis").cast("long").alias("dosis"))
    persons = persons.groupBy("unicodigo", "fecha").agg(F.count(F.lit(1)).alias("personas"))
    cond = counts["unicodigo"].eqNullSafe(persons["unicodigo"]) & (counts["fecha"] == persons["fecha"])
    return counts.join(persons, cond, "left").select(
        counts["unicodigo"], counts["fecha"], "dosis", F.coalesce("personas", F.lit(0)).cast("long").alias("personas"))


def daily_result(lake: Lake) -> DataFrame:
    """The result table: doses and distinct persons per (facility, day), current after each micro-batch."""
    path = lake.path(DAILY_RESULT)
    spark = lake.spark
    if not lake.exists(DAILY_RESULT):
        return spark.createDataFrame([], "unicodigo string, fecha date, dosis bigint, personas bigint")
    return spark.read.schema(DAILY_SCHEMA).parquet(path).select("unicodigo", "fecha", "dosis", "personas")
