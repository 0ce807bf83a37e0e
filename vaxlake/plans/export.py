"""Exports of whole database tables that go on where a stopped one ended."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from typing import Protocol

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaxlake.sources.lake import Lake
from vaxlake.sources.ranges import KeyRange, count_keys, text_ranges


class RangedTable(Protocol):
    """A table that knows its key ranges and reads them: a ``DatabaseTable`` or a ``FrameTable``."""

    def ranges(self, parts: int) -> list[KeyRange]: ...

    def read(self, ranges: list[KeyRange]) -> DataFrame: ...


class FrameTable:
    """A DataFrame with a text key, read in ranges like a database table."""

    def __init__(self, rows: DataFrame, key: str):
        self.rows, self.key = rows, key

    def ranges(self, parts: int) -> list[KeyRange]:
        return text_ranges(count_keys(self.rows, self.key), parts)

    def read(self, ranges: list[KeyRange]) -> DataFrame:
        inside = F.lit(False)
        for one in ranges:
            inside |= one.condition(F.col(self.key))
        return self.rows.where(inside)


def _batch(number: int) -> str:
    return f"rango-{number:04d}"


def export_table(table: RangedTable, lake: Lake, name: str, parts: int = 16, together: int = 8) -> DataFrame:
    """Copy a table into the lake, ``together`` key ranges at a time, and return it.

    Each range is committed whole. After a stop, call this again with the same
    lake and name: the ranges of the first run are used again and only missing
    ones are read. Rows get ``rango``, their range from 1 in key order, and
    ``corrida``, the run that wrote them. If a range fails, those already being
    read are still finished, no further ones are begun, and the error is raised.
    """
    plan = f"{name}_rangos"
    if not lake.exists(plan):
        found = [(i + 1, r.first, r.until) for i, r in enumerate(table.ranges(parts))]
        lake.append(plan, lake.spark.createDataFrame(found, "rango int, desde string, hasta string").coalesce(1))
    ranges = [(row.rango, KeyRange(row.desde, row.hasta)) for row in lake.read(plan).orderBy("rango").collect()]

    missing = [(number, part) for number, part in ranges if not lake.has_batch(name, _batch(number))]
    if missing:
        columns = table.read([ranges[0][1]]).withColumns({"rango": F.lit(0), "corrida": F.lit(0)})
        run = 1
        if not lake.create_if_absent(name, columns.schema):
            run += lake.read(name).agg(F.max("corrida")).first()[0] or 0

        @inheritable_thread_target(lake.spark)
        def copy(number: int, part: KeyRange) -> None:
            lake.append(name, table.read([part]).withColumns({"rango": F.lit(number), "corrida": F.lit(run)}), batch_id=_batch(number))

        with ThreadPoolExecutor(together) as pool:
            jobs = [pool.submit(copy, number, part) for number, part in missing]
            try:
                for job in jobs:
                    job.result()
            except BaseException:
                pool.shutdown(cancel_futures=True)
                raise
    return lake.read(name)
