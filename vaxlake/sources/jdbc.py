"""JDBC sources: date-window scans, whole-table scans and snapshots of a source database.

Reads are range-partitioned on a numeric or date column so executors pull
disjoint slices in parallel; the date window and the column list are
expressed as DataFrame operations, which Spark pushes into the source query.
Partition bounds only split the work, they do not filter, so the window is
always applied as a ``where``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from vaxlake.plans.landing import snapshot
from vaxlake.sources.lake import filter_window, lowercase_columns
from vaxlake.sources.ranges import KeyRange, Keys, sql_text, text_ranges
from vaxlake.sources.schemas import SOURCE_SCHEMAS

# Tables that grow, with the column that they are read in ranges of.
RANGE_KEYS = {"dosis_covid": "id_vac_depu", "dosis_pueblo": "id_vac_depu", "registro_vacunacion": "id", "paciente": "id",
              "persona": "id", "mpi_persona": "identifier_value"}


def _reader(spark: SparkSession, url: str, table: str, options: dict | None, fetchsize: int):
    r = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("fetchsize", fetchsize)
    for k, v in (options or {}).items():
        r = r.option(k, v)
    return r


def jdbc_table_scan(spark: SparkSession, url: str, table: str, columns: list[str] | None = None,
                    options: dict | None = None, fetchsize: int = 10_000, partition_column: str | None = None,
                    lower_bound=None, upper_bound=None, num_partitions: int | None = None) -> DataFrame:
    """Read a whole table, lower-case names, chosen columns.

    It is read in parallel ranges of ``partition_column``, a number, date or
    timestamp, or else by one task.
    """
    r = _reader(spark, url, table, options, fetchsize)
    if partition_column is not None:
        r = (r.option("partitionColumn", partition_column).option("lowerBound", str(lower_bound))
             .option("upperBound", str(upper_bound)).option("numPartitions", num_partitions or 8))
    df = lowercase_columns(r.load())
    if partition_column is not None:
        kind = df.schema[partition_column.lower()].dataType
        if not isinstance(kind, (NumericType, DateType, TimestampType, TimestampNTZType)):
            raise ValueError(f"{partition_column} is {kind.simpleString()}; ranges need a number, date or timestamp")
    return df.select(*[c.lower() for c in columns]) if columns else df


class DatabaseTable:
    """A database table that can be read in ranges of ``key``, whose bounds come from the table.

    A text key is compared by code point. Where the database sorts text in
    another way, give ``order_by``, its expression for that order, such as
    ``id collate "C"``.
    """

    def __init__(self, spark: SparkSession, url: str, table: str, key: str, options: dict | None = None,
                 order_by: str | None = None, fetchsize: int = 10_000):
        self.spark, self.url, self.table, self.key = spark, url, table, key
        self.options, self.order_by, self.fetchsize = options, order_by or key, fetchsize

    def _load(self, table: str, predicates: list[str] | None = None) -> DataFrame:
        reader = _reader(self.spark, self.url, table, self.options, self.fetchsize)
        return reader.jdbc(self.url, table, predicates=predicates) if predicates else reader.load()

    def _count(self, length: int, within: Keys | None) -> list[Keys]:
        key = self.order_by
        inside = f" where {key} between {sql_text(within.first)} and {sql_text(within.last)}" if within else ""
        start = f"substr({self.key}, 1, {length})"
        found = self._load(f"(select count(*) n, min({key}) a, max({key}) b from {self.table}{inside} group by {start}) q")
        return [Keys(int(n), first, last) for n, first, last in found.collect()]

    def ranges(self, parts: int) -> list[KeyRange]:
        """Up to ``parts`` ranges of a text key that hold about equally many rows."""
        return text_ranges(self._count, parts)

    def read(self, ranges: list[KeyRange]) -> DataFrame:
        """The rows of ``ranges``, lower-case names; each range is one task with its own connection."""
        return lowercase_columns(self._load(self.table, [r.sql(self.order_by) for r in ranges]))

    def read_numbers(self, parts: int) -> DataFrame:
        """The whole table in ``parts`` ranges of a number or date, from its smallest to its largest."""
        low, high = self._load(f"(select min({self.key}) a, max({self.key}) b from {self.table}) q").first()
        if low is None:
            return lowercase_columns(self._load(self.table))
        return jdbc_table_scan(self.spark, self.url, self.table, None, self.options, self.fetchsize, self.key, low, high, parts)


class JdbcTables:
    """The tables of a source database by name, in place of ``SourceTables``: ``JdbcTables(spark, url).dosis_covid``.

    Columns get the names and types of the declared schemas. Tables that grow
    are read in ``parts`` parallel ranges, whose bounds come from the database;
    the small ones by one task. ``ranges`` gives a table a ``partition_column``,
    ``lower_bound``, ``upper_bound`` and ``num_partitions`` instead, and
    ``order_by`` is as for ``DatabaseTable``, with ``{key}`` for the key.
    """

    def __init__(self, spark: SparkSession, url: str, options: dict | None = None, ranges: dict | None = None,
                 parts: int = 16, order_by: str = "{key}"):
        self.spark, self.url, self.options, self.ranges = spark, url, options, ranges or {}
        self.parts, self.order_by = parts, order_by

    def _read(self, name: str) -> DataFrame:
        key = RANGE_KEYS.get(name)
        if key is None or name in self.ranges:
            return jdbc_table_scan(self.spark, self.url, name, options=self.options, **self.ranges.get(name, {}))
        numbers = isinstance(SOURCE_SCHEMAS[name][key].dataType, NumericType)
        table = DatabaseTable(self.spark, self.url, name, key, self.options, None if numbers else self.order_by.format(key=key))
        return table.read_numbers(self.parts) if numbers else table.read(table.ranges(self.parts))

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SOURCE_SCHEMAS:
            raise AttributeError(name)
        return self._read(name).select(*(F.col(f.name).cast(f.dataType) for f in SOURCE_SCHEMAS[name]))


def jdbc_window_scan(spark: SparkSession, url: str, table: str, date_column: str, since: str, until: str,
                     columns: list[str] | None = None, options: dict | None = None, fetchsize: int = 10_000,
                     num_partitions: int = 8, closed: str = "both") -> DataFrame:
    """Rows of a date window, read in ``num_partitions`` parallel date ranges.

    The window bounds double as partition bounds, so no slice is spent on the
    years before the first real date; the ``where`` keeps rows exactly in the
    window (midnight bounds, closed on both sides by default).
    """
    df = jdbc_table_scan(spark, url, table, None, options, fetchsize, partition_column=date_column,
                         lower_bound=since, upper_bound=until, num_partitions=num_partitions)
    df = filter_window(df, date_column.lower(), since, until, closed)
    return df.select(*[c.lower() for c in columns]) if columns else df


def jdbc_snapshot(spark: SparkSession, url: str, table: str, path: str, order_column: str,
                  batch_rows: int = 500_000, options: dict | None = None, fetchsize: int = 10_000,
                  lower_bound=None, upper_bound=None, num_partitions: int = 8,
                  date_column: str | None = None, until=None) -> None:
    """Dump a whole source table to Parquet batches of at most ``batch_rows`` rows.

    The table is read in parallel ranges of ``order_column`` (given bounds) and
    numbered in that column's order; see ``plans.landing.snapshot``.
    """
    df = jdbc_table_scan(spark, url, table, None, options, fetchsize, partition_column=order_column,
                         lower_bound=lower_bound, upper_bound=upper_bound, num_partitions=num_partitions)
    snapshot(df, path, batch_rows, order_col=F.col(order_column.lower()),
             date_col=date_column.lower() if date_column else None, until=until)
