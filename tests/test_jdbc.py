"""JDBC readers: partitioning options, window filter and column choice.

No database is started: a stand-in reader records the options the readers
set and serves the dose table from Parquet in place of the source query.
"""

import functools
import os
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vaxlake.plans.export import FrameTable, export_table
from vaxlake.plans.landing import full_run
from vaxlake.session import new_run_dir
from vaxlake.sources import jdbc
from vaxlake.sources.lake import Lake, filter_window
from vaxlake.sources.ranges import Keys, text_ranges
from vaxlake.sources.tables import SourceTables


class RecordingReader:
    def __init__(self, frame):
        self.frame = frame
        self.options = {}

    def option(self, key, value):
        self.options[key] = value
        return self

    def load(self):
        return self.frame


def _stand_in(monkeypatch, spark, folder):
    # Upper-case names, as source databases often return them.
    frame = spark.read.parquet(os.path.join(folder, "dosis_covid.parquet"))
    frame = frame.toDF(*[c.upper() for c in frame.columns])
    readers = []

    def fake(spark_, url, table, options, fetchsize):
        r = RecordingReader(frame).option("url", url).option("dbtable", table).option("fetchsize", fetchsize)
        for k, v in (options or {}).items():
            r.option(k, v)
        readers.append(r)
        return r

    monkeypatch.setattr(jdbc, "_reader", fake)
    return frame, readers


def test_window_scan_partitions_and_filters(spark, sf_small, monkeypatch):
    frame, readers = _stand_in(monkeypatch, spark, sf_small)
    got = jdbc.jdbc_window_scan(spark, "jdbc:example://db", "VACUNAS", "FECHA_APLICACION", "2021-06-01",
                                "2021-12-31", columns=["ID_VAC_DEPU", "FECHA_APLICACION"], num_partitions=4,
                                options={"user": "reader"})
    opts = readers[0].options
    assert opts["partitionColumn"] == "FECHA_APLICACION" and opts["numPartitions"] == 4
    assert (opts["lowerBound"], opts["upperBound"]) == ("2021-06-01", "2021-12-31")
    assert opts["user"] == "reader" and opts["dbtable"] == "VACUNAS"
    assert got.columns == ["id_vac_depu", "fecha_aplicacion"]
    lowered = frame.toDF(*[c.lower() for c in frame.columns])
    want = filter_window(lowered, "fecha_aplicacion", "2021-06-01", "2021-12-31").select(
        "id_vac_depu", "fecha_aplicacion")
    assert sorted(got.collect()) == sorted(want.collect())


def test_table_scan_and_snapshot(spark, sf_small, monkeypatch):
    frame, readers = _stand_in(monkeypatch, spark, sf_small)
    whole = jdbc.jdbc_table_scan(spark, "jdbc:example://db", "VACUNAS")
    assert whole.count() == frame.count() and "partitionColumn" not in readers[0].options
    path = f"{new_run_dir(spark, 'test-jdbc')}/snap"
    with pytest.raises(ValueError, match="ID_VAC_DEPU is string"):
        jdbc.jdbc_snapshot(spark, "jdbc:example://db", "VACUNAS", path, "ID_VAC_DEPU", lower_bound=0, upper_bound=9)
    jdbc.jdbc_snapshot(spark, "jdbc:example://db", "VACUNAS", path, "FECHA_APLICACION", batch_rows=400,
                       lower_bound="2021-01-01", upper_bound="2024-12-31")
    back = spark.read.parquet(path).orderBy("rnum").select("rnum", "iter_num", "fecha_aplicacion").collect()
    assert [r.rnum for r in back] == list(range(1, frame.count() + 1))
    assert [r.iter_num for r in back] == [i // 400 + 1 for i in range(len(back))]
    dates = [r.fecha_aplicacion for r in back]
    known = [d for d in dates if d is not None]
    assert dates == [None] * (len(dates) - len(known)) + sorted(known)


class DatabaseStandIn:
    """Answers the queries that a database would get, from Spark views with upper-case column names."""

    def __init__(self, spark, tables):
        self.spark, self.options, self.reads = spark, {}, []
        for name, rows in tables.items():
            rows.toDF(*[c.upper() for c in rows.columns]).createOrReplaceTempView(name)

    def __call__(self, spark, url, table, options, fetchsize):
        self.options = {"dbtable": table, **(options or {})}
        return self

    def option(self, key, value):
        self.options[key] = value
        return self

    def load(self):
        rows = self.spark.sql(f"select * from {self.options['dbtable']}")
        if "partitionColumn" in self.options:
            self.reads.append((self.options["dbtable"], self.options["numPartitions"]))
        return rows

    def jdbc(self, url, table, predicates):
        self.reads.append((table, len(predicates)))
        parts = [self.spark.sql(f"select * from {table} where {p}") for p in predicates]
        return functools.reduce(lambda a, b: a.union(b), parts)


def test_full_run_from_a_database_reads_large_tables_in_ranges(spark, sf_small, monkeypatch):
    names = ["dosis_covid", "mpi_persona", "establecimiento", "homologacion", "paciente"]
    tables = {name: getattr(SourceTables(spark, sf_small), name) for name in names}
    tables["dosis_covid"] = tables["dosis_covid"].withColumn(
        "id_vac_depu", F.when(~F.col("id_vac_depu").endswith("77"), F.col("id_vac_depu")))  # some without a key
    database = DatabaseStandIn(spark, tables)
    monkeypatch.setattr(jdbc, "_reader", database)
    source = jdbc.JdbcTables(spark, "jdbc:example://db", {"user": "reader"})
    for name in ("dosis_covid", "paciente"):
        assert sorted(getattr(source, name).collect(), key=str) == sorted(tables[name].collect(), key=str)
    assert database.options["user"] == "reader"
    run = new_run_dir(spark, "test-jdbc-run")
    tables["dosis_covid"].write.parquet(f"{run}/in/dosis_covid.parquet")
    for name in names[1:4]:
        tables[name].write.parquet(f"{run}/in/{name}.parquet")
    found = [full_run(spark, place, Lake(spark, f"{run}/{i}"), "2021-06-01", "2021-12-31")
             for i, place in enumerate((f"{run}/in", source))]
    assert found[0].count() > 0
    assert sorted(found[0].collect(), key=str) == sorted(found[1].collect(), key=str)
    parts = dict(database.reads)
    assert all(8 <= parts[name] <= 16 for name in ("dosis_covid", "mpi_persona", "paciente"))
    assert "establecimiento" not in parts


KEYS = st.lists(st.one_of(st.none(), st.text("ab1é日'", max_size=6), st.just("aaab")), min_size=1, max_size=150)


@settings(max_examples=150, deadline=None)
@given(KEYS, st.integers(1, 9))
def test_ranges_are_even_and_hold_every_key_once(keys, parts):
    def count(length, within):
        groups = defaultdict(list)
        for key in keys:
            if within is None or key is not None and within.first <= key <= within.last:
                groups[key if key is None else key[:length]].append(key)
        return [Keys(len(g), None, None) if p is None else Keys(len(g), min(g), max(g)) for p, g in groups.items()]

    def inside(key, part):
        if key is None:
            return part.first is None
        return (part.first is None or key >= part.first) and (part.until is None or key < part.until)

    ranges = text_ranges(count, parts)
    assert len(ranges) <= parts
    assert all(sum(inside(key, part) for part in ranges) == 1 for key in keys)
    for part in ranges:
        own = [key for key in keys if inside(key, part)]
        assert len(own) <= 2 * len(keys) / parts or len(set(own)) == 1


def test_stopped_export_goes_on(spark, sf_small):
    rows = SourceTables(spark, sf_small).dosis_covid

    class Failing(FrameTable):
        """Loses its connection from the ninth range on (made up for the test)."""

        def ranges(self, parts):
            found = super().ranges(parts)
            self.end = found[8].first
            return found

        def read(self, ranges):
            if ranges[0].first is not None and ranges[0].first >= self.end:
                raise ConnectionError("lost")
            return super().read(ranges)

    run = new_run_dir(spark, "test-export")
    lake = Lake(spark, f"{run}/stopped")
    with pytest.raises(ConnectionError):
        export_table(Failing(rows, "id_vac_depu"), lake, "doses", together=2)
    first = lake.read("doses").groupBy("rango").count().collect()
    assert {r.rango for r in first} == set(range(1, 9))
    whole = export_table(FrameTable(rows, "id_vac_depu"), lake, "doses")
    assert {(r.rango <= 8, r.corrida) for r in whole.select("rango", "corrida").distinct().collect()} == {(True, 1), (False, 2)}
    direct = export_table(FrameTable(rows, "id_vac_depu"), Lake(spark, f"{run}/direct"), "doses")
    assert sorted(whole.drop("corrida").collect(), key=str) == sorted(direct.drop("corrida").collect(), key=str)
    assert sorted(direct.drop("rango", "corrida").collect(), key=str) == sorted(rows.collect(), key=str)
    assert export_table(FrameTable(rows, "id_vac_depu"), lake, "doses").agg(F.max("corrida")).first()[0] == 2
