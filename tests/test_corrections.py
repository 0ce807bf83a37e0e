"""Bringing a stored table in line with its source (rows made up for the test)."""

from vaxlake.operators.corrections import sync_table
from vaxlake.session import new_run_dir
from vaxlake.sources.lake import Lake


def test_sync_reports_changes_once(spark):
    lake = Lake(spark, new_run_dir(spark, "test-sync"))
    schema = "id string, v string"
    lake.append("t", spark.createDataFrame([("same", None), ("same", None), ("gone", "x"), ("fixed", "x"), ("twice", "x")], schema))
    source = spark.createDataFrame(
        [("same", None), ("same", None), ("fixed", None), ("twice", "x"), ("twice", "x"), ("new", "")], schema)
    changes = sorted(tuple(r) for r in sync_table(lake, "t", source, "id").collect())
    assert changes == [("fixed", "CAMBIADA", 1, 1), ("gone", "BORRADA", 1, 0), ("new", "NUEVA", 0, 1), ("twice", "CAMBIADA", 1, 2)]
    assert sorted(lake.read("t").collect(), key=str) == sorted(source.collect(), key=str)
    assert sync_table(lake, "t", source, "id").isEmpty()
