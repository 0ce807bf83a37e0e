"""Streaming landing and daily counts survive a stop and restart (rows made up for the test)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vaxlake.plans.reports import daily_doses
from vaxlake.session import new_run_dir
from vaxlake.sources.lake import Lake
from vaxlake.sources.schemas import COVID_EVENTS, LANDED_EVENTS
from vaxlake.streaming import doses


def _rows(spark, specs):
    base = {f.name: None for f in COVID_EVENTS.fields}
    rows = []
    for i, (day, code, person, dose) in enumerate(specs):
        r = dict(base, id_vac_depu=str(1000 + i), unicodigo=code, num_iden=person, dosis_aplicada=dose,
                 fecha_aplicacion=None if day is None else dt.datetime(2021, 5, day))
        rows.append(tuple(r[f.name] for f in COVID_EVENTS.fields))
    return spark.createDataFrame(rows, COVID_EVENTS)


BATCHES = [
    [(1, "000001", " 11", "1"), (1, "000001", "11", "1"), (2, None, "12", "2"), (None, "000001", "13", "1")],
    [(1, "000001", "11", "1"), (3, "000002", None, "1"), (1, "000001", "14", "1")],
    [(2, None, "12", "2"), (2, None, " 12 ", "2"), (1, "000001", "11", "2")],
]


def test_landing_and_daily_counts_restart(spark):
    run = new_run_dir(spark, "test-stream")
    lake = Lake(spark, f"{run}/lake")
    for i, batch in enumerate(BATCHES[:2]):
        _rows(spark, batch).coalesce(1).write.mode("append").parquet(f"{run}/in")
    q1 = doses.start_landing(spark, f"{run}/in", lake, f"{run}/cp-land", files_per_trigger=1)
    q2 = doses.start_daily_counts(spark, f"{run}/in", lake, f"{run}/cp-daily", files_per_trigger=1)
    q1.awaitTermination(300)
    q2.awaitTermination(300)
    _rows(spark, BATCHES[2]).coalesce(1).write.mode("append").parquet(f"{run}/in")
    doses.start_landing(spark, f"{run}/in", lake, f"{run}/cp-land", files_per_trigger=1).awaitTermination(300)
    doses.start_daily_counts(spark, f"{run}/in", lake, f"{run}/cp-daily", files_per_trigger=1).awaitTermination(300)
    # A replay of already-processed epochs lands nothing twice.
    doses.start_landing(spark, f"{run}/in", lake, f"{run}/cp-land", files_per_trigger=1).awaitTermination(300)

    everything = spark.read.schema(COVID_EVENTS).parquet(f"{run}/in")
    landed = lake.read(doses.LANDED, LANDED_EVENTS)
    key = [F.to_date("fecha_aplicacion"), "unicodigo", "num_iden", "dosis_aplicada"]
    assert landed.count() == everything.select(*key).distinct().count()
    assert landed.groupBy(*key).count().where("count > 1").count() == 0
    got = sorted(doses.daily_result(lake).collect(), key=str)
    want = sorted(daily_doses(everything).collect(), key=str)
    assert got == want


def test_replayed_epoch_lands_once(spark):
    run = new_run_dir(spark, "test-replay")
    lake = Lake(spark, f"{run}/lake")
    lake.create_if_absent(doses.LANDED, LANDED_EVENTS)
    first, second = _rows(spark, BATCHES[0]), _rows(spark, BATCHES[1])
    doses.land_micro_batch(lake, first, 0)
    doses.land_micro_batch(lake, second, 1)
    landed = lake.read(doses.LANDED, LANDED_EVENTS).count()
    # Structured Streaming re-runs the last epoch after a crash before its commit.
    doses.land_micro_batch(lake, second, 1)
    assert lake.read(doses.LANDED, LANDED_EVENTS).count() == landed

    daily = Lake(spark, f"{run}/daily")
    daily.create_if_absent(doses.DAILY_COUNTS, "unicodigo string, fecha date, dosis bigint")
    daily.create_if_absent(doses.DAILY_PERSONS, "unicodigo string, fecha date, persona string")
    for epoch, batch in enumerate((first, second, second)):
        doses.daily_micro_batch(daily, batch, min(epoch, 1))
    both = first.unionByName(second)
    assert sorted(doses.daily_result(daily).collect(), key=str) == sorted(daily_doses(both).collect(), key=str)


@pytest.mark.parametrize("start,table", [(doses.start_landing, doses.LANDED), (doses.start_daily_counts, doses.DAILY_PERSONS)])
def test_large_micro_batches_are_shuffled_to_more_tasks(spark, monkeypatch, start, table):
    monkeypatch.setattr(doses, "ROWS_A_TASK", 2, raising=False)
    run = new_run_dir(spark, "test-large-batch")
    _rows(spark, [(1 + i % 28, "000001", str(i), "1") for i in range(200)]).coalesce(1).write.parquet(f"{run}/in")
    lake, partitions = Lake(spark, f"{run}/lake"), spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so that each partition with rows is a file
    try:
        start(spark, f"{run}/in", lake, f"{run}/cp").awaitTermination()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    landed = lake.read(table)
    assert landed.count() == 200
    assert len(landed.inputFiles()) > 5 * int(partitions)
    assert spark.conf.get("spark.sql.shuffle.partitions") == partitions


def test_month_ranges_reach_the_scan(spark):
    """Only touched months are read, also when a late row lies years before the others."""
    months = [dt.date(2021, 12, 1), dt.date(2022, 1, 1), dt.date(2019, 5, 1), None]
    path = f"{new_run_dir(spark, 'months')}/t"
    days = [dt.date(2019, 4, 30), dt.date(2019, 5, 1), dt.date(2021, 11, 30), dt.date(2022, 1, 31), dt.date(2022, 2, 1), None]
    spark.createDataFrame([(d,) for d in days], "fecha date").write.parquet(path)
    found = spark.read.parquet(path).where(doses.in_months("fecha", months))
    assert {r.fecha for r in found.collect()} == {days[1], days[3], None}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "And(GreaterThanOrEqual(fecha,2019-05-01),LessThan(fecha,2019-06-01))" in plan[plan.index("PushedFilters"):]
