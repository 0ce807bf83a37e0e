"""Keyed appends, whole-table replacement and folder compaction (rows made up for the test)."""

import os

import pytest
from pyspark.sql import functions as F

from vaxlake.session import new_run_dir
from vaxlake.sources.files import compact_parquet, read_lookup_csv
from vaxlake.sources.lake import Lake, compact_table, reload_table


def _lake(spark):
    return Lake(spark, new_run_dir(spark, "test-lake"))


def test_keyed_append_plain_and_null_safe(spark):
    target = spark.createDataFrame([(1, "a"), (None, "n")], "k int, v string")
    batch = spark.createDataFrame([(1, "x"), (2, "b"), (2, "c"), (None, "n")], "k int, v string")
    plain, safe = _lake(spark), _lake(spark)
    for lake, null_safe, counts in ((plain, False, (5, 6)), (safe, True, (4, 4))):
        lake.append_new_keys("t", target, ["k"])
        lake.append_new_keys("t", batch, ["k"], null_safe=null_safe)
        assert lake.read("t").count() == counts[0]
        lake.append_new_keys("t", batch, ["k"], null_safe=null_safe)
        assert lake.read("t").count() == counts[1]


def test_replace_is_all_or_nothing(spark):
    lake = _lake(spark)
    lake.append("t", spark.createDataFrame([(1,), (2,)], "k int"))
    failing = spark.range(3).select(F.when(F.col("id") == 2, F.raise_error(F.lit("boom"))).otherwise(F.col("id"))
                                    .cast("int").alias("k"))
    with pytest.raises(Exception):
        lake.replace("t", failing)
    assert sorted(r.k for r in lake.read("t").collect()) == [1, 2]
    lake.replace("t", spark.createDataFrame([(7,)], "k int"))
    assert [r.k for r in lake.read("t").collect()] == [7]


def test_reload_from_folder(spark):
    run = new_run_dir(spark, "test-reload")
    spark.createDataFrame([(1, "A"), (1, "A"), (2, None)], "K int, S string").write.parquet(f"{run}/in")
    lake = Lake(spark, f"{run}/lake")
    lake.append("t", spark.createDataFrame([(9, "z")], "k int, s string"))
    out = reload_table(lake, "t", f"{run}/in")
    assert out.columns == ["k", "s"]
    first = sorted(out.collect(), key=str)
    assert first == sorted(reload_table(lake, "t", f"{run}/in").collect(), key=str)
    assert len(first) == 3


def test_compaction(spark):
    run = new_run_dir(spark, "test-compact")
    assert compact_parquet(spark, f"{run}/missing", f"{run}/out0", 2) is False
    os.makedirs(f"{run}/empty", exist_ok=True)
    assert compact_parquet(spark, f"{run}/empty", f"{run}/out1", 2) is False
    for i in range(4):
        spark.createDataFrame([(i, str(i))] * 3, "a int, b string").coalesce(1).write.mode("append").parquet(f"{run}/in")
    before = sorted(os.listdir(f"{run}/in"))
    with pytest.raises(ValueError):
        compact_parquet(spark, f"{run}/in", f"{run}/in/out", 1)
    assert compact_parquet(spark, f"{run}/in", f"{run}/out", 2)
    assert sorted(os.listdir(f"{run}/in")) == before
    files = [f for f in os.listdir(f"{run}/out") if f.endswith(".parquet")]
    assert len(files) == 2
    assert sorted(spark.read.parquet(f"{run}/out").collect()) == sorted(spark.read.parquet(f"{run}/in").collect())


def test_large_data_is_compacted_into_more_files(spark, monkeypatch):
    monkeypatch.setattr("vaxlake.sources.files.LARGEST_FILE", 10_000, raising=False)
    run = new_run_dir(spark, "test-compact-large")
    rows = spark.range(20_000)
    rows.write.parquet(f"{run}/in")
    assert compact_parquet(spark, f"{run}/in", f"{run}/out", 2)
    lake = _lake(spark)
    lake.append("t", rows)
    for after in (spark.read.parquet(f"{run}/out"), compact_table(lake, "t", 1), compact_table(lake, "t", 1, cluster_by="id")):
        assert len(after.inputFiles()) > 4 and sorted(r.id for r in after.collect()) == list(range(20_000))


def test_compact_table_keeps_rows(spark):
    lake = _lake(spark)
    for i in range(5):
        lake.append("t", spark.createDataFrame([(i, None), (i, "x")], "k int, v string"))
    before = sorted(lake.read("t").collect(), key=str)
    after = compact_table(lake, "t", 1)
    assert sorted(after.collect(), key=str) == before
    assert len(lake._batches("t")) == 1


def test_replace_stopped_at_any_step_leaves_whole_rows(spark, monkeypatch):
    lake = _lake(spark)
    lake.append("t", spark.createDataFrame([(1,), (2,)], "k int"))

    def stop(staged, target):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(lake, "_rename", stop)
        with pytest.raises(KeyboardInterrupt):
            lake.replace("t", spark.createDataFrame([(7,)], "k int"))
    assert sorted(r.k for r in lake.read("t").collect()) == [1, 2]
    assert not lake.create_if_absent("t", "k int")
    old = lake.read("t")
    lake.replace("t", old.select((F.col("k") + 1).alias("k")))
    assert sorted(r.k for r in lake.read("t").collect()) == [2, 3]
    assert sorted(r.k for r in old.collect()) == [1, 2]  # a reader that started before


def test_compaction_keeps_the_last_named_batch(spark):
    lake = _lake(spark)
    lake.create_if_absent("t", "k int")
    for epoch in ("e1", "e2"):
        assert lake.append("t", spark.createDataFrame([(3,), (1,)], "k int"), batch_id=epoch)
    compact_table(lake, "t", 1, cluster_by="k")
    assert not lake.append("t", spark.createDataFrame([(3,), (1,)], "k int"), batch_id="e2")
    assert lake.append("t", spark.createDataFrame([(5,)], "k int"), batch_id="e3")
    assert sorted(r.k for r in lake.read("t").collect()) == [1, 1, 3, 3, 5]


def test_lookup_csv_keeps_empty_keys(spark):
    path = f"{new_run_dir(spark, 'test-csv')}/t"
    lines = ["clave,valor", ",SIN DATO", '"",SIN DATO', "NA,", '007," x "', "\\N,NULO", "008"]
    spark.createDataFrame([(x,) for x in lines], "line string").coalesce(1).write.text(path)
    rows = {tuple(r) for r in read_lookup_csv(spark, path, ["clave", "valor"]).collect()}
    assert rows == {("", "SIN DATO"), ("NA", None), ("007", "x"), (None, "NULO"), ("008", None)}
