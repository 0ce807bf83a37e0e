"""The command line runs the scheduled jobs end to end."""

import os

from vaxlake.__main__ import main
from vaxlake.session import new_run_dir
from vaxlake.sources.lake import Lake


def test_full_run_then_compact(spark, sf_small):
    lake_dir = new_run_dir(spark, "test-cli")
    assert main(["full-run", "--sources", sf_small, "--lake", lake_dir, "--since", "2021-01-01",
                 "--until", "2021-12-31", "--profile", "--run-date", "2024-07-01"]) == 0
    lake = Lake(spark, lake_dir)
    before = lake.read("db_vacunacion").count()
    assert before > 0
    assert main(["full-run", "--sources", sf_small, "--lake", lake_dir, "--since", "2021-01-01",
                 "--until", "2021-12-31"]) == 0
    assert lake.read("db_vacunacion").count() == before
    assert main(["compact", "--lake", lake_dir, "--table", "db_vacunacion", "--files", "1"]) == 0
    assert lake.read("db_vacunacion").count() == before
    assert os.path.isdir(os.path.join(lake_dir, "profiles"))


def test_star_and_snapshot(spark, sf_small):
    out = new_run_dir(spark, "test-cli-star")
    assert main(["star", "--sources", sf_small, "--lake", f"{out}/star"]) == 0
    assert main(["snapshot", "--sources", sf_small, "--out", f"{out}/snap", "--batch-rows", "300"]) == 0
    assert spark.read.parquet(f"{out}/snap").count() == spark.read.parquet(
        os.path.join(sf_small, "dosis_covid.parquet")).count()


def test_routine_lookups_and_reload(spark, sf_small):
    out = new_run_dir(spark, "test-cli-routine")
    lake = Lake(spark, f"{out}/lake")
    window = ["--lake", f"{out}/lake", "--since", "2021-01-01", "--until", "2021-12-31"]
    assert main(["routine", "--sources", sf_small, *window]) == 0
    assert lake.read("db_vacunacion_rutinario").count() > 0
    # One made-up mapping: only doses with this ethnicity stay.
    spark.createDataFrame([("catalogo,valor_original,valor_homologado",), ("etnia,MESTIZO,PRUEBA",)], "x string") \
        .coalesce(1).write.text(f"{out}/lookups")
    assert main(["full-run", "--sources", sf_small, "--lookups", f"{out}/lookups", *window]) == 0
    curated = lake.read("db_vacunacion")
    assert {r.etnia for r in curated.select("etnia").distinct().collect()} <= {"PRUEBA"}
    spark.range(3).write.parquet(f"{out}/in")
    assert main(["reload", "--lake", f"{out}/lake", "--table", "db_vacunacion", "--folder", f"{out}/in"]) == 0
    assert lake.read("db_vacunacion").count() == 3
