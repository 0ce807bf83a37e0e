"""Loading doses in two batches gives the star schema of all doses at once."""

import pytest
from pyspark.sql import functions as F

from vaxlake.plans import star
from vaxlake.plans.cleaning import cleaned_doses
from vaxlake.session import new_run_dir
from vaxlake.sources.lake import Lake
from vaxlake.sources.schemas import STAR_SCHEMA
from vaxlake.sources.tables import SourceTables


@pytest.mark.parametrize("days", ["fecha_aplicacion < '2022-01-01'", "id_vac_depu like '%7'"])
def test_two_batches_equal_one(spark, sf_small, days):
    run = new_run_dir(spark, "test-star-update")
    src = SourceTables(spark, sf_small)
    cleaned_doses(spark, sf_small, run, mode_csv=False).dropDuplicates(["id_vac_depu"]).write.parquet(f"{run}/cleaned")
    cleaned = spark.read.parquet(f"{run}/cleaned")
    first = F.coalesce(F.expr(days), F.lit(False))
    lake = Lake(spark, f"{run}/lake")
    star.write_star_schema(lake, star.star_tables(cleaned.where(first), src.establecimiento, src.establecimiento_dpa))
    changes = {r.tabla: r for r in star.update_star_schema(lake, cleaned.where(~first), src.establecimiento).collect()}
    whole = star.star_tables(cleaned, src.establecimiento, src.establecimiento_dpa)
    for name, table in star.read_star_schema(lake).items():
        want = whole[name].select(*STAR_SCHEMA[name].names)
        assert sorted(table.collect(), key=str) == sorted(want.collect(), key=str), name
        assert changes[name].filas == want.count()
    assert changes["dim_profesional"].actualizadas > 0
    again = star.update_star_schema(lake, cleaned.where(~first), src.establecimiento)
    assert again.where("filas != filas_antes or actualizadas != 0").isEmpty()


def test_new_facilities_load_and_violated_keys_change_nothing(spark, sf_small, monkeypatch):
    run = new_run_dir(spark, "test-star-facility")
    src = SourceTables(spark, sf_small)
    cleaned_doses(spark, sf_small, run, mode_csv=False).dropDuplicates(["id_vac_depu"]).write.parquet(f"{run}/cleaned")
    cleaned = spark.read.parquet(f"{run}/cleaned")
    early = F.coalesce(F.col("fecha_aplicacion") < "2022-01-01", F.lit(False))
    code = cleaned.where(~early).join(src.establecimiento, F.col("unicodigo") == F.col("uni_codigo")).first().unicodigo
    known = src.establecimiento.where(F.col("uni_codigo") != code)
    lake = Lake(spark, f"{run}/lake")
    star.write_star_schema(lake, star.star_tables(cleaned.where(early & (F.col("unicodigo") != code)), known, src.establecimiento_dpa))

    def stored():
        return {name: sorted(table.collect(), key=str) for name, table in star.read_star_schema(lake).items()}

    first = stored()
    with monkeypatch.context() as patch:  # a made-up fault: doses that point to a vaccine without a member
        patch.setattr(star.star_ops, "vaccine_dimension", lambda doses: lake.read("dim_vacuna").limit(0))
        with pytest.raises(ValueError, match="fk_vacuna_id"):
            star.update_star_schema(lake, cleaned.where(~early).withColumn("lote_vacuna", F.lit("MADE UP")), src.establecimiento)
    assert stored() == first
    changes = {r.tabla: r for r in star.update_star_schema(lake, cleaned.where(~early), src.establecimiento).collect()}
    assert changes["dim_establecimiento"].filas == changes["dim_establecimiento"].filas_antes + 1
    assert star.star_ops.star_integrity(star.read_star_schema(lake)).where("violaciones > 0").isEmpty()
