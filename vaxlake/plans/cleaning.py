"""Cleaning jobs and the reports built on the cleaned doses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxlake.operators.cleaning import clean_events, group_mode
from vaxlake.operators.lookups import map_vaccine
from vaxlake.plans import duck
from vaxlake.session import new_run_dir
from vaxlake.sources.files import read_csv, write_csv
from vaxlake.sources.tables import SourceTables


def write_mode_table(modes: DataFrame, path: str, single_file: bool = False) -> None:
    """Write the per-group mode table as CSV with a header (unicodigo, nombre_vacuna, moda).

    The table has one row per group, so a single file is an option. NULL and
    the empty string read back apart; values keep their spaces.
    """
    write_csv(modes.select("unicodigo", "nombre_vacuna", "moda"), path, single_file)


def cleaned_doses(spark: SparkSession, source_dir: str, run_dir: str | None = None,
                  mode_csv: bool = True, lookups: DataFrame | None = None) -> DataFrame:
    """The cleaned dose rows of every source dose, by default with the source's own lookups.

    The mode table is materialised once in the run folder (as Parquet for the
    join and, with ``mode_csv``, as the CSV deliverable) so the aggregation is
    not recomputed and the plan's lineage is cut there.
    """
    src = SourceTables(spark, source_dir)
    run_dir = run_dir or new_run_dir(spark, "clean")
    events = src.dosis_covid
    group_mode(events).write.mode("errorifexists").parquet(f"{run_dir}/modes")
    modes = spark.read.parquet(f"{run_dir}/modes")
    if mode_csv:
        write_mode_table(modes, f"{run_dir}/modes_csv")
    return clean_events(events, src.homologacion if lookups is None else lookups, modes=modes)


def clean_covid_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean every dose and keep the mode table as CSV in the run folder."""
    return cleaned_doses(spark, source_dir)


CLEAN_COVID_EVENTS_SQL = duck.cleaned_events_sql()


def modal_date_by_facility_vaccine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Modal real date per raw (facility code, vaccine name), written as one CSV and read back."""
    src = SourceTables(spark, source_dir)
    path = f"{new_run_dir(spark, 'modes')}/moda.csv"
    write_mode_table(group_mode(src.dosis_covid), path, single_file=True)
    return read_csv(spark, path, "unicodigo string, nombre_vacuna string, moda date")


MODAL_DATE_BY_FACILITY_VACCINE_SQL = f"""
select unicodigo, nombre_vacuna, fa as moda from (
  select unicodigo, nombre_vacuna, fa,
         row_number() over (partition by unicodigo, nombre_vacuna order by count(*) desc, fa) as rn
  from (select unicodigo, nombre_vacuna, cast(fecha_aplicacion as date) as fa from dosis_covid)
  where fa is not null and fa <> {duck.SENTINEL}
  group by unicodigo, nombre_vacuna, fa)
where rn = 1
"""


def doses_by_age_band_ethnicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Doses per age band and mapped ethnicity, with valid national IDs and imputed sentinels."""
    df = cleaned_doses(spark, source_dir)
    imputed = (F.col("fecha_aplicacion") == F.lit("1900-01-01").cast("date")) & F.col(
        "fecha_aplicacion_final").isNotNull()
    return df.groupBy("grupo_etario", "etnia").agg(
        F.count(F.lit(1)).alias("dosis"),
        F.count(F.when(F.col("cedula_es_valida"), 1)).alias("cedulas_validas"),
        F.count(F.when(imputed, 1)).alias("fechas_imputadas"),
    )


DOSES_BY_AGE_BAND_ETHNICITY_SQL = f"""
select grupo_etario, etnia, count(*) as dosis,
       count(*) filter (where cedula_es_valida) as cedulas_validas,
       count(*) filter (where fecha_aplicacion = {duck.SENTINEL} and fecha_aplicacion_final is not null)
         as fechas_imputadas
from ({duck.cleaned_events_sql()}) c
group by grupo_etario, etnia
"""


def _cleaned_with_vaccine(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceTables(spark, source_dir)
    return map_vaccine(cleaned_doses(spark, source_dir), src.homologacion, out="vacuna")


def age_by_vaccine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dose count, mean and exact median age in years per canonical vaccine."""
    df = _cleaned_with_vaccine(spark, source_dir)
    ok = F.col("edad_anios").isNotNull() & (F.col("edad_anios") >= 0)
    return df.groupBy("vacuna").agg(
        F.count(F.lit(1)).alias("dosis"),
        F.count(F.when(ok, 1)).alias("con_edad"),
        F.avg(F.when(ok, F.col("edad_anios"))).alias("edad_media"),
        F.median(F.when(ok, F.col("edad_anios"))).alias("edad_mediana"),
    )


AGE_BY_VACCINE_SQL = f"""
with c as (select *, {duck.vaccine_name('nombre_vacuna')} as vacuna from ({duck.cleaned_events_sql()}) x)
select vacuna, count(*) as dosis,
       count(*) filter (where edad_anios >= 0) as con_edad,
       avg(edad_anios) filter (where edad_anios >= 0) as edad_media,
       median(edad_anios) filter (where edad_anios >= 0) as edad_mediana
from c group by vacuna
"""


def approx_age_quantiles_by_vaccine(spark: SparkSession, source_dir: str,
                                    accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th age percentiles per canonical vaccine.

    ``percentile_approx`` keeps a bounded summary per group (rank error about
    1/accuracy of the group size) and merges summaries map-side.
    """
    df = _cleaned_with_vaccine(spark, source_dir)
    ok = F.col("edad_anios").isNotNull() & (F.col("edad_anios") >= 0)
    q = F.percentile_approx("edad_anios", [0.1, 0.5, 0.9], accuracy)
    return (
        df.where(ok).groupBy("vacuna")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("vacuna", "n", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(["p10", "p50", "p90"])])
    )
