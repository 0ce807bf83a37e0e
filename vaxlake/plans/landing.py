"""Landing jobs: source windows, registry rows and the facility catalogue into the lake,
the full run that cleans and curates, and whole-table snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.types import LongType, StructField, StructType

from vaxlake.functions import calendar_date, sanitize_id
from vaxlake.operators.cleaning import clean_events, group_mode, to_calendar_dates
from vaxlake.operators.persons import id_as_number
from vaxlake.operators.sequences import number_rows
from vaxlake.plans import duck
from vaxlake.plans.profiles import profile_subject_groups, write_profiles
from vaxlake.plans.routine import ROUTINE_TABLE, land_routine_window
from vaxlake.session import new_run_dir
from vaxlake.sources.lake import Lake, filter_window, lowercase_columns
from vaxlake.sources.schemas import COVID_EVENTS, LANDED_EVENTS
from vaxlake.sources.tables import SourceTables

D = duck

EVENTS_TABLE = "lk_vacunacion_covid"
REGISTRY_TABLE = "lk_persona"
FACILITY_TABLE = "lk_establecimiento"
CURATED_TABLE = "db_vacunacion"

# Landing key of doses: date given, facility, person ID and dose, compared raw.
LANDING_KEY = ["fecha_aplicacion", "unicodigo", "num_iden", "dosis_aplicada"]
# Key of the curated table: person ID, date given and facility.
CURATED_KEY = ["num_iden", "fecha_aplicacion", "unicodigo"]


def window_rows(events: DataFrame, since: str, until: str) -> DataFrame:
    """Source rows of a date window, lower-case names, both dates as calendar dates.

    The window compares the raw timestamp with the bounds' midnights, so the
    filter is pushed to the scan before any conversion.
    """
    rows = filter_window(lowercase_columns(events), "fecha_aplicacion", since, until)
    return to_calendar_dates(rows)


def land_covid_window(lake: Lake, events: DataFrame, since: str, until: str, keys=LANDING_KEY,
                      null_safe: bool = True, table: str = EVENTS_TABLE) -> DataFrame:
    """Append the window's doses whose landing key is not yet in the landed table.

    The batch is committed whole or not at all, so a stopped run can be
    started again with the same parameters; re-running a finished window
    appends nothing. When the date given is part of the key, only landed
    rows dated inside the window can match, so the table scan is limited to
    them (row groups outside the window are skipped by their statistics).
    """
    date_in_key = "fecha_aplicacion" in keys
    window = F.col("fecha_aplicacion").between(F.lit(since).cast("date"), F.lit(until).cast("date"))
    return lake.append_new_keys(table, window_rows(events, since, until), keys, null_safe=null_safe,
                                target_filter=window if date_in_key else None, cluster_by="fecha_aplicacion")


def ingest_covid_window(spark: SparkSession, source_dir: str,
                        windows=(("2021-01-01", "2022-12-31"), ("2022-07-01", "2024-12-31"))) -> DataFrame:
    """Land two overlapping windows of COVID doses into an empty lake and return the landed table."""
    events = SourceTables(spark, source_dir).dosis_covid
    lake = Lake(spark, new_run_dir(spark, "lake"))
    for since, until in windows:
        land_covid_window(lake, events, since, until)
    return lake.read(EVENTS_TABLE, LANDED_EVENTS)


def _ts(d: str) -> str:
    return f"TIMESTAMP '{d} 00:00:00'"


def _window_sql(since: str, until: str) -> str:
    return (f"select * replace (cast(fecha_aplicacion as date) as fecha_aplicacion, "
            f"cast(fecha_nacimiento as date) as fecha_nacimiento) from dosis_covid "
            f"where fecha_aplicacion between {_ts(since)} and {_ts(until)}")


INGEST_COVID_WINDOW_SQL = f"""
with w1 as ({_window_sql('2021-01-01', '2022-12-31')}),
w2 as ({_window_sql('2022-07-01', '2024-12-31')})
select * from w1
union all
select * from w2 where not exists (
  select 1 from w1 where w1.fecha_aplicacion is not distinct from w2.fecha_aplicacion
    and w1.unicodigo is not distinct from w2.unicodigo and w1.num_iden is not distinct from w2.num_iden
    and w1.dosis_aplicada is not distinct from w2.dosis_aplicada)
"""


def registry_ids(landed: DataFrame, column: str = "num_iden") -> DataFrame:
    """Distinct person IDs of landed doses with colons and quotes deleted; NULL dropped, '' kept."""
    return landed.select(sanitize_id(column).alias("__id")).where(F.col("__id").isNotNull()).distinct()


def registry_rows_for(registry: DataFrame, ids: DataFrame) -> DataFrame:
    """Registry rows whose identifier is one of ``ids.__id``: a semi join with no cap per ID or batch.

    The IDs stay distributed; they are never collected into query text.
    """
    return registry.join(ids, registry["identifier_value"] == ids["__id"], "left_semi")


def land_registry(lake: Lake, landed: DataFrame, registry: DataFrame, table: str = REGISTRY_TABLE,
                  id_column: str = "num_iden") -> DataFrame:
    """Land every registry row whose identifier is among the landed doses' IDs."""
    rows = registry_rows_for(registry, registry_ids(landed, id_column))
    rows = rows.withColumn("birthdate", calendar_date("birthdate"))
    return lake.append_new_keys(table, rows, ["identifier_value"], null_safe=True)


def land_registry_for_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the registry rows of every person ID found in the doses, twice; the second run adds nothing."""
    src = SourceTables(spark, source_dir)
    lake = Lake(spark, new_run_dir(spark, "lake"))
    landed = to_calendar_dates(src.dosis_covid)
    for _ in range(2):
        land_registry(lake, landed, src.mpi_persona)
    return lake.read(REGISTRY_TABLE)


LAND_REGISTRY_FOR_EVENTS_SQL = """
select * replace (cast(birthdate as date) as birthdate) from mpi_persona
where identifier_value in (select translate(num_iden, ':"''', '') from dosis_covid where num_iden is not null)
"""


def land_facilities(lake: Lake, facilities: DataFrame, table: str = FACILITY_TABLE) -> DataFrame:
    """Land the whole catalogue; later runs append only codes not yet landed."""
    return lake.append_new_keys(table, facilities, ["uni_codigo"], null_safe=True)


def land_facility_catalogue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the facility catalogue twice into an empty lake; the result equals the catalogue."""
    src = SourceTables(spark, source_dir)
    lake = Lake(spark, new_run_dir(spark, "lake"))
    for _ in range(2):
        land_facilities(lake, src.establecimiento)
    return lake.read(FACILITY_TABLE)


LAND_FACILITY_CATALOGUE_SQL = "select * from establecimiento"


def append_new_keys_plain(spark: SparkSession, source_dir: str, cutoff: str = "2022-07-01") -> DataFrame:
    """Keyed append with plain equality: a NULL key part matches nothing and always appends.

    The target holds the doses dated before ``cutoff``; the batch is every dose.
    """
    events = to_calendar_dates(SourceTables(spark, source_dir).dosis_covid)
    lake = Lake(spark, new_run_dir(spark, "lake"))
    keys = ["num_iden", "fecha_aplicacion", "unicodigo"]
    lake.append_new_keys("target", events.where(F.col("fecha_aplicacion") < F.lit(cutoff).cast("date")), keys)
    lake.append_new_keys("target", events, keys, null_safe=False)
    return lake.read("target", LANDED_EVENTS)


APPEND_NEW_KEYS_PLAIN_SQL = """
with e as (select * replace (cast(fecha_aplicacion as date) as fecha_aplicacion,
                             cast(fecha_nacimiento as date) as fecha_nacimiento) from dosis_covid),
t as (select * from e where fecha_aplicacion < DATE '2022-07-01')
select * from t
union all
select * from e where not exists (
  select 1 from t where t.num_iden = e.num_iden and t.fecha_aplicacion = e.fecha_aplicacion
    and t.unicodigo = e.unicodigo)
"""


def full_run(spark: SparkSession, source: str | SourceTables, lake: Lake, since: str = "1800-01-01",
             until: str = "2022-01-01", profile: bool = False, run_date: dt.date | None = None,
             lookups: DataFrame | None = None) -> DataFrame:
    """Land a window of doses, their registry rows and the facilities; clean every landed
    dose and append the cleaned rows to the curated table (NULL-safe key).

    ``source`` is a folder of tables, or an object that has them by name, such
    as ``JdbcTables``. ``lookups`` replaces the source's homologation table.
    Any failed read or step raises; the curated table only changes by one
    committed batch at the end, so a failed run leaves it as it was.
    """
    src = SourceTables(spark, source) if isinstance(source, str) else source
    land_covid_window(lake, src.dosis_covid, since, until)
    landed = lake.read(EVENTS_TABLE, LANDED_EVENTS)
    land_registry(lake, landed, src.mpi_persona)
    land_facilities(lake, src.establecimiento)
    modes_path = lake.scratch_path("modes")
    group_mode(landed).write.mode("errorifexists").parquet(modes_path)
    cleaned = clean_events(landed, src.homologacion if lookups is None else lookups, modes=spark.read.parquet(modes_path))
    if profile:  # before the curated table changes, so that a failure here leaves it as it was
        write_profiles(profile_subject_groups(cleaned, run_date or dt.date.today()), f"{lake.root}/profiles")
    lake.append_new_keys(CURATED_TABLE, cleaned, CURATED_KEY, null_safe=True)
    # The committed batch no longer depends on the mode table.
    lake.drop_scratch(modes_path)
    return lake.read(CURATED_TABLE)


def vaccination_full_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The full run with its default window on an empty lake; returns the curated table."""
    return full_run(spark, source_dir, Lake(spark, new_run_dir(spark, "lake")))


VACCINATION_FULL_RUN_SQL = duck.cleaned_events_sql(
    "(select * from dosis_covid where fecha_aplicacion between TIMESTAMP '1800-01-01 00:00:00' "
    "and TIMESTAMP '2022-01-01 00:00:00')")


def snapshot(df: DataFrame, path: str, batch_rows: int = 500_000, order_col: Column | None = None,
             date_col: str | None = None, until=None) -> None:
    """Dump a table to Parquet in numbered batches of at most ``batch_rows`` rows.

    Rows are numbered 1..N (``rnum``) in order of ``order_col`` by a
    distributed range numbering, tagged with ``iter_num = (rnum - 1) div n + 1``,
    and written one folder per batch with at most ``batch_rows`` rows per
    file. An optional cutoff keeps rows with ``date_col`` on or before ``until``.
    """
    if date_col is not None and until is not None:
        df = df.where(F.col(date_col) <= F.lit(until).cast(df.schema[date_col].dataType))
    cols = df.columns
    keyed = df.withColumn("__ord", order_col if order_col is not None else F.monotonically_increasing_id())
    numbered = number_rows(keyed, "__ord", out="rnum")
    numbered = numbered.withColumn("iter_num", F.floor((F.col("rnum") - 1) / batch_rows).cast("long") + 1)
    (numbered.select(*cols, "rnum", "iter_num")
     .repartition("iter_num")
     .write.mode("errorifexists").option("maxRecordsPerFile", batch_rows)
     .partitionBy("iter_num").parquet(path))


def snapshot_source_table(spark: SparkSession, source_dir: str, batch_rows: int = 500_000) -> DataFrame:
    """Snapshot the whole dose table in batches numbered by row id, and read it back."""
    events = SourceTables(spark, source_dir).dosis_covid
    path = f"{new_run_dir(spark, 'snapshot')}/dosis_covid"
    snapshot(events, path, batch_rows, order_col=id_as_number())
    cols = [f.name for f in COVID_EVENTS.fields]
    schema = StructType(COVID_EVENTS.fields + [StructField("rnum", LongType()), StructField("iter_num", LongType())])
    return spark.read.schema(schema).parquet(path).select(*cols, "rnum", "iter_num")


def ingest_routine(lake: Lake, src: SourceTables, since: str, until: str) -> None:
    """Land a routine window, then the registry rows of its people and the facility catalogue."""
    landed = land_routine_window(lake, src, since, until)
    land_registry(lake, landed, src.mpi_persona, id_column="numeroidentificacion")
    land_facilities(lake, src.establecimiento)


def ingest_routine_full(spark: SparkSession, source_dir: str, since: str = "2018-01-01",
                        until: str = "2024-06-30") -> DataFrame:
    """Land a routine window with its registry rows and the facilities; rows per landed table."""
    lake = Lake(spark, new_run_dir(spark, "lake"))
    ingest_routine(lake, SourceTables(spark, source_dir), since, until)
    parts = [lake.read(t).agg(F.count(F.lit(1)).alias("filas")).select(F.lit(t).alias("tabla"), "filas")
             for t in (ROUTINE_TABLE, REGISTRY_TABLE, FACILITY_TABLE)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


INGEST_ROUTINE_FULL_SQL = """
with r as (select pe.numeroidentificacion from registro_vacunacion r join paciente p on r.paciente_id = p.id
           join persona pe on p.persona_id = pe.id
           where r.fechavacunacion between TIMESTAMP '2018-01-01 00:00:00' and TIMESTAMP '2024-06-30 00:00:00')
select 'db_vacunacion_rutinario' as tabla, count(*) as filas from r
union all
select 'lk_persona', count(*) from mpi_persona where identifier_value in (
  select translate(numeroidentificacion, ':"''', '') from r where numeroidentificacion is not null)
union all
select 'lk_establecimiento', count(*) from establecimiento
"""
