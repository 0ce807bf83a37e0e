"""Jobs over the routine-schedule tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxlake.functions import norm, pad_if_digits, real_date
from vaxlake.operators.routine import orphan_records, routine_age_band, routine_events, routine_join
from vaxlake.plans import duck
from vaxlake.session import new_run_dir
from vaxlake.sources.lake import Lake, filter_window
from vaxlake.sources.tables import SourceTables

D = duck
ROUTINE_KEY = ["numeroidentificacion", "fechavacunacion", "puntovacunacion_id"]
ROUTINE_TABLE = "db_vacunacion_rutinario"

_JOIN_SQL = """
registro_vacunacion r join paciente p on r.paciente_id = p.id join persona pe on p.persona_id = pe.id
"""


def land_routine_window(lake: Lake, src: SourceTables, since: str, until: str,
                        table: str = ROUTINE_TABLE) -> DataFrame:
    """Land the routine rows of a window, appending keys not yet landed (NULL-safe)."""
    rows = routine_events(src.registro_vacunacion, src.paciente, src.persona, src.catalogo_detalle)
    rows = filter_window(rows, "fechavacunacion", since, until)
    lake.append_new_keys(table, rows, ROUTINE_KEY, null_safe=True)
    return lake.read(table)


def ingest_routine_window(spark: SparkSession, source_dir: str, since: str = "2018-01-01",
                          until: str = "2024-06-30") -> DataFrame:
    """Routine records of a window joined to patient, person and sex, landed into an empty lake."""
    lake = Lake(spark, new_run_dir(spark, "lake"))
    return land_routine_window(lake, SourceTables(spark, source_dir), since, until)


INGEST_ROUTINE_WINDOW_SQL = f"""
select r.id as registro_id, 'HACUE_AMED' as fuente, p.activo, r.paciente_id, pe.id as persona_id,
       r.fechavacunacion, pe.numeroidentificacion, pe.fechanacimiento, pe.estado as persona_estado,
       pe.ctsexo_id, d.descripcion as sexo, pe.fechacreacion as persona_fechacreacion,
       pe.fechamodificacion as persona_fechamodificacion, r.entidad_id, r.esquemavacunacion_id,
       p.id as paciente_pk, p.estado as paciente_estado, p.fechacreacion as paciente_fechacreacion,
       p.fechamodificacion as paciente_fechamodificacion, r.puntovacunacion_id, r.lote, r.fasevacunacion,
       r.refuerzo
from {_JOIN_SQL} left join catalogo_detalle d on pe.ctsexo_id = d.id
where r.fechavacunacion between TIMESTAMP '2018-01-01 00:00:00' and TIMESTAMP '2024-06-30 00:00:00'
"""


def routine_doses_before_birth(spark: SparkSession, source_dir: str, after: str = "2021-01-01 00:00:00") -> DataFrame:
    """Routine records dated before the person's birth and after a cutoff, full timestamps compared."""
    src = SourceTables(spark, source_dir)
    rows = routine_events(src.registro_vacunacion, src.paciente, src.persona, src.catalogo_detalle)
    cutoff = F.lit(after).cast("timestamp_ntz")
    return rows.where(
        (F.col("fechavacunacion") < F.col("fechanacimiento")) & (F.col("fechavacunacion") > cutoff)
    ).select("numeroidentificacion", "fechavacunacion", "fechanacimiento")


ROUTINE_DOSES_BEFORE_BIRTH_SQL = f"""
select pe.numeroidentificacion, r.fechavacunacion, pe.fechanacimiento
from {_JOIN_SQL} left join catalogo_detalle d on pe.ctsexo_id = d.id
where r.fechavacunacion < pe.fechanacimiento and r.fechavacunacion > TIMESTAMP '2021-01-01 00:00:00'
"""


def routine_doses_by_scheme_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Routine doses and distinct patients per scheme and month."""
    src = SourceTables(spark, source_dir)
    d = real_date("fechavacunacion")
    rows = routine_join(src.registro_vacunacion, src.paciente, src.persona).where(d.isNotNull())
    return rows.groupBy("esquemavacunacion_id", F.trunc(d, "month").alias("mes")).agg(
        F.count(F.lit(1)).alias("dosis"), F.count_distinct("paciente_id").alias("pacientes"))


ROUTINE_DOSES_BY_SCHEME_MONTH_SQL = f"""
select r.esquemavacunacion_id, cast(date_trunc('month', {D.real_date('r.fechavacunacion')}) as date) as mes,
       count(*) as dosis, count(distinct r.paciente_id) as pacientes
from {_JOIN_SQL} where {D.real_date('r.fechavacunacion')} is not null group by 1, 2
"""


def routine_age_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Routine doses and distinct patients per scheme and calendar-age band at the date given."""
    src = SourceTables(spark, source_dir)
    rows = routine_join(src.registro_vacunacion, src.paciente, src.persona)
    return rows.groupBy("esquemavacunacion_id", routine_age_band().alias("grupo_etario")).agg(
        F.count(F.lit(1)).alias("dosis"), F.count_distinct("paciente_id").alias("pacientes"))


ROUTINE_AGE_BANDS_SQL = f"""
select r.esquemavacunacion_id,
       {D.age_band(D.whole_years('cast(pe.fechanacimiento as date)', 'cast(r.fechavacunacion as date)'))}
         as grupo_etario,
       count(*) as dosis, count(distinct r.paciente_id) as pacientes
from {_JOIN_SQL} group by 1, 2
"""


def routine_duplicate_person_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalised identification numbers held by two or more routine person records."""
    person = SourceTables(spark, source_dir).persona
    i = pad_if_digits(norm("numeroidentificacion"))
    rows = person.select(i.alias("numeroidentificacion"), "id", "estado").where(
        F.col("numeroidentificacion").isNotNull() & (F.col("numeroidentificacion") != ""))
    return (
        rows.groupBy("numeroidentificacion")
        .agg(F.count_distinct("id").alias("personas"), F.array_sort(F.collect_set("id")).alias("ids"),
             F.count(F.when(F.col("estado") == 1, 1)).alias("activos"))
        .where(F.col("personas") >= 2)
    )


ROUTINE_DUPLICATE_PERSON_IDS_SQL = f"""
with x as (select {D.pad_digits(D.norm('numeroidentificacion'))} as numeroidentificacion, id, estado from persona
           where nullif({D.norm('numeroidentificacion')}, '') is not null)
select numeroidentificacion, count(distinct id) as personas, list_sort(list(distinct id)) as ids,
       count(*) filter (where estado = 1) as activos
from x group by 1 having count(distinct id) >= 2
"""


def routine_orphan_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Routine records lost by the inner joins, with why."""
    src = SourceTables(spark, source_dir)
    return orphan_records(src.registro_vacunacion, src.paciente, src.persona)


ROUTINE_ORPHAN_RECORDS_SQL = """
select r.id as registro_id, r.paciente_id,
       case when not exists (select 1 from paciente p where p.id = r.paciente_id) then 'SIN_PACIENTE'
            else 'SIN_PERSONA' end as motivo
from registro_vacunacion r
where not exists (select 1 from paciente p join persona pe on p.persona_id = pe.id where p.id = r.paciente_id)
"""
