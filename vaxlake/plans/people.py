"""Jobs about single people: immunisation histories and the recovery of missing IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaxlake.functions import is_national, luhn_valid10, norm, pad_if_digits, pad_if_national, real_date
from vaxlake.operators.lookups import map_vaccine
from vaxlake.operators.routine import ROUTINE_SOURCE_TAG, routine_join
from vaxlake.plans import duck
from vaxlake.sources.tables import SourceTables

D = duck


def vaccination_history(doses: DataFrame) -> DataFrame:
    """Each person's vaccinations in order, with the days since the one before.

    ``doses`` has columns ``persona``, ``fecha``, ``fuente`` and ``vacuna``; rows
    without a person or a date are ignored. Equal rows become one and are
    counted before the shuffle, so a placeholder ID on many doses costs one
    row for each day and vaccine.
    """
    known = doses.where((F.col("persona") != "") & F.col("fecha").isNotNull())
    rows = known.groupBy("persona", "fecha", "fuente", "vacuna").agg(F.count("*").alias("registros"))
    order = Window.partitionBy("persona").orderBy("fecha", "fuente", "vacuna")
    return rows.select(
        "persona", "fecha", "fuente", "vacuna", F.row_number().over(order).cast("long").alias("orden"),
        F.date_diff("fecha", F.lag("fecha").over(order)).cast("long").alias("dias_desde_anterior"), "registros")


def build_vaccination_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """One history per person over COVID and routine doses."""
    src = SourceTables(spark, source_dir)
    covid = map_vaccine(src.dosis_covid, src.homologacion).select(
        pad_if_digits(norm("num_iden")).alias("persona"), real_date("fecha_aplicacion").alias("fecha"),
        F.lit("COVID").alias("fuente"), F.col("vacuna_homologada").alias("vacuna"))
    routine = routine_join(src.registro_vacunacion, src.paciente, src.persona).select(
        pad_if_digits(norm("numeroidentificacion")).alias("persona"), real_date("fechavacunacion").alias("fecha"),
        F.lit(ROUTINE_SOURCE_TAG).alias("fuente"), F.col("esquemavacunacion_id").cast("string").alias("vacuna"))
    return vaccination_history(covid.unionByName(routine))


BUILD_VACCINATION_HISTORY_SQL = f"""
with d as (
  select {D.pad_digits(D.norm('num_iden'))} as persona, {D.real_date('fecha_aplicacion')} as fecha,
         'COVID' as fuente, {D.vaccine_name('nombre_vacuna')} as vacuna from dosis_covid
  union all
  select {D.pad_digits(D.norm('pe.numeroidentificacion'))}, {D.real_date('r.fechavacunacion')}, 'HACUE_AMED',
         cast(r.esquemavacunacion_id as varchar)
  from registro_vacunacion r join paciente p on r.paciente_id = p.id join persona pe on p.persona_id = pe.id),
g as (select persona, fecha, fuente, vacuna, count(*) as registros from d
      where persona <> '' and fecha is not null group by all)
select persona, fecha, fuente, vacuna, row_number() over w as orden,
       date_diff('day', lag(fecha) over w, fecha) as dias_desde_anterior, registros
from g window w as (partition by persona order by fecha, fuente, vacuna)
"""


def _signature(family: str, given: str, born: str) -> dict:
    """Name and birth date to match people by; a part that says nothing is NULL."""
    return {"__family": F.nullif(norm(family), F.lit("")), "__given": F.nullif(norm(given), F.lit("")),
            "__born": real_date(born)}


def recover_ids(doses: DataFrame, registry: DataFrame) -> DataFrame:
    """Registry IDs for the doses whose person ID is missing or fails its check digit.

    A dose takes an ID only if its full name and birth date belong to that one
    ID among the registry's official rows. Doses that lack a part of them
    can't match and stay out of the join.
    """
    person, kind = norm("num_iden"), norm("tipo_iden")
    valid = F.coalesce(luhn_valid10(pad_if_national(person, kind)), F.lit(False))
    wrong = doses.where(person.isNull() | (person == "") | (is_national(kind) & ~valid)).select(
        "id_vac_depu", person.alias("num_iden"),
        *(c.alias(k) for k, c in _signature("apellidos", "nombres", "fecha_nacimiento").items()))
    official = registry.where("name_use = 'official'").select(
        "identifier_value", *(c.alias(k) for k, c in _signature("name_family", "name_given", "birthdate").items()))
    parts = ["__family", "__given", "__born"]
    known = official.dropna(subset=parts).groupBy(*parts).agg(
        F.count_distinct("identifier_value").alias("__n"), F.min("identifier_value").alias("__id"))
    complete = F.col("__family").isNotNull() & F.col("__given").isNotNull() & F.col("__born").isNotNull()
    found = wrong.where(complete).join(known, parts, "left").select(
        "id_vac_depu", "num_iden", F.coalesce("__n", F.lit(0)).cast("long").alias("candidatos"),
        F.when(F.col("__n") == 1, F.col("__id")).alias("num_iden_recuperado"))
    return found.unionByName(wrong.where(~complete).select(
        "id_vac_depu", "num_iden", F.lit(0).cast("long").alias("candidatos"),
        F.lit(None).cast("string").alias("num_iden_recuperado")))


def recover_person_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recovered person IDs for all doses that need one."""
    src = SourceTables(spark, source_dir)
    return recover_ids(src.dosis_covid, src.mpi_persona)


RECOVER_PERSON_IDS_SQL = f"""
with d as (select id_vac_depu, {D.norm('num_iden')} as num_iden, {D.norm('tipo_iden')} as tipo,
                  nullif({D.norm('apellidos')}, '') as a, nullif({D.norm('nombres')}, '') as n,
                  {D.real_date('fecha_nacimiento')} as b from dosis_covid),
w as (select *, {D.pad_national('num_iden', 'tipo')} as padded from d),
r as (select nullif({D.norm('name_family')}, '') as a, nullif({D.norm('name_given')}, '') as n,
             {D.real_date('birthdate')} as b, count(distinct identifier_value) as c, min(identifier_value) as i
      from mpi_persona where name_use = 'official' group by 1, 2, 3)
select w.id_vac_depu, w.num_iden, coalesce(r.c, 0) as candidatos, case when r.c = 1 then r.i end as num_iden_recuperado
from w left join r on w.a = r.a and w.n = r.n and w.b = r.b
where coalesce(w.num_iden, '') = '' or (w.tipo = 'CÉDULA DE IDENTIDAD' and not {D.luhn10('w.padded')})
"""
