"""Finding and mending faulty dose records."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxlake.functions import calendar_date, is_national, luhn_valid10, norm, pad_if_national, real_date, surrogate_id
from vaxlake.operators.lookups import UNKNOWN_VACCINE, map_vaccine
from vaxlake.operators.persons import id_as_number
from vaxlake.plans import duck
from vaxlake.plans.cleaning import cleaned_doses
from vaxlake.plans.landing import LANDING_KEY
from vaxlake.session import new_run_dir
from vaxlake.sources.lake import Lake
from vaxlake.sources.tables import SourceTables

D = duck
CLEAN_TABLE, REVIEW_TABLE = "dosis_limpias", "dosis_revision"


def _known_codes(facilities: DataFrame, name: str) -> DataFrame:
    return facilities.select(F.col("uni_codigo").alias(name)).where(F.col(name).isNotNull()).distinct()


def _row_hash(columns: list[str]) -> dict[str, Column]:
    """128 bits that are the same for equal rows only; hashing skips nulls, so it also gets where they are."""
    return {f"__h{i}": F.xxhash64(F.lit(i), *columns, *map(F.isnull, columns)) for i in range(2)}


def _later_doses(doses: DataFrame, row: dict[str, Column]) -> DataFrame:
    """The hashes ``row`` of the doses whose landing key another dose with a smaller id has too."""
    key = {f"__k_{c}": calendar_date(c) if c == "fecha_aplicacion" else F.col(c) for c in LANDING_KEY}
    keyed = doses.select(*[c.alias(name) for name, c in (key | row).items()], id_as_number().alias("__id"))
    shared = keyed.groupBy(*key).agg(F.min("__id").alias("__first"), F.max("__id").alias("__last")).where("__last > __first")
    same = reduce(and_, [keyed[name].eqNullSafe(shared[name]) for name in key])
    return keyed.join(shared, same).where("__id > __first").select(*row).distinct().withColumn("__later", F.lit(True))


def mark_doses(doses: DataFrame, facilities: DataFrame, lookups: DataFrame) -> DataFrame:
    """``doses`` with ``marcas``, the rules that each row breaks, joined by commas.

    Equal rows are counted and judged once, so that many copies of a row don't
    meet in one task; all but one of them are marked as repeated. Whole rows are
    shuffled once, by their hash. Those that share a landing key are found
    from the key, the id and the hash alone.
    """
    columns, row = doses.columns, _row_hash(doses.columns)
    rows = doses.groupBy(*[c.alias(name) for name, c in row.items()]).agg(
        F.first(F.struct(*columns)).alias("__row"), F.count("*").alias("__n"))
    rows = rows.join(_later_doses(doses, row), list(row), "left").select("__row.*", "__n", "__later")
    rows = map_vaccine(rows, lookups, out="__vaccine").join(_known_codes(facilities, "__code"), F.col("unicodigo") == F.col("__code"), "left")

    person, kind = norm("num_iden"), norm("tipo_iden")
    missing = F.coalesce(person == "", F.lit(True))
    valid = F.coalesce(luhn_valid10(pad_if_national(person, kind)), F.lit(False))
    given = real_date("fecha_aplicacion")
    broken = {"SIN_IDENTIFICACION": missing, "CEDULA_INVALIDA": ~missing & is_national(kind) & ~valid, "SIN_FECHA": given.isNull(),
              "ANTES_DE_NACER": given < real_date("fecha_nacimiento"), "UNICODIGO_DESCONOCIDO": F.col("__code").isNull(),
              "SIN_VACUNA": F.col("__vaccine") == UNKNOWN_VACCINE, "REPETIDA": F.col("__copy") > 1, "DUPLICADA": F.col("__later")}
    copies = rows.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__n"))))
    marks = F.concat_ws(",", *[F.when(rule, F.lit(mark)) for mark, rule in broken.items()])
    return copies.select(*columns, marks.alias("marcas"))


def flag_dose_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Part clean doses from those that need review, each into its own table, and return the marks of all."""
    src = SourceTables(spark, source_dir)
    run = new_run_dir(spark, "review")
    mark_doses(src.dosis_covid, src.establecimiento, src.homologacion).write.parquet(f"{run}/marked")
    marked, lake = spark.read.parquet(f"{run}/marked"), Lake(spark, f"{run}/lake")
    lake.replace(CLEAN_TABLE, marked.where("marcas = ''").drop("marcas"))
    lake.replace(REVIEW_TABLE, marked.where("marcas != ''"))
    clean = lake.read(CLEAN_TABLE).select("id_vac_depu", F.lit("").alias("marcas"))
    return clean.unionByName(lake.read(REVIEW_TABLE).select("id_vac_depu", "marcas"))


FLAG_DOSE_RECORDS_SQL = f"""
with d as (
  select *, {D.norm('num_iden')} as persona, {D.norm('tipo_iden')} as tipo, {D.real_date('fecha_aplicacion')} as dada,
         {D.real_date('fecha_nacimiento')} as nacida, {D.vaccine_name('nombre_vacuna')} as vacuna, cast(id_vac_depu as decimal(38,0)) as fila,
         row_number() over (partition by {D.EVENT_COLUMNS}) as copia,
         min(cast(id_vac_depu as decimal(38,0))) over (
           partition by cast(fecha_aplicacion as date), unicodigo, num_iden, dosis_aplicada) as primera
  from dosis_covid),
p as (select *, {D.pad_national('persona', 'tipo')} as completa from d)
select id_vac_depu, concat_ws(',',
  case when coalesce(persona, '') = '' then 'SIN_IDENTIFICACION' end,
  case when persona <> '' and tipo = 'CÉDULA DE IDENTIDAD' and not {D.luhn10('completa')} then 'CEDULA_INVALIDA' end,
  case when dada is null then 'SIN_FECHA' end,
  case when dada < nacida then 'ANTES_DE_NACER' end,
  case when unicodigo is null or unicodigo not in (select uni_codigo from establecimiento) then 'UNICODIGO_DESCONOCIDO' end,
  case when vacuna = 'DESCONOCE' then 'SIN_VACUNA' end,
  case when copia > 1 then 'REPETIDA' end,
  case when fila > primera then 'DUPLICADA' end) as marcas
from p
"""


def majority(counts: DataFrame, key: str, value: str, n: str = "n") -> DataFrame:
    """For each ``key`` the ``value`` that has more than half of its ``n``; keys without one are left out."""
    return (counts.groupBy(key).agg(F.sum(n).alias("all"), F.max(F.struct(n, value)).alias("top"))
            .where(F.col(f"top.{n}") * 2 > F.col("all")).select(key, F.col(f"top.{value}").alias(value)))


def complete_facility_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """A catalogue code for the doses that have none: with lost zeros, or else that of their vaccination point."""
    src = SourceTables(spark, source_dir)
    doses = src.dosis_covid.select("id_vac_depu", "unicodigo", F.nullif(norm("punto_vacunacion"), F.lit("")).alias("punto"))
    known = _known_codes(src.establecimiento, "codigo")
    votes = doses.where("punto is not null").groupBy("punto", "unicodigo").agg(F.count("*").alias("n"))
    usual = majority(votes.join(known, F.col("unicodigo") == F.col("codigo")), "punto", "codigo").withColumnRenamed("codigo", "del_punto")
    unknown = doses.join(known, F.col("unicodigo") == F.col("codigo"), "left_anti")
    padded = F.when(F.length("unicodigo") < 6, F.lpad("unicodigo", 6, "0"))
    found = unknown.withColumn("completo", padded).join(known, F.col("completo") == F.col("codigo"), "left").join(usual, "punto", "left")
    return found.select("id_vac_depu", "unicodigo", F.coalesce("codigo", "del_punto").alias("unicodigo_completado"),
                        F.when(F.col("codigo").isNotNull(), "CEROS").when(F.col("del_punto").isNotNull(), "PUNTO").alias("origen"))


COMPLETE_FACILITY_CODES_SQL = f"""
with k as (select distinct uni_codigo as c from establecimiento),
d as (select id_vac_depu, unicodigo, nullif({D.norm('punto_vacunacion')}, '') as p from dosis_covid),
v as (select p, unicodigo as c, count(*) as n, sum(count(*)) over (partition by p) as t
      from d where p is not null and unicodigo in (select c from k) group by 1, 2)
select id_vac_depu, unicodigo, coalesce(k.c, v.c) as unicodigo_completado,
       case when k.c is not null then 'CEROS' when v.c is not null then 'PUNTO' end as origen
from d left join k on length(unicodigo) < 6 and lpad(unicodigo, 6, '0') = k.c left join v on v.p = d.p and 2 * v.n > v.t
where unicodigo is null or unicodigo not in (select c from k)
"""


def correct_vaccine_by_lot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Doses whose vaccine is missing or isn't the one that most doses of their lot have."""
    src = SourceTables(spark, source_dir)
    doses = map_vaccine(src.dosis_covid.select("id_vac_depu", "nombre_vacuna", norm("lote_vacuna").alias("lote")), src.homologacion, out="vacuna")
    doses = doses.where("lote != ''").drop("nombre_vacuna")
    votes = doses.where(F.col("vacuna") != UNKNOWN_VACCINE).groupBy("lote", F.col("vacuna").alias("vacuna_lote")).agg(F.count("*").alias("n"))
    return doses.join(majority(votes, "lote", "vacuna_lote"), "lote").where("vacuna != vacuna_lote").select("id_vac_depu", "lote", "vacuna", "vacuna_lote")


CORRECT_VACCINE_BY_LOT_SQL = f"""
with d as (select id_vac_depu, {D.norm('lote_vacuna')} as lote, {D.vaccine_name('nombre_vacuna')} as vacuna from dosis_covid),
v as (select lote, vacuna, count(*) as n, sum(count(*)) over (partition by lote) as t
      from d where lote <> '' and vacuna <> 'DESCONOCE' group by 1, 2)
select id_vac_depu, d.lote, d.vacuna, v.vacuna as vacuna_lote from d join v on v.lote = d.lote and 2 * v.n > v.t where d.vacuna <> v.vacuna
"""


def risk_groups(cleaned: DataFrame) -> DataFrame:
    """The conditions that each dose's free text names, once each: ``id_vac_depu``, ``num_iden``, ``id`` and ``grupo``."""
    parts = F.array_distinct(F.transform(F.split("grupo_riesgo", "[,;]"), norm))
    named = cleaned.select("id_vac_depu", "num_iden", F.explode(parts).alias("grupo")).where("grupo != ''").distinct()
    return named.select("id_vac_depu", "num_iden", surrogate_id("grupo").alias("id"), "grupo")


def build_risk_group_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the risk-group dimension and its links to the doses, and return the dimension."""
    run = new_run_dir(spark, "risk-groups")
    lake = Lake(spark, f"{run}/lake")
    risk_groups(cleaned_doses(spark, source_dir, run, mode_csv=False)).write.parquet(f"{run}/named")
    named = spark.read.parquet(f"{run}/named")
    lake.replace("dosis_grupo_riesgo", named.select("id_vac_depu", "id").distinct())
    lake.replace("dim_grupo_riesgo", named.groupBy("id", "grupo").agg(
        F.count_distinct("id_vac_depu").alias("dosis"), F.count_distinct("num_iden").alias("personas")))
    return lake.read("dim_grupo_riesgo")


BUILD_RISK_GROUP_DIMENSION_SQL = f"""
with g as (select id_vac_depu, num_iden, {D.norm('parte')} as grupo
           from (select id_vac_depu, num_iden, unnest(string_split_regex(grupo_riesgo, '[,;]')) as parte from ({D.cleaned_events_sql()}) c))
select cast(('0x' || substr(md5(grupo), 1, 15)) as bigint) as id, grupo,
       count(distinct id_vac_depu) as dosis, count(distinct num_iden) as personas
from g where grupo <> '' group by grupo
"""
