"""The curated dose table, with everything known about each dose, and the cube on cleaned doses."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxlake.functions import calendar_date, norm
from vaxlake.operators import cleaning, lookups
from vaxlake.operators.persons import id_as_number
from vaxlake.operators.quality import keep_first_by_key
from vaxlake.operators.registry import enrich_from_facility, registry_sex
from vaxlake.plans import duck
from vaxlake.plans.cleaning import cleaned_doses
from vaxlake.plans.landing import LANDING_KEY
from vaxlake.sources.lake import Lake
from vaxlake.sources.tables import SourceTables

D = duck

CURATED_DOSES = "dosis_curadas"
AREA_CODES = ["codigo_zona", "codigo_distrito", "codigo_circuito"]
DOSE_COLUMNS = [
    "id_vac_depu", "fecha_aplicacion", "fecha_aplicacion_final", "unicodigo", "tipo_iden", "num_iden",
    "cedula_es_valida", "apellidos", "nombres", "sexo", "fecha_nacimiento", "nacionalidad", "etnia",
    "nombre_vacuna", "lote_vacuna", "dosis_aplicada", "profesional_aplica", "iden_profesional_aplica",
]
CURATED_COLUMNS = [
    "id_vac_depu", "fecha_aplicacion", "fecha_aplicacion_final", "unicodigo", "tipo_iden", "num_iden",
    "cedula_es_valida", "apellidos", "nombres", "sexo", "fecha_nacimiento", "edad_anios", "grupo_etario",
    "nacionalidad", "etnia", "pueblo", "nombre_vacuna", "lote_vacuna", "dosis_aplicada", "profesional_aplica",
    "iden_profesional_aplica", "uni_nombre", "prv_descripcion", "can_descripcion", "par_descripcion",
    "latgps", "longps", *AREA_CODES,
]


def agreed_registry_values(registry: DataFrame) -> DataFrame:
    """Per identifier the values that its official rows agree on; NULL where they hold several or none."""
    values = {"fecha_nacimiento": calendar_date("birthdate"), "sexo": registry_sex(),
              "apellidos": F.upper("name_family"), "nombres": F.upper("name_given")}
    return registry.where("name_use = 'official'").groupBy(F.col("identifier_value").alias("__rid")).agg(
        *(F.when(F.min(v) == F.max(v), F.min(v)).alias(f"__r_{c}") for c, v in values.items()))


def fill_from_registry(doses: DataFrame, registry: DataFrame) -> DataFrame:
    """Fill missing birth date, sex and names with what the official registry rows of the ID agree on."""
    agreed = agreed_registry_values(registry)
    values = [c.removeprefix("__r_") for c in agreed.columns[1:]]
    joined = doses.join(agreed, doses["num_iden"] == agreed["__rid"], "left")
    return joined.withColumns({c: F.coalesce(c, f"__r_{c}") for c in values}).drop(*agreed.columns)


def curate_doses(spark: SparkSession, source_dir: str, homologation: DataFrame, lake: Lake) -> DataFrame:
    """Clean, complete and enrich every dose, and write one row per real dose to the lake.

    ``homologation`` holds the lookups. Doses that share date, facility, person
    and dose number are one dose; the lowest row id stays. That is settled
    first, as no later step changes those columns. The table is replaced whole.
    """
    src = SourceTables(spark, source_dir)
    doses = cleaned_doses(spark, source_dir, lookups=homologation).select(DOSE_COLUMNS)
    doses = keep_first_by_key(doses, {f"__k{i}": F.col(c) for i, c in enumerate(LANDING_KEY)}, id_as_number())
    doses = fill_from_registry(doses, src.mpi_persona)
    doses = cleaning.add_age_band(cleaning.add_age(doses))
    doses = lookups.override_sex(doses, homologation)
    doses = lookups.map_nationality(doses, homologation)
    doses = lookups.map_vaccine(doses, homologation)
    doses = doses.drop("sexo", "nacionalidad", "nombre_vacuna").withColumnsRenamed({
        "sexo_corregido": "sexo", "nacionalidad_homologada": "nacionalidad", "vacuna_homologada": "nombre_vacuna"})
    doses = cleaning.clean_professionals(doses)
    peoples = src.dosis_pueblo.groupBy("id_vac_depu").agg(F.min(norm("pueblo")).alias("pueblo"))
    doses = doses.join(peoples, "id_vac_depu", "left")
    doses = enrich_from_facility(doses, src.establecimiento)
    doses = enrich_from_facility(doses, src.establecimiento_dpa, AREA_CODES)
    lake.replace(CURATED_DOSES, doses.select(CURATED_COLUMNS))
    return lake.read(CURATED_DOSES)


def _agreed_sql(table: str, columns: list[str]) -> str:
    row = ", ".join(columns)
    return (f"(select uni_codigo, {row} from (select distinct uni_codigo, {row} from {table}) "
            f"qualify count(*) over (partition by uni_codigo) = 1)")


# Over the same tables; the lookups are the rows of homologacion.
CURATED_DOSES_SQL = f"""
with one as (
  select * from ({D.cleaned_events_sql()})
  qualify row_number() over (partition by {', '.join(LANDING_KEY)}
                             order by try_cast(id_vac_depu as hugeint) nulls first, {D.tiebreak(DOSE_COLUMNS)}) = 1),
r as (
  select identifier_value as i,
         case when count(distinct cast(birthdate as date)) = 1 then min(cast(birthdate as date)) end as b,
         case when count(distinct g) = 1 then min(g) end as s,
         case when count(distinct upper(name_family)) = 1 then min(upper(name_family)) end as f,
         case when count(distinct upper(name_given)) = 1 then min(upper(name_given)) end as n
  from (select *, case gender when 'male' then 'HOMBRE' when 'female' then 'MUJER' when 'other' then 'INTERSEXUAL' end as g
        from mpi_persona where name_use = 'official') group by 1),
filled as (
  select one.* replace (coalesce(fecha_nacimiento, r.b) as fecha_nacimiento, coalesce(sexo, r.s) as sexo,
                        coalesce(apellidos, r.f) as apellidos, coalesce(nombres, r.n) as nombres)
  from one left join r on one.num_iden = r.i),
aged as (select * replace ({D.whole_years('fecha_nacimiento', 'fecha_aplicacion')} as edad_anios) from filled)
select a.id_vac_depu, a.fecha_aplicacion, a.fecha_aplicacion_final, a.unicodigo, a.tipo_iden, a.num_iden,
       a.cedula_es_valida, a.apellidos, a.nombres,
       coalesce((select v from {D.lookup('sexo_por_cedula')} l where l.k = a.num_iden), a.sexo) as sexo,
       a.fecha_nacimiento, a.edad_anios, {D.age_band('a.edad_anios')} as grupo_etario,
       coalesce((select v from {D.lookup('nacionalidad')} l where l.k = a.nacionalidad), a.nacionalidad) as nacionalidad,
       a.etnia, p.pueblo, {D.vaccine_name('a.nombre_vacuna')} as nombre_vacuna, a.lote_vacuna, a.dosis_aplicada,
       {D.norm('a.profesional_aplica')} as profesional_aplica,
       {D.norm("translate(a.iden_profesional_aplica, ':\"''', '')")} as iden_profesional_aplica,
       f.uni_nombre, f.prv_descripcion, f.can_descripcion, f.par_descripcion, f.latgps, f.longps,
       z.codigo_zona, z.codigo_distrito, z.codigo_circuito
from aged a
left join (select id_vac_depu, min({D.norm('pueblo')}) as pueblo from dosis_pueblo group by 1) p using (id_vac_depu)
left join {_agreed_sql('establecimiento', ['uni_nombre', 'prv_descripcion', 'can_descripcion', 'par_descripcion',
                                           'latgps', 'longps'])} f on a.unicodigo = f.uni_codigo
left join {_agreed_sql('establecimiento_dpa', AREA_CODES)} z on a.unicodigo = z.uni_codigo
"""


CUBE = ["codigo_zona", "mes", "vacuna", "grupo_etario"]


def distinct_cube(rows: DataFrame, dimensions: list[str], counts: dict[str, str]) -> DataFrame:
    """Distinct values of columns for every combination and subtotal of ``dimensions``.

    ``counts`` maps output columns to the columns counted. Each value is first
    gathered with the cells that it stands in, of which there are few however
    many rows it has. It then counts once in each of their subtotals, and only
    counts are shuffled from there on, where a plain ``cube`` would shuffle
    every row once for each subtotal and count.
    """
    cell = F.struct(*dimensions)
    values = F.explode(F.array(*(F.struct(F.lit(out).alias("of"), F.col(c).cast("string").alias("value"))
                                 for out, c in counts.items())))
    cells = (rows.select(cell.alias("cell"), values.alias("v"))
             .groupBy("v.of", "v.value").agg(F.collect_set("cell").alias("cells")))
    types = {f.name: f.dataType for f in rows.schema.fields}

    def subtotal(kept: tuple[str, ...]):
        return F.array_distinct(F.transform("cells", lambda x: F.struct(
            F.lit(",".join(kept)).alias("dimensiones"),
            *((x[d] if d in kept else F.lit(None).cast(types[d])).alias(d) for d in dimensions))))

    subsets = [kept for n in range(len(dimensions) + 1) for kept in combinations(dimensions, n)]
    each = cells.select("of", "value", F.explode(F.flatten(F.array(*map(subtotal, subsets)))).alias("c"))
    return each.groupBy("c.dimensiones", *(f"c.{d}" for d in dimensions)).agg(
        *(F.count(F.when(F.col("of") == out, F.col("value"))).alias(out) for out in counts))


def vaccination_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Doses and distinct people by health zone, month, vaccine and age band, with all subtotals."""
    src = SourceTables(spark, source_dir)
    doses = enrich_from_facility(cleaned_doses(spark, source_dir, mode_csv=False), src.establecimiento_dpa, ["codigo_zona"])
    doses = lookups.map_vaccine(doses, src.homologacion, out="vacuna")
    doses = doses.withColumn("mes", F.trunc("fecha_aplicacion_final", "month"))
    return distinct_cube(doses, CUBE, {"dosis": "id_vac_depu", "personas": "num_iden"})


VACCINATION_CUBE_SQL = f"""
with d as (
  select z.codigo_zona, cast(date_trunc('month', fecha_aplicacion_final) as date) as mes,
         {D.vaccine_name('a.nombre_vacuna')} as vacuna, grupo_etario, id_vac_depu, num_iden
  from ({D.cleaned_events_sql()}) a left join {_agreed_sql('establecimiento_dpa', ['codigo_zona'])} z
       on a.unicodigo = z.uni_codigo)
select concat_ws(',', {', '.join(f"case when grouping({c}) = 0 then '{c}' end" for c in CUBE)}) as dimensiones,
       {', '.join(CUBE)}, count(distinct id_vac_depu) as dosis, count(distinct num_iden) as personas
from d group by cube ({', '.join(CUBE)})
"""
