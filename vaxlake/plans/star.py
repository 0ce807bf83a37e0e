"""Star-schema jobs: each dimension, the dose fact, the integrity check and the writer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxlake.functions.keys import KEY_SEPARATOR, NULL_MARKER
from vaxlake.operators import star as star_ops
from vaxlake.plans import duck
from vaxlake.plans.cleaning import cleaned_doses
from vaxlake.session import checkpointed, new_run_dir
from vaxlake.sources.lake import Lake, new_rows_by_key
from vaxlake.sources.schemas import STAR_SCHEMA
from vaxlake.sources.tables import SourceTables

D = duck


def build_person_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """The person dimension of the cleaned doses."""
    return star_ops.person_dimension(cleaned_doses(spark, source_dir))


def build_vaccine_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """The vaccine dimension (name and lot) of the cleaned doses."""
    return star_ops.vaccine_dimension(cleaned_doses(spark, source_dir))


def build_professional_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """The vaccinator dimension of the cleaned doses."""
    return star_ops.professional_dimension(cleaned_doses(spark, source_dir))


def build_facility_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """The facility dimension of the catalogue."""
    return star_ops.facility_dimension(SourceTables(spark, source_dir).establecimiento)


def build_geography_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """The province, canton and parish dimension of the catalogue."""
    return star_ops.geography_dimension(SourceTables(spark, source_dir).establecimiento)


def build_admin_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """The administrative-zone dimension: zones, districts and circuits of the health areas."""
    return star_ops.admin_dimension(SourceTables(spark, source_dir).establecimiento_dpa)


def build_dose_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The dose fact of the cleaned doses with keys to every dimension."""
    src = SourceTables(spark, source_dir)
    return star_ops.dose_fact(cleaned_doses(spark, source_dir), src.establecimiento)


def build_star_tables(spark: SparkSession, source_dir: str, run_dir: str) -> dict[str, DataFrame]:
    """Every star table as a DataFrame; the cleaned doses are materialised once and shared."""
    src = SourceTables(spark, source_dir)
    cleaned_doses(spark, source_dir, run_dir, mode_csv=False).write.mode("errorifexists").parquet(
        f"{run_dir}/cleaned")
    return star_tables(spark.read.parquet(f"{run_dir}/cleaned"), src.establecimiento, src.establecimiento_dpa)


def star_tables(cleaned: DataFrame, facilities: DataFrame, areas: DataFrame) -> dict[str, DataFrame]:
    """Every star table of some cleaned doses, the facility catalogue and the facilities' health areas."""
    return {
        "dim_tiempo": star_ops.date_dimension(cleaned.sparkSession),
        "dim_establecimiento": star_ops.facility_dimension(facilities),
        "dim_dpa_geografico": star_ops.geography_dimension(facilities),
        "dim_persona": star_ops.person_members(cleaned),
        "dim_vacuna": star_ops.vaccine_dimension(cleaned),
        "dim_profesional": star_ops.professional_members(cleaned),
        "dim_dpa_administrativo": star_ops.admin_dimension(areas),
        "fact_vacunacion": star_ops.dose_fact(cleaned, facilities),
    }


def create_star_schema(lake: Lake) -> list[str]:
    """Create the eight star tables, empty and typed, where absent; return those created."""
    return [name for name in star_ops.STAR_TABLES if lake.create_if_absent(name, STAR_SCHEMA[name])]


def write_star_schema(lake: Lake, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Replace each star table whole (creating it when absent); return them as written.

    Each table is written aside before it replaces the old one, so a failure
    leaves every table either as it was or fully rewritten.
    """
    for name in star_ops.STAR_TABLES:
        extra = [c for c in tables[name].columns if c == star_ops.FIRST_DOSE]
        lake.replace(name, tables[name].select(*STAR_SCHEMA[name].names, *extra))
    return read_star_schema(lake)


def read_star_schema(lake: Lake) -> dict[str, DataFrame]:
    """The eight star tables with their declared columns."""
    return {name: lake.read(name, STAR_SCHEMA[name]) for name in star_ops.STAR_TABLES}


def _repeated_ids(table: DataFrame, new: DataFrame) -> int:
    """Rows of ``table`` that share their id with a new one, beyond the new ones themselves."""
    return table.join(new.select("id").distinct(), "id", "left_semi").count() - new.count()


def update_star_schema(lake: Lake, cleaned: DataFrame, facilities: DataFrame) -> DataFrame:
    """Load further cleaned doses into a written star schema; returns what changed per table.

    New people, vaccines, vaccinators, facilities, places and doses are added. A
    stored member is corrected if one of its new doses has a smaller row id than
    all before, as if all doses had been loaded at once; only then is its table
    written anew. Ids derive from natural keys, so none changes.

    The keys of what is new are checked before anything is stored, and a violated
    one raises and leaves every table as it was. Then each table changes in one
    commit, the dose fact last; loading the same doses again, also after a stop,
    changes nothing.
    """
    before = read_star_schema(lake)
    counts = {name: [table.count()] * 2 + [0] for name, table in before.items()}
    after, new = dict(before), {}
    members = {"dim_persona": star_ops.person_members, "dim_profesional": star_ops.professional_members}
    for name, find in members.items():
        after[name] = checkpointed(star_ops.merge_members(lake.read(name), find(cleaned)))
        new[name] = after[name].where("nuevo").drop("nuevo")
        rows, changed = after[name].agg(F.count("*"), F.count_if("nuevo")).first()
        counts[name] = [counts[name][0], rows, changed - (rows - counts[name][0])]
    for name, key, found in (("dim_establecimiento", "id", star_ops.facility_dimension(facilities)),
                             ("dim_dpa_geografico", "id", star_ops.geography_dimension(facilities)),
                             ("dim_vacuna", "id", star_ops.vaccine_dimension(cleaned)),
                             ("fact_vacunacion", "id_vac_depu", star_ops.dose_fact(cleaned, facilities))):
        new[name] = checkpointed(new_rows_by_key(found.select(before[name].columns), before[name], [key]))
        after[name] = before[name].unionByName(new[name])
        counts[name][1] += new[name].count()

    broken = [(r.regla, r.violaciones) for r in star_ops.foreign_key_violations(after | {"fact_vacunacion": new["fact_vacunacion"]}).collect()]
    broken += [(f"pk_duplicado {name}", _repeated_ids(after[name], rows)) for name, rows in new.items()]
    broken += [(f"pk_nulo {name}", rows.where("id is null").count()) for name, rows in new.items()]
    if broken := [rule for rule in broken if rule[1]]:
        raise ValueError(f"the new doses violate keys of the star schema: {broken}")

    for name, rows in new.items():
        if counts[name][2]:
            lake.replace(name, after[name].drop("nuevo"))
        elif counts[name][1] > counts[name][0]:
            lake.append(name, rows)
    return lake.spark.createDataFrame(
        [(name, *c) for name, c in counts.items()], "tabla string, filas_antes long, filas long, actualizadas long")


def _written_star(spark: SparkSession, source_dir: str, create_first: bool = False) -> dict[str, DataFrame]:
    run_dir = new_run_dir(spark, "star")
    lake = Lake(spark, f"{run_dir}/lake")
    if create_first:
        create_star_schema(lake)
    return write_star_schema(lake, build_star_tables(spark, source_dir, run_dir))


def check_star_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and write the star schema, then count key violations per table and rule."""
    return star_ops.star_integrity(_written_star(spark, source_dir))


def build_star_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write each star table whole (creating absent ones), then report rows and violations per table."""
    written = _written_star(spark, source_dir)
    stats = star_ops.star_table_stats(written).checkpoint()
    checks = star_ops.star_integrity(written, stats).groupBy("tabla").agg(
        F.sum("violaciones").cast("long").alias("violaciones"))
    return stats.join(checks, "tabla", "left").select(
        "tabla", "filas", F.coalesce("violaciones", F.lit(0)).cast("long").alias("violaciones"))


# -- reference SQL ---------------------------------------------------------------

def _sid(*cols: str) -> str:
    parts = ", ".join(f"coalesce(cast({c} as varchar), chr({ord(NULL_MARKER)}))" for c in cols)
    return f"cast(('0x' || substr(md5(concat_ws(chr({ord(KEY_SEPARATOR)}), {parts})), 1, 15)) as bigint)"


_CLEAN = f"({D.cleaned_events_sql()})"

_PERSON_COLS = "tipo_iden, num_iden, nombres, apellidos, fecha_nacimiento, nacionalidad, etnia, sexo, id_vac_depu"

BUILD_PERSON_DIMENSION_SQL = f"""
select {_sid('tipo_iden', 'num_iden')} as id, nombres, apellidos, fecha_nacimiento, num_iden as identificacion,
       tipo_iden as tipo_identificacion, nacionalidad, cast(null as varchar) as pueblo, etnia, sexo
from (select *, row_number() over (partition by tipo_iden, num_iden
                                   order by cast(id_vac_depu as decimal(38,0)),
                                   {D.tiebreak(_PERSON_COLS)}) as rn from {_CLEAN} c)
where rn = 1
"""

BUILD_VACCINE_DIMENSION_SQL = f"""
select {_sid('nombre', 'lote')} as id, nombre, lote
from (select distinct nombre_vacuna as nombre, lote_vacuna as lote from {_CLEAN} c)
"""

_PROF_ID = D.norm("translate(iden_profesional_aplica, ':\"''', '')")

BUILD_PROFESSIONAL_DIMENSION_SQL = f"""
select {_sid('pid')} as id, nombres, pid as identificacion
from (select {_PROF_ID} as pid, {D.norm('profesional_aplica')} as nombres,
             row_number() over (partition by {_PROF_ID} order by cast(id_vac_depu as decimal(38,0)),
                                {D.tiebreak(['iden_profesional_aplica', 'profesional_aplica', 'id_vac_depu'])}) as rn
      from {_CLEAN} c)
where rn = 1
"""

BUILD_FACILITY_DIMENSION_SQL = f"""
select {_sid('uni_codigo')} as id, cast(null as varchar) as pais, uni_codigo, uni_nombre,
       tipo_establecemiento as uni_tipo, mail as correo
from (select *, row_number() over (partition by uni_codigo order by uni_nombre nulls first,
                                   tipo_establecemiento nulls first, mail nulls first,
                                   {D.tiebreak(D.FACILITY_COLUMNS)}) as rn from establecimiento)
where rn = 1
"""

BUILD_GEOGRAPHY_DIMENSION_SQL = f"""
select {_sid('prv_codigo', 'can_codigo', 'par_codigo')} as id, prv_descripcion as provincia,
       prv_codigo as codigo_provincia, can_descripcion as canton, can_codigo as codigo_canton,
       par_descripcion as parroquia, par_codigo as codigo_parroquia
from (select *, row_number() over (partition by prv_codigo, can_codigo, par_codigo
                                   order by prv_descripcion nulls first, can_descripcion nulls first,
                                            par_descripcion nulls first, {D.tiebreak(D.FACILITY_COLUMNS)}) as rn
      from establecimiento)
where rn = 1
"""

BUILD_DOSE_FACT_SQL = f"""
with c as (select * from (select *, row_number() over (partition by id_vac_depu
                                                       order by {D.tiebreak(star_ops.FACT_SOURCE_COLUMNS)}) as rn
                          from {_CLEAN} x) where rn = 1),
f as (select uni_codigo, {_sid('uni_codigo')} as establecimiento_id,
             {_sid('prv_codigo', 'can_codigo', 'par_codigo')} as dpa_geografico_id
      from (select *, row_number() over (partition by uni_codigo order by uni_nombre nulls first,
                                         tipo_establecemiento nulls first, mail nulls first,
                                         {D.tiebreak(D.FACILITY_COLUMNS)}) as rn
            from establecimiento) where rn = 1)
select cast(c.id_vac_depu as bigint) as id, c.id_vac_depu, {_sid('c.tipo_iden', 'c.num_iden')} as persona_id,
       {_sid('c.nombre_vacuna', 'c.lote_vacuna')} as vacuna_id,
       {_sid(D.norm("translate(c.iden_profesional_aplica, ':\"''', '')"))} as profesional_id,
       f.establecimiento_id, cast(null as bigint) as dpa_administrativo_id, f.dpa_geografico_id,
       case when c.fecha_aplicacion_final between DATE '2020-01-01' and DATE '2025-12-31'
            then cast(strftime(c.fecha_aplicacion_final, '%Y%m%d') as bigint) end as tiempo_id,
       c.fecha_aplicacion_final as fecha_vacunacion, c.punto_vacunacion as centro_vacunacion
from c left join f on c.unicodigo = f.uni_codigo
"""

_CALENDAR_SQL = """
(select cast(strftime(d, '%Y%m%d') as bigint) as id from
  (select cast(unnest(generate_series(DATE '2020-01-01', DATE '2025-12-31', INTERVAL 1 DAY)) as date) as d))
"""

_STAR_SQL = {
    "dim_tiempo": _CALENDAR_SQL,
    "dim_establecimiento": f"({BUILD_FACILITY_DIMENSION_SQL})",
    "dim_dpa_geografico": f"({BUILD_GEOGRAPHY_DIMENSION_SQL})",
    "dim_persona": f"({BUILD_PERSON_DIMENSION_SQL})",
    "dim_vacuna": f"({BUILD_VACCINE_DIMENSION_SQL})",
    "dim_profesional": f"({BUILD_PROFESSIONAL_DIMENSION_SQL})",
    "dim_dpa_administrativo": f"(select distinct {_sid('codigo_zona', 'codigo_distrito', 'codigo_circuito')} as id "
                              "from establecimiento_dpa)",
    "fact_vacunacion": f"({BUILD_DOSE_FACT_SQL})",
}


def _integrity_sql() -> str:
    ctes = ",\n".join(f"{name} as {sql}" for name, sql in _STAR_SQL.items())
    parts = []
    for name in star_ops.STAR_TABLES:
        parts.append(f"select '{name}' as tabla, 'pk_duplicado' as regla, "
                     f"cast(coalesce(sum(n), 0) as bigint) as violaciones from "
                     f"(select id, count(*) as n from {name} where id is not null group by id having count(*) > 1)")
        parts.append(f"select '{name}', 'pk_nulo', count(*) from {name} where id is null")
    for fk, dim in star_ops.FACT_FOREIGN_KEYS.items():
        parts.append(f"select 'fact_vacunacion', 'fk_{fk}', count(*) from fact_vacunacion "
                     f"where {fk} is not null and {fk} not in (select id from {dim} where id is not null)")
    return f"with {ctes}\n" + "\nunion all\n".join(parts)


CHECK_STAR_INTEGRITY_SQL = _integrity_sql()

BUILD_STAR_SCHEMA_SQL = f"""
with checks as ({CHECK_STAR_INTEGRITY_SQL}),
{",".join(f"c_{name} as (select '{name}' as tabla, count(*) as filas from {sql} x)" for name, sql in _STAR_SQL.items())}
select c.tabla, c.filas, cast(v.violaciones as bigint) as violaciones from (
  {" union all ".join(f"select * from c_{name}" for name in _STAR_SQL)}) c
join (select tabla, sum(violaciones) as violaciones from checks group by tabla) v on c.tabla = v.tabla
"""
