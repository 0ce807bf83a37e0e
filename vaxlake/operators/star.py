"""Star schema: calendar, dimensions with stable surrogate ids, the dose fact and
its integrity check.

Surrogate ids are a pure function of the natural key (``surrogate_id``), so
the fact computes its person, vaccine and vaccinator keys without joining the
dimensions, and two runs give identical ids without a global sort.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxlake.functions import norm, sanitize_id, surrogate_id
from vaxlake.operators.persons import id_as_number
from vaxlake.operators.quality import keep_first_by_key

CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END = dt.date(2025, 12, 31)
# Upper-case Spanish day names, Monday first.
DAY_NAMES = ["LUNES", "MARTES", "MIÉRCOLES", "JUEVES", "VIERNES", "SÁBADO", "DOMINGO"]

FACT_FOREIGN_KEYS = {
    "persona_id": "dim_persona",
    "vacuna_id": "dim_vacuna",
    "profesional_id": "dim_profesional",
    "establecimiento_id": "dim_establecimiento",
    "dpa_administrativo_id": "dim_dpa_administrativo",
    "dpa_geografico_id": "dim_dpa_geografico",
    "tiempo_id": "dim_tiempo",
}
STAR_TABLES = ["dim_tiempo", "dim_establecimiento", "dim_dpa_geografico", "dim_persona", "dim_vacuna",
               "dim_profesional", "dim_dpa_administrativo", "fact_vacunacion"]


def _nulls_first(*cols: str) -> Column:
    """An ordering struct comparing text by code point with NULL before any value."""
    parts = []
    for c in cols:
        parts += [F.col(c).isNotNull(), F.col(c)]
    return F.struct(*parts)


def date_id(c) -> Column:
    """Calendar key ``yyyyMMdd`` as BIGINT."""
    d = F.col(c) if isinstance(c, str) else c
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("long")


def date_dimension(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive with calendar attributes.

    Days are generated by ``spark.range``, so the calendar is built in
    parallel whatever its length.
    """
    n = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    days = spark.range(n).select(d.alias("fecha"))
    dow = F.weekday("fecha")
    names = F.array(*[F.lit(x) for x in DAY_NAMES])
    return days.select(
        date_id("fecha").alias("id"), "fecha",
        F.dayofmonth("fecha").alias("dia"), F.month("fecha").alias("mes"), F.year("fecha").alias("anio"),
        F.quarter("fecha").alias("trimestre"),
        F.when(F.month("fecha") <= 6, 1).otherwise(2).alias("semestre"),
        F.element_at(names, (dow + 1).cast("int")).alias("dia_semana"),
        (dow >= 5).alias("es_fin_de_semana"),
    )


# Row id of the dose that a member's attributes come from. Stored with the person and vaccinator
# tables, so that later doses can correct a member; the declared schemas leave it out.
FIRST_DOSE = "primera_dosis"


def person_members(cleaned: DataFrame) -> DataFrame:
    """One member per (cleaned ID type, cleaned ID); attributes of the row with the smallest row id, and that id."""
    keys = {"tipo_identificacion": F.col("tipo_iden"), "identificacion": F.col("num_iden")}
    first = keep_first_by_key(cleaned.select("tipo_iden", "num_iden", "nombres", "apellidos", "fecha_nacimiento",
                                             "nacionalidad", "etnia", "sexo", "id_vac_depu"),
                              keys, id_as_number())
    return first.select(
        surrogate_id("tipo_iden", "num_iden").alias("id"), "nombres", "apellidos", "fecha_nacimiento",
        F.col("num_iden").alias("identificacion"), F.col("tipo_iden").alias("tipo_identificacion"),
        "nacionalidad", F.lit(None).cast("string").alias("pueblo"), "etnia", "sexo", id_as_number().alias(FIRST_DOSE),
    )


def person_dimension(cleaned: DataFrame) -> DataFrame:
    """The person members without their first dose."""
    return person_members(cleaned).drop(FIRST_DOSE)


def vaccine_dimension(cleaned: DataFrame) -> DataFrame:
    """One member per raw (vaccine name, lot)."""
    return cleaned.select(F.col("nombre_vacuna").alias("nombre"), F.col("lote_vacuna").alias("lote")).distinct() \
        .select(surrogate_id("nombre", "lote").alias("id"), "nombre", "lote")


def professional_keys(df: DataFrame) -> DataFrame:
    """Adds the cleaned vaccinator ID and name: colons and quotes deleted from the ID, both normalised."""
    return df.withColumns({
        "__prof_id": norm(sanitize_id("iden_profesional_aplica")),
        "__prof_name": norm("profesional_aplica"),
    })


def professional_members(cleaned: DataFrame) -> DataFrame:
    """One member per cleaned vaccinator ID; the name of its row with the smallest row id, and that id."""
    df = professional_keys(cleaned.select("iden_profesional_aplica", "profesional_aplica", "id_vac_depu"))
    first = keep_first_by_key(df, {"identificacion": F.col("__prof_id")}, id_as_number())
    return first.select(surrogate_id("__prof_id").alias("id"), F.col("__prof_name").alias("nombres"),
                        F.col("__prof_id").alias("identificacion"), id_as_number().alias(FIRST_DOSE))


def professional_dimension(cleaned: DataFrame) -> DataFrame:
    """The vaccinator members without their first dose."""
    return professional_members(cleaned).drop(FIRST_DOSE)


def merge_members(stored: DataFrame, found: DataFrame) -> DataFrame:
    """Stored and newly found members in one table, by id.

    Where both have a member, the one from the smaller row id stays, and the
    stored one on ties. ``nuevo`` marks rows that come from ``found``.
    """
    both = stored.withColumn("nuevo", F.lit(False)).unionByName(found.withColumn("nuevo", F.lit(True)))
    return keep_first_by_key(both, {"__id": F.col("id")}, F.struct(FIRST_DOSE, "nuevo"))


def facility_members(facilities: DataFrame) -> DataFrame:
    """One catalogue row per code: the one with the smallest (name, type, mail), NULL first."""
    return keep_first_by_key(facilities, {"__code": F.col("uni_codigo")},
                             _nulls_first("uni_nombre", "tipo_establecemiento", "mail"))


def facility_dimension(facilities: DataFrame) -> DataFrame:
    """One member per catalogue facility code; no country is recorded in the catalogue."""
    return facility_members(facilities).select(
        surrogate_id("uni_codigo").alias("id"), F.lit(None).cast("string").alias("pais"), "uni_codigo",
        "uni_nombre", F.col("tipo_establecemiento").alias("uni_tipo"), F.col("mail").alias("correo"))


GEO_KEY = ["prv_codigo", "can_codigo", "par_codigo"]


def geography_dimension(facilities: DataFrame) -> DataFrame:
    """One member per (province, canton, parish) code combination of the catalogue."""
    first = keep_first_by_key(facilities, {f"__{k}": F.col(k) for k in GEO_KEY},
                              _nulls_first("prv_descripcion", "can_descripcion", "par_descripcion"))
    return first.select(
        surrogate_id(*GEO_KEY).alias("id"),
        F.col("prv_descripcion").alias("provincia"), F.col("prv_codigo").alias("codigo_provincia"),
        F.col("can_descripcion").alias("canton"), F.col("can_codigo").alias("codigo_canton"),
        F.col("par_descripcion").alias("parroquia"), F.col("par_codigo").alias("codigo_parroquia"),
    )


ADMIN_COLUMNS = ["zona", "codigo_zona", "circuito", "codigo_circuito", "distrito", "codigo_distrito"]


def admin_dimension(facilities: DataFrame) -> DataFrame:
    """One member per combination of zone, district and circuit codes, NULL counting as a value.

    Tables without administrative columns give an empty dimension; the fact's
    administrative key is then NULL.
    """
    cols = {c: (F.col(c) if c in facilities.columns else F.lit(None).cast("string")) for c in ADMIN_COLUMNS}
    codes = ["codigo_zona", "codigo_distrito", "codigo_circuito"]
    members = facilities.select(*[v.alias(k) for k, v in cols.items()])
    if not set(codes) & set(facilities.columns):
        members = members.limit(0)
    first = keep_first_by_key(members, {f"__{c}": F.col(c) for c in codes}, _nulls_first("zona", "distrito",
                                                                                          "circuito"))
    return first.select(surrogate_id(*codes).alias("id"), *ADMIN_COLUMNS)


# Cleaned-dose columns the fact is built from, in tie-break order.
FACT_SOURCE_COLUMNS = ["id_vac_depu", "tipo_iden", "num_iden", "nombre_vacuna", "lote_vacuna",
                       "iden_profesional_aplica", "profesional_aplica", "unicodigo", "fecha_aplicacion_final",
                       "punto_vacunacion"]


def fact_row_id(c: str = "id_vac_depu") -> Column:
    """Fact id from the row id alone: the number itself when it is a plain non-negative
    integer, else a negative hash, so ids are distinct between row ids."""
    plain = F.col(c).rlike("^(0|[1-9][0-9]{0,17})$")
    return F.when(plain, F.col(c).cast("long")).otherwise(-surrogate_id(c) - 1)


def dose_fact(cleaned: DataFrame, facilities: DataFrame, calendar_start: dt.date = CALENDAR_START,
              calendar_end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per distinct dose row id with keys to every dimension.

    Person, vaccine and vaccinator keys are computed from natural keys; the
    facility and geography keys come from the one-row-per-code catalogue
    summary.
    """
    # Only the columns the fact uses travel; ties between rows sharing an id
    # are broken by these columns in this order.
    used = cleaned.select(*FACT_SOURCE_COLUMNS)
    one = keep_first_by_key(used, {"__id": F.col("id_vac_depu")}, F.lit(0))
    one = professional_keys(one)
    fac = facility_members(facilities).select(
        F.col("uni_codigo").alias("__code"),
        surrogate_id("uni_codigo").alias("establecimiento_id"),
        surrogate_id(*GEO_KEY).alias("dpa_geografico_id"))
    j = one.join(fac, one["unicodigo"] == fac["__code"], "left")
    day = F.col("fecha_aplicacion_final")
    in_calendar = (day >= F.lit(calendar_start)) & (day <= F.lit(calendar_end))
    return j.select(
        fact_row_id().alias("id"), "id_vac_depu",
        surrogate_id("tipo_iden", "num_iden").alias("persona_id"),
        surrogate_id("nombre_vacuna", "lote_vacuna").alias("vacuna_id"),
        surrogate_id("__prof_id").alias("profesional_id"),
        "establecimiento_id",
        F.lit(None).cast("long").alias("dpa_administrativo_id"),
        "dpa_geografico_id",
        F.when(in_calendar, date_id(day)).alias("tiempo_id"),
        day.alias("fecha_vacunacion"),
        F.col("punto_vacunacion").alias("centro_vacunacion"),
    )


def star_table_stats(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table, in one pass each: rows, rows whose id repeats, rows with a NULL id."""
    out = None
    for name in STAR_TABLES:
        per_id = tables[name].groupBy("id").agg(F.count(F.lit(1)).alias("n"))
        stats = per_id.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("filas"),
            F.coalesce(F.sum(F.when(F.col("id").isNotNull() & (F.col("n") > 1), F.col("n"))), F.lit(0))
            .cast("long").alias("pk_duplicado"),
            F.coalesce(F.sum(F.when(F.col("id").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("pk_nulo"),
        ).select(F.lit(name).alias("tabla"), "*")
        out = stats if out is None else out.unionByName(stats)
    return out


def foreign_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Fact rows whose non-NULL foreign key equals no id of its dimension, per key.

    Spark broadcasts the ids of small dimensions (calendar, facilities,
    geography); the person and vaccinator dimensions grow with the data and are
    shuffled.
    """
    fact = tables["fact_vacunacion"]
    out = None
    for fk, dim in FACT_FOREIGN_KEYS.items():
        ids = tables[dim].select(F.col("id").alias("__dim_id")).where(F.col("__dim_id").isNotNull()).distinct()
        orphans = fact.select(fk).where(F.col(fk).isNotNull()).join(ids, F.col(fk) == F.col("__dim_id"), "left_anti")
        part = orphans.agg(F.count(F.lit(1)).cast("long").alias("violaciones")).select(
            F.lit("fact_vacunacion").alias("tabla"), F.lit(f"fk_{fk}").alias("regla"), "violaciones")
        out = part if out is None else out.unionByName(part)
    return out


def star_integrity(tables: dict[str, DataFrame], stats: DataFrame | None = None) -> DataFrame:
    """Primary-key duplicates and NULLs per table, and orphan foreign keys of the fact.

    One row per check: (tabla, regla, violaciones). Duplicate ids count every
    row that shares its id.
    """
    stats = stats if stats is not None else star_table_stats(tables)
    pk = stats.selectExpr("tabla", "stack(2, 'pk_duplicado', pk_duplicado, 'pk_nulo', pk_nulo) as (regla, violaciones)")
    return pk.unionByName(foreign_key_violations(tables))
