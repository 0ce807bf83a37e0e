"""Routine-schedule records: the record, patient, person and sex-catalogue join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaxlake.functions import age_band, calendar_date, whole_years

# Constant tag of rows landed from the routine source.
ROUTINE_SOURCE_TAG = "HACUE_AMED"

ROUTINE_COLUMNS = [
    "registro_id", "fuente", "activo", "paciente_id", "persona_id", "fechavacunacion", "numeroidentificacion",
    "fechanacimiento", "persona_estado", "ctsexo_id", "sexo", "persona_fechacreacion",
    "persona_fechamodificacion", "entidad_id", "esquemavacunacion_id", "paciente_pk", "paciente_estado",
    "paciente_fechacreacion", "paciente_fechamodificacion", "puntovacunacion_id", "lote", "fasevacunacion",
    "refuerzo",
]


def routine_join(record: DataFrame, patient: DataFrame, person: DataFrame) -> DataFrame:
    """Records inner-joined to their patient and person, with unique column aliases."""
    r = record.select(
        F.col("id").alias("registro_id"), "paciente_id", "fechavacunacion", "entidad_id", "esquemavacunacion_id",
        "puntovacunacion_id", "lote", "fasevacunacion", "refuerzo")
    p = patient.select(
        F.col("id").alias("paciente_pk"), F.col("persona_id").alias("__persona_fk"), "activo",
        F.col("estado").alias("paciente_estado"), F.col("fechacreacion").alias("paciente_fechacreacion"),
        F.col("fechamodificacion").alias("paciente_fechamodificacion"))
    pe = person.select(
        F.col("id").alias("persona_id"), "numeroidentificacion", "fechanacimiento",
        F.col("estado").alias("persona_estado"), "ctsexo_id",
        F.col("fechacreacion").alias("persona_fechacreacion"),
        F.col("fechamodificacion").alias("persona_fechamodificacion"))
    return (
        r.join(p, r["paciente_id"] == p["paciente_pk"], "inner")
        .join(pe, F.col("__persona_fk") == pe["persona_id"], "inner")
        .drop("__persona_fk")
    )


def routine_events(record: DataFrame, patient: DataFrame, person: DataFrame, catalogue: DataFrame,
                   source_tag: str = ROUTINE_SOURCE_TAG) -> DataFrame:
    """The routine landing rows: the inner joins, then a left join to the sex catalogue and the source tag."""
    cat = catalogue.select(F.col("id").alias("__cat_id"), F.col("descripcion").alias("sexo"))
    joined = routine_join(record, patient, person)
    joined = joined.join(cat, joined["ctsexo_id"] == cat["__cat_id"], "left").drop("__cat_id")
    return joined.withColumn("fuente", F.lit(source_tag)).select(*ROUTINE_COLUMNS)


def orphan_records(record: DataFrame, patient: DataFrame, person: DataFrame) -> DataFrame:
    """Records the inner joins drop, with the reason: no patient, or no person for the patient."""
    p = patient.select(F.col("id").alias("__pid"), F.col("persona_id").alias("__pe"))
    pe = person.select(F.col("id").alias("__pe")).distinct().withColumn("__has_person", F.lit(True))
    linked = p.join(pe, "__pe", "left").groupBy("__pid").agg(
        F.max(F.coalesce(F.col("__has_person"), F.lit(False))).alias("__ok"))
    r = record.select(F.col("id").alias("registro_id"), "paciente_id")
    j = r.join(linked, r["paciente_id"] == linked["__pid"], "left")
    motivo = F.when(F.col("__pid").isNull(), "SIN_PACIENTE").when(~F.col("__ok"), "SIN_PERSONA")
    return j.select("registro_id", "paciente_id", motivo.alias("motivo")).where(F.col("motivo").isNotNull())


def routine_age_band(given: str = "fechavacunacion", born: str = "fechanacimiento"):
    """Age band at the date given from calendar dates, sentinels used as they are."""
    a, b = calendar_date(given), calendar_date(born)
    return age_band(whole_years(b, a))
