"""Declared schemas of the source tables, lookups and star schema.

Sources are read with these schemas instead of inferring types, so codes such
as ``004`` stay strings and a drifted file fails loudly.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(spec: str) -> StructType:
    types = {
        "string": StringType(), "ts": TimestampNTZType(), "date": DateType(),
        "bigint": LongType(), "int": IntegerType(), "double": DoubleType(),
        "boolean": BooleanType(),
    }
    fields = []
    for item in spec.split(","):
        name, _, typ = item.strip().partition(" ")
        fields.append(StructField(name, types[typ or "string"], True))
    return StructType(fields)


COVID_EVENTS = _schema(
    "id_vac_depu, fecha_aplicacion ts, punto_vacunacion, unicodigo, tipo_iden, num_iden, "
    "apellidos, nombres, nombres_completos, sexo, fecha_nacimiento ts, nacionalidad, etnia, "
    "pobla_vacuna, grupo_riesgo, nombre_vacuna, lote_vacuna, dosis_aplicada, profesional_aplica, "
    "iden_profesional_aplica, fase_vacuna, fase_vacuna_depurada, grupo_riesgo_depurada, sistema, "
    "registro_civil, id_vac_cons"
)
ROUTINE_RECORD = _schema(
    "id bigint, paciente_id bigint, fechavacunacion ts, entidad_id bigint, "
    "esquemavacunacion_id bigint, puntovacunacion_id bigint, lote, fasevacunacion, refuerzo"
)
ROUTINE_PATIENT = _schema(
    "id bigint, persona_id bigint, activo bigint, estado bigint, fechacreacion ts, fechamodificacion ts"
)
ROUTINE_PERSON = _schema(
    "id bigint, numeroidentificacion, fechanacimiento ts, estado bigint, ctsexo_id bigint, "
    "fechacreacion ts, fechamodificacion ts"
)
CATALOGUE = _schema("id bigint, descripcion")
REGISTRY = _schema(
    "ec_identifier_oid, identifier_value, gender, birthdate ts, marital_status, ec_family_group, "
    "ec_son_number int, ec_ethnicity, name_use, name_text, name_family, name_given"
)
FACILITIES = _schema(
    "uni_codigo, uni_nombre, prv_codigo, prv_descripcion, can_codigo, can_descripcion, par_codigo, "
    "par_descripcion, tipo_entidad, mail, tipo_establecemiento, longps double, latgps double, "
    "tipo_atencion, zonadefrontera"
)
HOMOLOGATION = _schema("catalogo, valor_original, valor_homologado")
VACCINE_STANDARD = _schema(
    "valor_original, valor_homologado, fabricante, tecnologia, codigo_who, aprobacion_oms, pais_origen"
)
ETHNICITY_STANDARD = _schema(
    "valor_original, valor_homologado, grupo_etnico, codigo_inec, region_geografica"
)
COUNTRIES = _schema(
    "pais, iso_alpha2, iso_alpha3, iso_numeric, gentilicio_oficial, gentilicio_comun, region_un"
)
FACILITY_AREAS = _schema("uni_codigo, zona, codigo_zona, distrito, codigo_distrito, circuito, codigo_circuito")
DOSE_PEOPLES = _schema("id_vac_depu, pueblo")

SOURCE_SCHEMAS = {
    "dosis_covid": COVID_EVENTS,
    "registro_vacunacion": ROUTINE_RECORD,
    "paciente": ROUTINE_PATIENT,
    "persona": ROUTINE_PERSON,
    "catalogo_detalle": CATALOGUE,
    "mpi_persona": REGISTRY,
    "establecimiento": FACILITIES,
    "homologacion": HOMOLOGATION,
    "vacuna_estandar": VACCINE_STANDARD,
    "etnia_estandar": ETHNICITY_STANDARD,
    "pais_iso": COUNTRIES,
    "establecimiento_dpa": FACILITY_AREAS,
    "dosis_pueblo": DOSE_PEOPLES,
}

# Landed COVID events: the source columns with both dates as calendar dates.
LANDED_EVENTS = StructType(
    [StructField(f.name, DateType() if isinstance(f.dataType, TimestampNTZType) else f.dataType, True)
     for f in COVID_EVENTS.fields]
)

# Columns the cleaning chain adds, in output order (``etnia`` moves to the end).
CLEANED_EXTRA = _schema(
    "fecha_aplicacion_final date, cedula_es_valida boolean, edad_total_dias bigint, "
    "edad_anios int, edad_meses int, edad_dias int, grupo_etario, etnia"
)

STAR_SCHEMA = {
    "dim_persona": _schema(
        "id bigint, nombres, apellidos, fecha_nacimiento date, identificacion, tipo_identificacion, "
        "nacionalidad, pueblo, etnia, sexo"
    ),
    "dim_vacuna": _schema("id bigint, nombre, lote"),
    "dim_tiempo": _schema(
        "id bigint, fecha date, dia int, mes int, anio int, trimestre int, semestre int, "
        "dia_semana, es_fin_de_semana boolean"
    ),
    "dim_establecimiento": _schema("id bigint, pais, uni_codigo, uni_nombre, uni_tipo, correo"),
    "dim_dpa_administrativo": _schema(
        "id bigint, zona, codigo_zona, circuito, codigo_circuito, distrito, codigo_distrito"
    ),
    "dim_dpa_geografico": _schema(
        "id bigint, provincia, codigo_provincia, canton, codigo_canton, parroquia, codigo_parroquia"
    ),
    "dim_profesional": _schema("id bigint, nombres, identificacion"),
    "fact_vacunacion": _schema(
        "id bigint, id_vac_depu, persona_id bigint, vacuna_id bigint, profesional_id bigint, "
        "establecimiento_id bigint, dpa_administrativo_id bigint, dpa_geografico_id bigint, "
        "tiempo_id bigint, fecha_vacunacion date, centro_vacunacion"
    ),
}
