"""Person-registry and facility-catalogue enrichment of dose rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaxlake.functions import calendar_date, norm, pad_if_national
from vaxlake.operators.quality import keep_first_by_key

# Registry gender codes and the sex labels used on dose rows.
GENDER_TO_SEX = {"male": "HOMBRE", "female": "MUJER", "other": "INTERSEXUAL"}

FACILITY_ATTRIBUTES = ["uni_nombre", "prv_descripcion", "can_descripcion", "par_descripcion", "latgps", "longps"]


def registry_sex(c: str = "gender"):
    """Sex label for a registry gender code; ``unknown`` and others give NULL."""
    m = F.create_map(*[x for k, v in GENDER_TO_SEX.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(m, F.col(c))


def event_person_id():
    """ID as the registry stores it: normalised, zero-padded when national."""
    return pad_if_national(norm("num_iden"), norm("tipo_iden"))


def one_row_per_identifier(registry: DataFrame) -> DataFrame:
    """One registry row per ``identifier_value``: its official row when there is one.

    The choice among several candidates is made deterministic by ordering on
    the remaining attributes, and is done with a map-side-combined ``min_by``.
    """
    order = F.struct(
        F.when(F.col("name_use") == "official", 0).otherwise(1),
        F.col("birthdate"), F.col("gender"), F.col("name_family"), F.col("name_given"),
    )
    return keep_first_by_key(registry, {"__id": F.col("identifier_value")}, order)


def enrich_from_registry(events: DataFrame, registry: DataFrame) -> DataFrame:
    """Fill missing birth date, sex and names of dose rows from the registry.

    Adds ``en_registro``; the registry is reduced to one row per identifier
    first, so every dose row appears exactly once.
    """
    reg = one_row_per_identifier(registry).select(
        F.col("identifier_value").alias("__rid"),
        calendar_date("birthdate").alias("__birth"),
        registry_sex().alias("__sex"),
        F.upper("name_family").alias("__family"),
        F.upper("name_given").alias("__given"),
    )
    joined = events.withColumn("__eid", event_person_id()).join(
        reg, F.col("__eid") == F.col("__rid"), "left")
    return joined.withColumns({
        "en_registro": F.col("__rid").isNotNull(),
        "fecha_nacimiento": F.coalesce(calendar_date("fecha_nacimiento"), F.col("__birth")),
        "sexo": F.coalesce(norm("sexo"), F.col("__sex")),
        "apellidos": F.coalesce(norm("apellidos"), F.col("__family")),
        "nombres": F.coalesce(norm("nombres"), F.col("__given")),
    }).drop("__eid", "__rid", "__birth", "__sex", "__family", "__given")


def facility_attributes(facilities: DataFrame, attributes=FACILITY_ATTRIBUTES) -> DataFrame:
    """One row per catalogue code whose rows agree on ``attributes`` (NULL equal to NULL)."""
    row = F.struct(*[F.col(a) for a in attributes])
    return (
        facilities.groupBy("uni_codigo")
        .agg(F.count_distinct(row).alias("__n"), F.first(row).alias("__row"))
        .where(F.col("__n") == 1)
        .select(F.col("uni_codigo").alias("__code"), *[F.col(f"__row.{a}").alias(f"__f_{a}") for a in attributes])
    )


def enrich_from_facility(events: DataFrame, facilities: DataFrame, attributes=FACILITY_ATTRIBUTES) -> DataFrame:
    """Add facility name, province, canton, parish and coordinates by exact facility code.

    A code whose catalogue rows disagree counts as unmatched.
    """
    fac = facility_attributes(facilities, attributes)
    joined = events.join(fac, events["unicodigo"] == fac["__code"], "left").drop("__code")
    return joined.withColumnsRenamed({f"__f_{a}": a for a in attributes})
