"""Lookup tables: loading, de-duplication and row-preserving joins.

Every lookup here is trimmed, loses repeated rows and is then checked for
keys with conflicting values, so a join to it **never multiplies input
rows**. Spark broadcasts lookups by their size in bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaxlake.functions.text import norm, strip_ws

KEY = "valor_original"
VALUE = "valor_homologado"
_K = "__lookup_key"


def homologation(homologacion: DataFrame, catalogo: str) -> DataFrame:
    """The two-column lookup of one ``catalogo``: trimmed, repeated rows removed."""
    return (
        homologacion.where(F.col("catalogo") == catalogo)
        .select(strip_ws(KEY).alias(KEY), strip_ws(VALUE).alias(VALUE))
        .distinct()
    )


def trimmed(lookup: DataFrame) -> DataFrame:
    """Trim every string column of a lookup and drop repeated rows."""
    cols = [
        strip_ws(f.name).alias(f.name) if f.dataType.simpleString() == "string" else F.col(f.name)
        for f in lookup.schema.fields
    ]
    return lookup.select(*cols).distinct()


def unique_by_key(lookup: DataFrame, key: str, on_conflict: str = "raise") -> DataFrame:
    """Ensure one row per key.

    ``raise`` fails the job when a key has rows with different values;
    ``unmatched`` removes such keys so they match nothing. The check runs
    inside the plan on the small lookup, not on the driver.
    """
    w = Window.partitionBy(key)
    counted = lookup.withColumn("__n", F.count(F.lit(1)).over(w))
    if on_conflict == "unmatched":
        return counted.where(F.col("__n") == 1).drop("__n")
    if on_conflict != "raise":
        raise ValueError(f"on_conflict must be 'raise' or 'unmatched', not {on_conflict!r}")
    guard = F.when(
        F.col("__n") > 1,
        F.raise_error(F.concat(F.lit("lookup key has conflicting values: "), F.col(key).cast("string"))),
    )
    return counted.withColumn(key, F.coalesce(guard.cast("string"), F.col(key))).drop("__n")


def apply_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key_expr: Column,
    lookup_key: str,
    values: dict[str, str],
    unmatched: str = "null",
    on_conflict: str = "raise",
) -> DataFrame:
    """Left-join ``lookup`` on ``key_expr == lookup_key`` and add ``values`` columns.

    ``values`` maps output column -> lookup column. ``unmatched`` is ``null``
    (new columns NULL), ``drop`` (inner join) or ``keep`` (same as null; the
    caller coalesces). A NULL key matches nothing. One output row per input row.
    """
    lk = unique_by_key(lookup, lookup_key, on_conflict).select(
        F.col(lookup_key).alias(_K), *[F.col(src).alias(f"__v_{out}") for out, src in values.items()]
    )
    how = "inner" if unmatched == "drop" else "left"
    joined = df.withColumn(_K, key_expr).join(lk, _K, how).drop(_K)
    return joined.withColumnsRenamed({f"__v_{out}": out for out in values})


def map_values(df: DataFrame, homologacion: DataFrame, catalogo: str, column: str, out: str,
               unmatched: str = "keep", on_conflict: str = "raise") -> DataFrame:
    """Canonical value of ``column`` through a homologation catalogue.

    The column is compared after edge-trimming and upper-casing. ``keep``
    falls back to that normalised value, ``null`` gives NULL and ``drop``
    removes unmatched rows.
    """
    lk = homologation(homologacion, catalogo)
    res = apply_lookup(df, lk, norm(column), KEY, {out: VALUE}, unmatched=unmatched, on_conflict=on_conflict)
    if unmatched == "keep":
        res = res.withColumn(out, F.coalesce(F.col(out), norm(column)))
    return res


# -- named lookups ---------------------------------------------------------

UNKNOWN_VACCINE = "DESCONOCE"


def map_vaccine(df: DataFrame, homologacion: DataFrame, column: str = "nombre_vacuna",
                out: str = "vacuna_homologada") -> DataFrame:
    """Canonical vaccine name: the lookup value of the normalised name (NULL read as
    the empty string); otherwise ``DESCONOCE`` for an empty name, else the name."""
    lk = homologation(homologacion, "vacuna")
    v = F.coalesce(norm(column), F.lit(""))
    res = apply_lookup(df, lk, v, KEY, {out: VALUE})
    return res.withColumn(
        out, F.coalesce(F.col(out), F.when(v == "", F.lit(UNKNOWN_VACCINE)).otherwise(v))
    )


def map_nationality(df: DataFrame, homologacion: DataFrame, column: str = "nacionalidad",
                    out: str = "nacionalidad_homologada") -> DataFrame:
    """Canonical nationality; unmapped values keep their normalised form, NULL stays NULL."""
    return map_values(df, homologacion, "nacionalidad", column, out, unmatched="keep")


def enrich_vaccine(df: DataFrame, standard: DataFrame, column: str = "nombre_vacuna") -> DataFrame:
    """Standard name, maker, technology, WHO code, approval and origin by the raw name.

    Matching is exact on the raw value: case and padding matter, and the empty
    name matches the empty key.
    """
    values = {"vacuna_estandar": VALUE, "fabricante": "fabricante", "tecnologia": "tecnologia",
              "codigo_who": "codigo_who", "aprobacion_oms": "aprobacion_oms", "pais_origen": "pais_origen"}
    return apply_lookup(df, trimmed(standard), F.col(column), KEY, values)


def enrich_ethnicity(df: DataFrame, standard: DataFrame, column: str = "etnia") -> DataFrame:
    """Standard ethnicity label, group, census code and region by the raw value."""
    values = {"etnia_estandar": VALUE, "grupo_etnico": "grupo_etnico", "codigo_inec": "codigo_inec",
              "region_geografica": "region_geografica"}
    return apply_lookup(df, trimmed(standard), F.col(column), KEY, values)


def enrich_country(df: DataFrame, countries: DataFrame, column: str = "nacionalidad_homologada") -> DataFrame:
    """Country, ISO codes and UN region by common demonym; a demonym naming two
    or more countries stays unmatched."""
    values = {c: c for c in ("pais", "iso_alpha2", "iso_alpha3", "iso_numeric", "region_un")}
    known = trimmed(countries).select("gentilicio_comun", *values).distinct()
    return apply_lookup(df, known, F.col(column), "gentilicio_comun", values,
                        on_conflict="unmatched")


def flag_in_list(df: DataFrame, values: DataFrame, column: str, out: str, value_col: str = KEY) -> DataFrame:
    """``out`` is true when the normalised ``column`` equals a listed value, else false."""
    lst = values.select(strip_ws(value_col).alias(_K)).distinct().withColumn("__hit", F.lit(True))
    res = df.withColumn(_K, norm(column)).join(lst, _K, "left").drop(_K)
    return res.withColumn(out, F.coalesce(F.col("__hit"), F.lit(False))).drop("__hit")


def flag_indigenous(df: DataFrame, homologacion: DataFrame, column: str = "etnia",
                    out: str = "es_nacionalidad_indigena") -> DataFrame:
    """Flag rows whose ethnicity is a listed indigenous nationality or people."""
    lst = homologacion.where(F.col("catalogo") == "pueblo_nacionalidad")
    return flag_in_list(df, lst, column, out)


def override_sex(df: DataFrame, homologacion: DataFrame, id_col: str = "num_iden", sex_col: str = "sexo",
                 out: str = "sexo_corregido") -> DataFrame:
    """Per-ID correction of sex; the normalised ID must equal an override ID exactly."""
    lk = homologation(homologacion, "sexo_por_cedula")
    res = apply_lookup(df, lk, norm(id_col), KEY, {out: VALUE})
    return res.withColumn(out, F.coalesce(F.col(out), norm(sex_col)))
