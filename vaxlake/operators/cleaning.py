"""The dose-cleaning chain and the text, ID, date and facility cleaners.

Each step is a whole-table transformation ``(df, ...) -> df`` that adds or
replaces columns with native expressions; ``clean_events`` chains them in
the order the curated table expects.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from vaxlake.functions import (
    SENTINEL_DATE,
    age_band,
    age_parts,
    calendar_date,
    is_national,
    luhn_valid10,
    norm,
    pad_if_national,
    sanitize_id,
    strip_special,
    strip_ws,
)
from vaxlake.operators.lookups import homologation, KEY, VALUE, apply_lookup

EVENT_DATE = "fecha_aplicacion"
BIRTH_DATE = "fecha_nacimiento"
MODE_KEYS = ["unicodigo", "nombre_vacuna"]
PERSON_TEXT = ["tipo_iden", "num_iden", "apellidos", "nombres", "nombres_completos", "sexo", "etnia", "nacionalidad"]
AGE_COLUMNS = ["edad_total_dias", "edad_anios", "edad_meses", "edad_dias"]


def to_calendar_dates(df: DataFrame, columns=(EVENT_DATE, BIRTH_DATE)) -> DataFrame:
    """Replace timestamp columns by their calendar dates, in place."""
    return df.withColumns({c: calendar_date(c) for c in columns if c in df.columns})


# -- mode imputation ---------------------------------------------------------

def group_mode(df: DataFrame, date_col: str = EVENT_DATE, keys=MODE_KEYS, out: str = "moda") -> DataFrame:
    """Most frequent real date per group of raw keys; the earliest on ties.

    NULL and sentinel dates do not vote. Spark's ``mode`` aggregates
    partially on the map side, so a hot group costs one small hash map per
    task (one entry per distinct date), not a shuffle of its rows.
    """
    d = calendar_date(date_col)
    return (
        drop_sentinel_dates(df, date_col)
        .groupBy(*keys)
        .agg(F.mode(d, deterministic=True).alias(out))
    )


def impute_sentinel_dates(
    df: DataFrame,
    modes: DataFrame,
    date_col: str = EVENT_DATE,
    keys=MODE_KEYS,
    out: str = "fecha_aplicacion_final",
) -> DataFrame:
    """Add ``out``: the date, or for the sentinel its group's modal date.

    ``modes`` is the output of ``group_mode``. Keys are joined with plain
    equality, so a sentinel in a group with a NULL key part, or in a group
    without real dates, becomes NULL. NULL dates stay NULL.
    """
    d = calendar_date(date_col)
    is_sentinel = F.coalesce(d == F.lit(SENTINEL_DATE), F.lit(False))
    m = modes.select(*[F.col(k).alias(f"__m_{k}") for k in keys], F.col("moda").alias("__moda"))
    keyed = [F.col(k) == F.col(f"__m_{k}") for k in keys]
    joined = df.join(m, reduce(and_, keyed, is_sentinel), "left")
    return joined.withColumn(out, F.when(is_sentinel, F.col("__moda")).otherwise(d)).drop(
        "__moda", *(f"__m_{k}" for k in keys))


# -- text --------------------------------------------------------------------

def normalize_text(df: DataFrame, columns=PERSON_TEXT) -> DataFrame:
    """Strip edge Unicode white space and upper-case the named columns."""
    return df.withColumns({c: norm(c) for c in columns if c in df.columns})


def trim_strings(df: DataFrame, columns=None) -> DataFrame:
    """Strip edge Unicode white space from the chosen string columns (default: all)."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return df.withColumns({c: strip_ws(c) for c in columns})


def strip_special_chars(df: DataFrame, exclude=()) -> DataFrame:
    """Trim, delete characters outside the allow-list and upper-case every string column."""
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name not in exclude]
    return df.withColumns({c: strip_special(c) for c in cols})


def round_coordinates(df: DataFrame, columns=("longps", "latgps"), places: int = 6) -> DataFrame:
    """Round the named columns half-to-even, skipping absent ones."""
    return df.withColumns({c: F.bround(c, places) for c in columns if c in df.columns})


def clean_facilities(df: DataFrame) -> DataFrame:
    """Round the coordinates, then clean every text column except the e-mail."""
    return strip_special_chars(round_coordinates(df), exclude=("mail",))


def clean_professionals(df: DataFrame, name_col: str = "profesional_aplica",
                        id_col: str = "iden_profesional_aplica") -> DataFrame:
    """Normalise the vaccinator's name, and sanitise then normalise the vaccinator's ID.

    No padding: vaccinators carry no ID type.
    """
    return df.withColumns({name_col: norm(name_col), id_col: norm(sanitize_id(id_col))})


# -- identification ------------------------------------------------------------

def drop_missing_ids(df: DataFrame, column: str = "num_iden") -> DataFrame:
    """Drop rows whose ID is NULL or empty."""
    return df.where(F.col(column).isNotNull() & (F.col(column) != ""))


def drop_sentinel_dates(df: DataFrame, column: str = EVENT_DATE) -> DataFrame:
    """Keep rows whose calendar date is real: the sentinel and NULL dates go."""
    d = calendar_date(column)
    return df.where(d.isNotNull() & (d != F.lit(SENTINEL_DATE)))


def pad_national_ids(df: DataFrame, column: str = "num_iden", type_col: str = "tipo_iden") -> DataFrame:
    """Zero-pad national IDs shorter than ten characters (type already normalised)."""
    return df.withColumn(column, pad_if_national(column, type_col))


def validate_national_ids(df: DataFrame, column: str = "num_iden", type_col: str = "tipo_iden",
                          out: str = "cedula_es_valida") -> DataFrame:
    """Add ``out``: check-digit result for national IDs, NULL for other types."""
    return df.withColumn(out, F.when(is_national(type_col), F.coalesce(luhn_valid10(column), F.lit(False))))


# -- dates and ages --------------------------------------------------------------

def parse_dates(df: DataFrame, column: str, pattern: str, strict: bool = False) -> DataFrame:
    """Parse a text column to a date in place.

    Lenient mode gives NULL for text that names no real date under the
    pattern; strict mode fails the job on such text (NULL stays NULL).
    """
    c = F.col(column)
    parsed = F.try_to_date(c, pattern)
    if strict:
        wrong = F.raise_error(F.concat(F.lit(f"{column} is no date of the form {pattern}: "), c))
        parsed = F.when(c.isNotNull() & parsed.isNull(), wrong.cast("date")).otherwise(parsed)
    return df.withColumn(column, parsed)


def add_age(df: DataFrame, born: str = BIRTH_DATE, given: str = EVENT_DATE) -> DataFrame:
    """Add total days and calendar years, months and days between two date columns."""
    return df.withColumns(age_parts(born, given))


def add_age_band(df: DataFrame, years: str = "edad_anios", out: str = "grupo_etario") -> DataFrame:
    """Add the age-band label of ``years``; the column must exist."""
    if years not in df.columns:
        raise ValueError(f"column {years!r} is required to derive age bands")
    return df.withColumn(out, age_band(years))


# -- the chain -------------------------------------------------------------------------

def map_ethnicity(df: DataFrame, homologacion: DataFrame, column: str = "etnia") -> DataFrame:
    """Replace ``column`` by its canonical value; rows with no mapping are dropped."""
    lk = homologation(homologacion, "etnia")
    res = apply_lookup(df, lk, F.col(column), KEY, {"__etnia": VALUE}, unmatched="drop")
    return res.drop(column).withColumnRenamed("__etnia", column)


def clean_events(events: DataFrame, homologacion: DataFrame, modes: DataFrame | None = None,
                 age_date_col: str = EVENT_DATE) -> DataFrame:
    """The person-cleaning chain over dose rows.

    In order: impute sentinel dates from the raw ``(unicodigo, nombre_vacuna)``
    mode (every row votes, including rows dropped later), normalise person
    text, drop rows without an ID, pad and validate national IDs, derive the
    calendar age from ``age_date_col`` (the raw date by default, so
    sentinel rows get negative ages; pass ``fecha_aplicacion_final`` to age
    from the imputed date) and the age band, and map ethnicity,
    dropping unmapped rows. Output: the event columns without ``etnia``,
    both dates as calendar dates, then the derived columns and ``etnia``.
    """
    if modes is None:
        modes = group_mode(events)
    df = impute_sentinel_dates(events, modes)
    df = to_calendar_dates(df)
    df = normalize_text(df)
    df = drop_missing_ids(df)
    df = pad_national_ids(df)
    df = validate_national_ids(df)
    df = add_age(df, BIRTH_DATE, age_date_col)
    df = add_age_band(df)
    df = map_ethnicity(df, homologacion)
    base = [c for c in events.columns if c != "etnia"]
    extra = ["fecha_aplicacion_final", "cedula_es_valida", *AGE_COLUMNS, "grupo_etario", "etnia"]
    return df.select(*base, *extra)
