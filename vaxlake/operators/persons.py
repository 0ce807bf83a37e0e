"""Person, dose-number and facility keys derived from raw dose rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaxlake.functions import dose_number, norm, real_date


def person_id(c: str = "num_iden") -> Column:
    """Normalised person ID: edge white space stripped, upper-cased; empty becomes NULL."""
    n = norm(c)
    return F.when(n != "", n)


def id_as_number(c: str = "id_vac_depu") -> Column:
    """A numeric-text row id read as an integer (NULL when it is not one)."""
    return F.expr(f"try_cast({c} as decimal(38,0))")


def dose_facts(events: DataFrame) -> DataFrame:
    """Rows with a person, a dose number 1-4 and a real date: (persona, dosis, fecha, ...)."""
    return (
        events.select(
            person_id("num_iden").alias("persona"),
            dose_number("dosis_aplicada").alias("dosis"),
            real_date("fecha_aplicacion").alias("fecha"),
            "nombre_vacuna",
        )
        .where(F.col("persona").isNotNull() & F.col("dosis").isNotNull() & F.col("fecha").isNotNull())
    )


def facility_provinces(facilities: DataFrame) -> DataFrame:
    """One row per catalogue code with its province; NULL when the code's rows disagree."""
    agree = (F.count_distinct("prv_codigo") == 1) & (F.count("prv_codigo") == F.count(F.lit(1)))
    return facilities.groupBy("uni_codigo").agg(F.when(agree, F.min("prv_codigo")).alias("prv_codigo_cat"))


def with_province(events: DataFrame, facilities: DataFrame) -> DataFrame:
    """Add ``prv_codigo``: the province of the catalogue code equal to the raw ``unicodigo``.

    The catalogue summary has one row per code and does not grow with the
    doses.
    """
    prov = facility_provinces(facilities)
    return (
        events.join(prov, events["unicodigo"] == prov["uni_codigo"], "left")
        .drop("uni_codigo")
        .withColumnRenamed("prv_codigo_cat", "prv_codigo")
    )
