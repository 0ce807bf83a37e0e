"""Single cases that summaries over whole tables don't show; all rows are made up for the tests."""

import datetime as dt

import pytest

from vaxlake.operators.cleaning import parse_dates
from vaxlake.operators.lookups import enrich_country
from vaxlake.plans.reports import pad_code


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_strict_dates_fail_on_wrong_text(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        good = spark.createDataFrame([("01/02/2021",), (None,)], "texto string")
        assert [r.texto for r in parse_dates(good, "texto", "dd/MM/yyyy", strict=True).collect()] == [dt.date(2021, 2, 1), None]
        with pytest.raises(Exception, match="no date"):
            parse_dates(spark.createDataFrame([("31/02/2021",)], "texto string"), "texto", "dd/MM/yyyy", strict=True).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_country_listed_twice_is_not_ambiguous(spark):
    schema = "pais string, iso_alpha2 string, iso_alpha3 string, iso_numeric string, gentilicio_oficial string, gentilicio_comun string, region_un string"
    rows = [("Uno", "UN", "UNO", "001", "unense", "UNENSE", "R"), ("Uno", "UN", "UNO", "001", "de Uno", "UNENSE", "R"),
            ("Dos", "DO", "DOS", "002", "x", "AMBOS", "R"), ("Tres", "TR", "TRE", "003", "x", "AMBOS", "R")]
    df = spark.createDataFrame([("UNENSE",), ("AMBOS",)], "nacionalidad_homologada string")
    got = enrich_country(df, spark.createDataFrame(rows, schema)).collect()
    assert {r.nacionalidad_homologada: r.pais for r in got} == {"UNENSE": "Uno", "AMBOS": None}


def test_long_facility_codes_are_not_cut(spark):
    df = spark.createDataFrame([("123",), ("0001234",)], "unicodigo string")
    assert [r[0] for r in df.select(pad_code("unicodigo")).collect()] == ["000123", "0001234"]


def test_administrative_members_of_the_health_areas(spark, sf_small):
    import duckdb

    from vaxlake.plans.star import build_admin_dimension

    got = {tuple(r)[1:] for r in build_admin_dimension(spark, sf_small).collect()}
    want = duckdb.sql(f"""
        select distinct on (codigo_zona, codigo_distrito, codigo_circuito)
               zona, codigo_zona, circuito, codigo_circuito, distrito, codigo_distrito
        from '{sf_small}/establecimiento_dpa.parquet'
        order by codigo_zona, codigo_distrito, codigo_circuito, zona nulls first, distrito nulls first, circuito nulls first
    """).fetchall()
    assert got == set(want) and len(want) > 1
