"""Edge vectors for the column functions and the cleaning steps (inputs are made up for the test)."""

import datetime as dt

from pyspark.sql import functions as F

from vaxlake.functions import age_band, age_parts, luhn_valid10, norm, pad_if_national, strip_special
from vaxlake.operators.cleaning import group_mode, impute_sentinel_dates
from vaxlake.operators.persons import person_id


NAT = "CÉDULA DE IDENTIDAD"


def test_national_id_vectors(spark):
    rows = [
        (NAT, "9900000002", "9900000002", True),
        (NAT, "9900000003", "9900000003", False),
        (NAT, "9912345676", "9912345676", True),
        (NAT, "9900000010", "9900000010", True),
        (NAT, "18", "0000000018", True),
        (NAT, "0", "0000000000", True),
        (NAT, "AB123", "00000AB123", False),
        (NAT, "99000000020", "99000000020", False),
        (NAT, "9900000002\n", "9900000002\n", False),
        ("PASAPORTE", "18", "18", None),
        (None, "18", "18", None),
    ]
    df = spark.createDataFrame(rows, "t string, i string, want string, valid boolean")
    padded = pad_if_national("i", "t")
    out = df.select(padded.alias("p"), F.when(F.col("t") == NAT, luhn_valid10(padded)).alias("v"),
                    "want", "valid").collect()
    for r in out:
        assert r.p == r.want
        assert r.v == r.valid


AGE_VECTORS = [
    ("1990-05-15", "2021-05-15", 31, 0, 0, 11323, "DE 20 A 64 AÑOS"),
    ("1990-05-15", "2021-05-14", 30, 11, 29, 11322, "DE 20 A 64 AÑOS"),
    ("2000-12-20", "2021-01-10", 20, 0, 21, 7326, "DE 20 A 64 AÑOS"),
    ("2021-01-31", "2021-03-01", 0, 1, -2, 29, "MENOR DE 1 AÑO"),
    ("2020-01-31", "2020-03-01", 0, 1, -1, 30, "MENOR DE 1 AÑO"),
    ("2020-02-29", "2021-02-28", 0, 11, 30, 365, "MENOR DE 1 AÑO"),
    ("2020-02-29", "2021-03-01", 1, 0, 0, 366, "DE 1 A 4 AÑOS"),
    ("2022-06-10", "2021-09-20", -1, 3, 10, -263, "MENOR DE 1 AÑO"),
    ("1990-05-15", "1900-01-01", -91, 7, 17, -33006, "MENOR DE 1 AÑO"),
    (None, "2021-01-01", None, None, None, None, "NO DEFINIDO"),
]


def test_age_vectors(spark):
    df = spark.createDataFrame([(b, a) for b, a, *_ in AGE_VECTORS], "b string, a string")
    df = df.select(F.to_date("b").alias("b"), F.to_date("a").alias("a"))
    parts = age_parts("b", "a")
    out = df.select(parts["edad_anios"], parts["edad_meses"], parts["edad_dias"], parts["edad_total_dias"],
                    age_band(parts["edad_anios"]).alias("band")).collect()
    for got, want in zip(out, AGE_VECTORS):
        assert tuple(got) == want[2:]


def test_band_edges(spark):
    edges = {0: "MENOR DE 1 AÑO", 1: "DE 1 A 4 AÑOS", 4: "DE 1 A 4 AÑOS", 5: "DE 5 A 9 AÑOS", 9: "DE 5 A 9 AÑOS",
             10: "DE 10 A 14 AÑOS", 14: "DE 10 A 14 AÑOS", 15: "DE 15 A 19 AÑOS", 19: "DE 15 A 19 AÑOS",
             20: "DE 20 A 64 AÑOS", 64: "DE 20 A 64 AÑOS", 65: "DE 65 AÑOS Y MÁS", -3: "MENOR DE 1 AÑO"}
    df = spark.createDataFrame([(k,) for k in edges], "y int")
    for r in df.select("y", age_band("y").alias("b")).collect():
        assert r.b == edges[r.y]


def test_text_vectors(spark):
    df = spark.createDataFrame([("\t peña  ruiz \n", " c.s. ñandú #2 -"), (" ab　", None)], "a string, b string")
    out = df.select(norm("a").alias("n"), strip_special("b").alias("s")).collect()
    assert out[0].n == "PEÑA  RUIZ"
    assert out[0].s == "CS ÑANDÚ 2 "
    assert out[1].n == "AB" and out[1].s is None
    assert df.select(person_id("a")).collect()[0][0] == "PEÑA  RUIZ"


def test_imputation_vectors(spark):
    s = dt.date(1900, 1, 1)
    d1, d2 = dt.date(2021, 3, 1), dt.date(2021, 3, 2)
    groups = {
        "a": ([d1, d2, d2, s], d2),
        "b": ([d1, d2, s], d1),
        "c": ([d1, s, s, s], d1),
        "d": ([d1, None, None, s], d1),
        "e": ([s], None),
    }
    rows = [(g, "V", d) for g, (ds, _) in groups.items() for d in ds] + [(None, "V", d1), (None, "V", s)]
    df = spark.createDataFrame(rows, "unicodigo string, nombre_vacuna string, fecha_aplicacion date")
    out = impute_sentinel_dates(df, group_mode(df)).where(F.col("fecha_aplicacion") == s).collect()
    got = {r.unicodigo: r.fecha_aplicacion_final for r in out}
    assert got == {**{g: want for g, (_, want) in groups.items()}, None: None}
    nulls = impute_sentinel_dates(df, group_mode(df)).where(F.col("fecha_aplicacion").isNull()).collect()
    assert all(r.fecha_aplicacion_final is None for r in nulls)


def test_lookup_conflicts_fail_or_stay_unmatched(spark):
    import pytest

    from vaxlake.operators.lookups import apply_lookup, map_values

    df = spark.createDataFrame([("a",), ("b",), (None,)], "k string")
    lk = spark.createDataFrame([("a", "1"), ("a", "2"), ("b", "3"), ("b", "3")], "key string, val string")
    with pytest.raises(Exception, match="conflicting"):
        apply_lookup(df, lk.distinct(), F.col("k"), "key", {"v": "val"}).collect()
    out = apply_lookup(df, lk.distinct(), F.col("k"), "key", {"v": "val"}, on_conflict="unmatched")
    assert sorted(out.collect(), key=str) == sorted([("a", None), ("b", "3"), (None, None)], key=str)
    # Made-up homologation rows: a padded key and a repeated row collapse to one mapping.
    h = spark.createDataFrame([("etnia", " X ", "X1"), ("etnia", "X", "X1"), ("otro", "X", "Z")],
                              "catalogo string, valor_original string, valor_homologado string")
    src = spark.createDataFrame([(" x",), ("y",), (None,)], "e string")
    got = sorted(map_values(src, h, "etnia", "e", "out").collect(), key=str)
    assert got == sorted([(" x", "X1"), ("y", "Y"), (None, None)], key=str)


def test_age_from_imputed_date(spark, sf_small):
    from vaxlake.operators.cleaning import clean_events
    from vaxlake.sources.tables import SourceTables

    src = SourceTables(spark, sf_small)
    raw = clean_events(src.dosis_covid, src.homologacion)
    imputed = clean_events(src.dosis_covid, src.homologacion, age_date_col="fecha_aplicacion_final")
    sentinel = F.col("fecha_aplicacion") == F.lit(dt.date(1900, 1, 1))
    assert raw.count() == imputed.count()
    got = imputed.where(sentinel & F.col("fecha_aplicacion_final").isNotNull()).select(
        "fecha_nacimiento", "fecha_aplicacion_final", "edad_total_dias").collect()
    assert got and all(r.edad_total_dias == (r.fecha_aplicacion_final - r.fecha_nacimiento).days
                       for r in got if r.fecha_nacimiento is not None)


def test_calendar_dimension(spark):
    from vaxlake.operators.star import date_dimension

    cal = date_dimension(spark)
    assert cal.count() == 2192
    assert cal.where("es_fin_de_semana").count() == 626
    first = cal.where(F.col("id") == 20200101).first()
    assert (first.dia_semana, first.trimestre, first.semestre) == ("MIÉRCOLES", 1, 1)
    july = cal.where(F.col("id") == 20210704).first()
    assert (july.dia_semana, july.es_fin_de_semana, july.semestre) == ("DOMINGO", True, 2)
    assert cal.select(F.count_distinct("id")).first()[0] == 2192
