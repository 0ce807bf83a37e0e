"""Near values against comparisons of all pairs, over small rows made up for the tests."""

import math
import random
from collections import Counter

from pyspark.sql import functions as F

from vaxlake.operators.similar import nearest_texts, one_edit_pairs, places_within
from vaxlake.plans.summaries import monthly_summaries, spans
from vaxlake.sources.tables import SourceTables


def _one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_one_edit_pairs_match_all_pairs(spark):
    rng = random.Random(3)
    rows = {(g, "".join(rng.choices("01é日", k=rng.randrange(1, 7)))) for g in "xy" for _ in range(150)} | {("x", ""), ("x", "aa"), ("x", "aaa")}
    rows = [(g, t, i) for i, (g, t) in enumerate(sorted(rows))]
    got = one_edit_pairs(spark.createDataFrame(rows, "g string, t string, n int"), ["g"], "t", "n").collect()
    want = [(g, a, b, i, j) for g, a, i in rows for h, b, j in rows if g == h and a < b and _one_edit(a, b)]
    assert Counter(map(tuple, got)) == Counter(want)


def test_texts_are_dealt_once_for_each_shorter_form(spark):
    from vaxlake.operators.similar import shortened

    texts = spark.createDataFrame([("abcd",), ("aab",), ("é",), ("",)], "t string")
    got = {r.t: sorted(r.k) for r in texts.select("t", shortened("t").alias("k")).collect()}
    assert got == {"abcd": ["abc", "abcd", "abd", "acd", "bcd"], "aab": ["aa", "aab", "ab"], "é": ["", "é"], "": [""]}


def test_nearest_texts(spark):
    values = spark.createDataFrame([("a", "PERUANO"), ("a", "ÑANDU"), ("a", ""), ("b", "PERUANO"), ("a", "QQQ")], "g string, v string")
    known = spark.createDataFrame([("a", "PERUANA"), ("a", "NANDÚ"), ("a", "PERU"), ("a", "")], "g string, c string")
    got = {(r.g, r.v): (r.c, round(r.parecido, 3)) for r in nearest_texts(values, known, "g", "v", "c").collect()}
    assert got == {("a", "PERUANO"): ("PERUANA", round(5 / 9, 3)), ("a", "ÑANDU"): ("NANDÚ", 1.0)}


def test_places_within_match_all_pairs(spark):
    rng = random.Random(4)
    centres = [(0.0, 180.0), (89.9995, 20.0), (-33.4, -70.6), (0.0, 0.0)]
    places = [(f"p{i % 90}", lat + rng.uniform(-0.008, 0.008), lon + rng.uniform(-0.008, 0.008))
              for i, (lat, lon) in enumerate(centres * 30)]
    places = [(c, min(lat, 90.0), lon - 360 if lon > 180 else lon) for c, lat, lon in places] + [("none", None, 1.0)]

    def metres(a, b):
        (y1, x1), (y2, x2) = (map(math.radians, p[1:]) for p in (a, b))
        h = math.sin((y2 - y1) / 2)**2 + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2)**2
        return 2 * 6_371_008.8 * math.asin(math.sqrt(h))

    want = {}
    for a in places[:-1]:
        for b in places[:-1]:
            if a[0] < b[0] and (apart := metres(a, b)) <= 500:
                want[a[0], b[0]] = min(apart, want.get((a[0], b[0]), apart))
    got = places_within(spark.createDataFrame(places, "code string, lat double, lon double"), 500, "code", "lat", "lon").collect()
    assert len(want) > 50 and {(r.code_a, r.code_b) for r in got} == set(want)
    assert all(abs(r.metros - want[r.code_a, r.code_b]) < 1e-4 for r in got)


def test_spans_come_near_exact_counts(spark, sf_mid):
    doses = SourceTables(spark, sf_mid).dosis_covid
    half = F.substring("id_vac_depu", -1, 1) < "5"
    # Summaries of two batches, put together.
    parts = monthly_summaries(doses.where(half)).unionByName(monthly_summaries(doses.where(~half)))
    got = {(str(r.desde_mes), str(r.hasta_mes)): r for r in spans(parts).collect()}
    whole = doses.where("fecha_aplicacion >= '2021-02-01' and fecha_aplicacion < '2022-03-01'")
    span = got["2021-02-01", "2022-02-01"]
    people = whole.select(F.upper(F.trim("num_iden"))).where("upper(trim(num_iden)) != ''").distinct().count()
    assert span.dosis == whole.count() and abs(span.personas / people - 1) < 0.05
    ages = [r[0] for r in whole.selectExpr("floor(months_between(date(fecha_aplicacion), date(fecha_nacimiento)) / 12) a").where("a >= 0").collect()]
    assert sum(a < span.edad_mediana for a in ages) <= 0.52 * len(ages) and sum(a > span.edad_mediana for a in ages) <= 0.52 * len(ages)
