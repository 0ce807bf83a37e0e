"""Queries without reference SQL: approximate results within their bounds, exact round trips."""

import math
import os
from collections import Counter

from pyspark.sql import functions as F

from tests.helpers import duck, rows_of
from vaxlake.operators.star import admin_dimension
from vaxlake.plans import cleaning, landing, reports
from vaxlake.plans.duck import cleaned_events_sql, vaccine_name
from vaxlake.session import new_run_dir
from vaxlake.sources.schemas import COVID_EVENTS
from vaxlake.sources.tables import SourceTables


def test_approx_age_quantiles_within_rank_bound(spark, sf_mid):
    got = {r.vacuna: r for r in cleaning.approx_age_quantiles_by_vaccine(spark, sf_mid).collect()}
    _, rows = duck(sf_mid, f"select {vaccine_name('nombre_vacuna')} as v, edad_anios from ({cleaned_events_sql()}) c "
                           "where edad_anios >= 0")
    groups = {}
    for v, age in rows:
        groups.setdefault(v, []).append(age)
    assert set(got) == set(groups)
    for v, ages in groups.items():
        ages.sort()
        n = len(ages)
        assert got[v].n == n
        for q, name in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            value = getattr(got[v], name)
            ranks = [i + 1 for i, a in enumerate(ages) if a == value]
            target = math.ceil(q * n)
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_approx_distinct_persons_within_five_percent(spark, sf_mid):
    from vaxlake.operators.persons import person_id, with_province

    got = {r.prv_codigo: r for r in reports.approx_distinct_persons_by_province(spark, sf_mid).collect()}
    src = SourceTables(spark, sf_mid)
    exact = {r.prv_codigo: r for r in with_province(src.dosis_covid, src.establecimiento).groupBy("prv_codigo")
             .agg(F.count(F.lit(1)).alias("dosis"), F.count_distinct(person_id()).alias("personas")).collect()}
    assert set(got) == set(exact)
    for prv, e in exact.items():
        assert got[prv].dosis == e.dosis
        assert abs(got[prv].personas - e.personas) <= 0.05 * e.personas


def test_heavy_hitters_match_exact_counts(spark, sf_mid):
    got = reports.heavy_hitter_facilities_approx(spark, sf_mid).collect()
    _, exact = duck(sf_mid, "select unicodigo, count(*) from dosis_covid where unicodigo is not null "
                            "group by 1 order by 2 desc")
    counts = dict(exact)
    n = sum(counts.values())
    assert [r.rango for r in got] == list(range(1, len(got) + 1)) and len(got) == min(20, len(counts))
    for r in got:
        assert abs(r.dosis_estimadas - counts[r.unicodigo]) <= 0.001 * n
    twentieth = exact[min(20, len(exact)) - 1][1]
    must = {c for c, k in exact if k > twentieth + 0.002 * n}
    assert must <= {r.unicodigo for r in got}


def test_snapshot_round_trip(spark, sf_small):
    events = SourceTables(spark, sf_small).dosis_covid
    path = f"{new_run_dir(spark, 'test-snapshot')}/snap"
    n = 100
    landing.snapshot(events, path, n, order_col=F.expr("try_cast(id_vac_depu as decimal(38,0))"))
    back = spark.read.parquet(path)
    cols = [f.name for f in COVID_EVENTS.fields]
    assert Counter(rows_of(back.select(*cols))) == Counter(rows_of(events))
    rows = back.select("id_vac_depu", "rnum", "iter_num").collect()
    assert sorted(r.rnum for r in rows) == list(range(1, len(rows) + 1))
    by_num = sorted(rows, key=lambda r: r.rnum)
    ids = [int(r.id_vac_depu) for r in by_num]
    assert ids == sorted(ids)
    assert all(r.iter_num == (r.rnum - 1) // n + 1 for r in rows)
    per_file = back.groupBy(F.input_file_name().alias("f")).agg(
        F.count_distinct("iter_num").alias("batches"), F.count(F.lit(1)).alias("rows")).collect()
    assert all(r.batches == 1 and r.rows <= n for r in per_file)
    assert len(per_file) >= math.ceil(len(rows) / n)


def test_admin_dimension_from_made_up_catalogue(spark):
    # Made-up catalogue rows with administrative codes for the test.
    fac = spark.createDataFrame(
        [("Z1", "01", "C1", "01C01", "D1", "01D01"), ("Z1", "01", "C1", "01C01", "D1", "01D01"),
         ("Z2", "02", None, None, "D2", "02D01"), (None, None, None, None, None, None)],
        "zona string, codigo_zona string, circuito string, codigo_circuito string, distrito string, "
        "codigo_distrito string")
    dim = admin_dimension(fac).collect()
    assert len(dim) == 3  # NULL codes are a combination too
    assert len({r.id for r in dim}) == 3
    empty = admin_dimension(SourceTables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
                            .establecimiento)
    assert empty.count() == 0 and empty.columns[0] == "id"
