"""Properties checked against brute-force versions on generated rows."""

import datetime as dt

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vaxlake.functions import age_parts, luhn_valid10
from vaxlake.operators.graph import connected_components
from vaxlake.operators.lookups import apply_lookup
from vaxlake.operators.sequences import number_rows, prefix_max_before
from vaxlake.operators.stats import exact_quantiles
from vaxlake.session import new_run_dir
from vaxlake.sources.lake import Lake

SETTINGS = settings(max_examples=4, deadline=None)


@SETTINGS
@given(st.lists(st.integers(0, 999_999_999), min_size=1, max_size=30))
def test_one_check_digit_per_prefix(spark, prefixes):
    rows = [(p, f"{p:09d}{d}") for p in sorted(set(prefixes)) for d in range(10)]
    df = spark.createDataFrame(rows, "p long, i string")
    counts = df.groupBy("p").agg(F.sum(luhn_valid10("i").cast("int")).alias("n")).collect()
    assert all(r.n == 1 for r in counts)


dates = st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2100, 12, 31))


@SETTINGS
@given(st.lists(st.tuples(dates, dates), min_size=1, max_size=200))
def test_age_parts_are_consistent(spark, pairs):
    df = spark.createDataFrame(pairs, "b date, a date")
    p = age_parts("b", "a")
    for (b, a), r in zip(pairs, df.select(*[v.alias(k) for k, v in p.items()]).collect()):
        assert r.edad_total_dias == (a - b).days
        borrow = 1 if a.day < b.day else 0
        months = 12 * (a.year - b.year) + a.month - b.month - borrow
        assert r.edad_anios * 12 + r.edad_meses == months
        assert 0 <= r.edad_meses < 12
        before = (a.replace(day=1) - dt.timedelta(days=1)).day
        assert r.edad_dias == a.day - b.day + borrow * before


keys = st.one_of(st.none(), st.integers(0, 5))


@SETTINGS
@given(st.lists(st.tuples(keys, keys, st.text(max_size=3)), max_size=20),
       st.lists(st.tuples(keys, keys, st.text(max_size=3)), max_size=20))
def test_null_safe_append_is_idempotent(spark, target, batch):
    lake = Lake(spark, new_run_dir(spark, "prop-lake"))
    schema = "a int, b int, v string"
    lake.append_new_keys("t", spark.createDataFrame(target, schema), ["a", "b"])
    lake.append_new_keys("t", spark.createDataFrame(batch, schema), ["a", "b"])
    n = lake.read("t").count()
    lake.append_new_keys("t", spark.createDataFrame(batch, schema), ["a", "b"])
    assert lake.read("t").count() == n
    seen = {(a, b) for a, b, _ in target}
    assert n == len(target) + sum(1 for a, b, _ in batch if (a, b) not in seen)


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(0, 9)), max_size=40),
       st.lists(st.tuples(st.integers(0, 9), st.integers(0, 3)), max_size=15))
def test_lookups_never_add_rows(spark, values, lookup):
    df = spark.createDataFrame([(v,) for v in values], "k int")
    lk = spark.createDataFrame(lookup, "key int, val int").distinct()
    out = apply_lookup(df, lk, F.col("k"), "key", {"v": "val"}, on_conflict="unmatched")
    assert out.count() == len(values)


@SETTINGS
@given(st.lists(st.integers(0, 50), min_size=1, max_size=300), st.integers(1, 7))
def test_number_rows_matches_sort(spark, keys_, buckets):
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys_)], "k long, i long")
    rows = number_rows(df, "k", buckets=buckets).collect()
    assert sorted(r.rnum for r in rows) == list(range(1, len(keys_) + 1))
    by_num = sorted(rows, key=lambda r: r.rnum)
    assert [r.k for r in by_num] == sorted(keys_)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 60), st.integers(0, 1000)), min_size=1, max_size=300), st.integers(1, 6))
def test_prefix_max_matches_brute_force(spark, rows, buckets):
    df = spark.createDataFrame(rows, "k long, v long")
    out = prefix_max_before(df, "k", "v", "m", buckets=buckets).collect()
    got = sorted((r.k, r.v, r.m) for r in out)
    want = sorted((k, v, max([v2 for k2, v2 in rows if k2 < k], default=None)) for k, v in rows)
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from("abc"), st.one_of(st.none(), st.integers(-20, 20))), max_size=200),
       st.sampled_from([(4, 0.0), (50, None)]))
def test_exact_quantiles_match_numpy(spark, rows, how):
    # A coarse sketch with no margin makes brackets miss, exercising the full-histogram repair.
    accuracy, margin = how
    df = spark.createDataFrame(rows, "g string, v long")
    qs = {"q1": 0.25, "med": 0.5, "q9": 0.9}
    out = {r.g: r for r in exact_quantiles(df, "v", ["g"], qs, accuracy=accuracy, margin=margin).collect()}
    for g in "abc":
        vals = [v for gg, v in rows if gg == g and v is not None]
        if not vals:
            assert g not in out
            continue
        for name, q in (("q1", 0.25), ("med", 0.5), ("q9", 0.9)):
            assert abs(getattr(out[g], name) - float(np.quantile(vals, q))) < 1e-9


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 10)), max_size=60), st.integers(0, 40))
def test_components_match_union_find(spark, pairs, extra):
    nodes = sorted({n for n, _ in pairs} | set(range(extra)))
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    by_sig = {}
    for n, s in pairs:
        by_sig.setdefault(s, []).append(n)
    for members in by_sig.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            parent[max(a, b)] = min(a, b)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    want = {n: min(g) for g in groups.values() for n in g}
    if not nodes:
        return
    ndf = spark.createDataFrame([(n,) for n in nodes], "node long")
    pdf = spark.createDataFrame(pairs, "node long, sig long") if pairs else spark.createDataFrame([], "node long, sig long")
    got = {r.node: r.label for r in connected_components(ndf, pdf).collect()}
    assert got == want


def test_results_do_not_depend_on_partitioning(spark, sf_small):
    from vaxlake.plans import reports

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(reports.late_arrivals_report(spark, sf_small).collect()))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)




def test_exact_quantiles_without_groups_and_wide_values(spark):
    rng = np.random.default_rng(7)
    values = rng.normal(size=3000).round(6).tolist() + [None] * 5
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = exact_quantiles(df, "v", [], {"p": 0.37, "m": 0.5}, accuracy=200).collect()[0]
    coarse = exact_quantiles(df, "v", [], {"p": 0.37, "m": 0.5}, accuracy=3, margin=0.0).collect()[0]
    assert (coarse.p, coarse.m) == (got.p, got.m)
    clean = [v for v in values if v is not None]
    assert abs(got.p - float(np.quantile(clean, 0.37))) < 1e-12
    assert abs(got.m - float(np.quantile(clean, 0.5))) < 1e-12


def test_ordered_operators_with_a_hot_key(spark):
    # Made-up rows: one key holds a third of them.
    rows = [(7 if i % 3 == 0 else i, i % 97) for i in range(3000)]
    df = spark.createDataFrame(rows, "k long, v long")
    numbered = sorted(number_rows(df, "k", buckets=5, salt=16).collect(), key=lambda r: r.rnum)
    assert [r.rnum for r in numbered] == list(range(1, len(rows) + 1))
    assert [r.k for r in numbered] == sorted(k for k, _ in rows)
    got = sorted((r.k, r.v, r.m) for r in prefix_max_before(df, "k", "v", "m", buckets=5).collect())
    best = {}
    running = None
    for k in sorted({k for k, _ in rows}):
        best[k] = running
        top = max(v for kk, v in rows if kk == k)
        running = top if running is None else max(running, top)
    assert got == sorted((k, v, best[k]) for k, v in rows)
