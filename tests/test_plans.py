"""Physical-plan properties: no Python in the hot path, pushed filters, broadcast lookups."""

import contextlib
import io

from vaxlake.plans import cleaning, reports


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_cleaning_stays_in_the_jvm(spark, sf_small):
    text = plan_text(cleaning.clean_covid_events(spark, sf_small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert node not in text
    assert "BroadcastHashJoin" in text


def test_window_filter_reaches_the_scan(spark, sf_small):
    text = plan_text(reports.count_doses_in_window(spark, sf_small))
    assert "GreaterThanOrEqual(fecha_aplicacion" in text
    assert "ReadSchema: struct<fecha_aplicacion:timestamp_ntz>" in text


def test_order_dependent_reports_avoid_global_sorts(spark, sf_small):
    """Row-order reports range-bucket their rows; only per-bucket summaries meet in one partition."""
    text = plan_text(reports.late_arrivals_report(spark, sf_small))
    assert "rangepartitioning" not in text.lower() or "Window" in text
    assert "hashpartitioning(__bucket" in text
