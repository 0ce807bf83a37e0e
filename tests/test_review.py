"""Marks of faulty dose records."""

import datetime as dt
import re

from pyspark.sql import functions as F

from tests.test_plans import plan_text
from vaxlake.plans.review import mark_doses
from vaxlake.sources.schemas import COVID_EVENTS
from vaxlake.sources.tables import SourceTables


def test_repeated_and_duplicate_doses(spark, sf_small):
    src = SourceTables(spark, sf_small)

    def dose(number, **values):  # made up for the test
        row = {"id_vac_depu": number, "fecha_aplicacion": dt.datetime(2021, 5, 3), "num_iden": "1", "dosis_aplicada": "1"} | values
        return tuple(row.get(c) for c in COVID_EVENTS.names)

    rows = [
        dose("10"), dose("10"), dose("10"), dose("9"),
        dose("30", num_iden="3", apellidos="PAZ"), dose("30", num_iden="3", nombres="PAZ"),
        dose("40", num_iden=None), dose("41", num_iden=None), dose("x", num_iden=None),
    ]
    found = mark_doses(spark.createDataFrame(rows, COVID_EVENTS), src.establecimiento, src.homologacion)
    marks = [(r.id_vac_depu, [m for m in r.marcas.split(",") if m in ("REPETIDA", "DUPLICADA")]) for r in found.collect()]
    assert sorted(marks) == [
        ("10", ["DUPLICADA"]), ("10", ["REPETIDA", "DUPLICADA"]), ("10", ["REPETIDA", "DUPLICADA"]),
        ("30", []), ("30", []), ("40", []), ("41", ["DUPLICADA"]), ("9", []), ("x", [])]


def test_whole_doses_are_shuffled_once(spark, sf_small):
    src = SourceTables(spark, sf_small)
    # Only planned; so many rows that a table with one row for each key isn't broadcast.
    many = src.dosis_covid.crossJoin(spark.range(10**9)).drop("id").withColumn("lote_vacuna", F.upper("lote_vacuna"))
    text = plan_text(mark_doses(many, src.establecimiento, src.homologacion))
    shuffled = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", text)
    assert len(shuffled) > 1
    assert sum(bool(re.search(r"\b(first|lote_vacuna)#", columns)) for columns in shuffled) == 1
