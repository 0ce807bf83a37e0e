"""Questions about any span of months, answered from small stored summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxlake.functions import calendar_date, real_date, whole_years
from vaxlake.operators.persons import person_id
from vaxlake.session import new_run_dir
from vaxlake.sources.tables import SourceTables

# Sketch sizes: a standard error under 1% for distinct people, a rank error under 1% for ages.
PEOPLE_BITS, AGE_ITEMS = 14, 400


def monthly_summaries(doses: DataFrame) -> DataFrame:
    """One row per month of real dates: the doses, and mergeable sketches of the people and their ages in years.

    A summary takes some kilobytes however many doses it stands for, and those
    of further batches can simply be added as rows.
    """
    given = real_date("fecha_aplicacion")
    age = whole_years(calendar_date("fecha_nacimiento"), given)
    rows = doses.select(F.trunc(given, "month").alias("mes"), person_id().alias("persona"), F.when(age >= 0, age).cast("double").alias("edad"))
    return rows.where("mes is not null").groupBy("mes").agg(
        F.count("*").alias("dosis"), F.hll_sketch_agg("persona", PEOPLE_BITS).alias("personas"),
        F.count("edad").alias("con_edad"), F.kll_sketch_agg_double("edad", AGE_ITEMS).alias("edades"))


def spans(summaries: DataFrame) -> DataFrame:
    """Doses, distinct people and median age of every span of the summarised months."""
    months = summaries.select("mes").distinct()
    every = months.select(F.col("mes").alias("desde_mes")).join(months.select(F.col("mes").alias("hasta_mes")), F.col("desde_mes") <= F.col("hasta_mes"))
    within = every.join(summaries, F.col("mes").between(F.col("desde_mes"), F.col("hasta_mes")))
    merged = within.groupBy("desde_mes", "hasta_mes").agg(
        F.sum("dosis").alias("dosis"), F.hll_union_agg("personas").alias("p"), F.sum("con_edad").alias("n"), F.kll_merge_agg_double("edades").alias("e"))
    median = F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("e", F.lit(0.5)))
    return merged.select("desde_mes", "hasta_mes", "dosis", F.hll_sketch_estimate("p").alias("personas"), median.alias("edad_mediana"))


def persons_by_period_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the monthly summaries and answer every span of months from them alone."""
    path = f"{new_run_dir(spark, 'summaries')}/months"
    monthly_summaries(SourceTables(spark, source_dir).dosis_covid).write.parquet(path)
    return spans(spark.read.parquet(path))
