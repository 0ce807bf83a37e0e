"""Keeping the curated doses current batch by batch, without reading earlier doses again.

A placeholder date is replaced by the commonest date of its facility and
vaccine, which a later batch can change. So the counts of dates are kept, and
the few doses with such a date lie in a table of their own that is written anew.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaxlake.functions import SENTINEL_DATE, calendar_date
from vaxlake.operators.cleaning import MODE_KEYS, clean_events, drop_sentinel_dates, impute_sentinel_dates
from vaxlake.sources.lake import Lake

DATE_COUNTS = "db_vacunacion_conteos"
DATED = "db_vacunacion_fechadas"
IMPUTED = "db_vacunacion_imputadas"
FINAL = "fecha_aplicacion_final"


def kept_modes(counts: DataFrame) -> DataFrame:
    """The commonest date of each facility and vaccine from kept counts, the earliest on ties."""
    days = counts.groupBy(*MODE_KEYS, "fecha").agg(F.sum("n").alias("n"))
    return days.groupBy(*MODE_KEYS).agg(F.min(F.struct(-F.col("n"), F.col("fecha").alias("fecha"))).alias("m")).select(*MODE_KEYS, F.col("m.fecha").alias("moda"))


def read_curated(lake: Lake) -> DataFrame:
    """All curated doses."""
    return lake.read(DATED).unionByName(lake.read(IMPUTED))


def load_batch(lake: Lake, events: DataFrame, lookups: DataFrame, batch: str) -> None:
    """Clean a batch of doses, add it to the curated ones and correct stored imputed dates.

    Every table changes by one commit that bears the batch's id. A batch that
    stopped half-way is finished by loading it again, and one that has been
    loaded changes nothing. Batch ids must rise as text.
    """
    if lake.exists(DATED) and lake.has_batch(DATED, batch):
        return
    real = drop_sentinel_dates(events).groupBy(*MODE_KEYS, calendar_date("fecha_aplicacion").alias("fecha")).agg(F.count("*").alias("n"))
    lake.append(DATE_COUNTS, real, batch_id=batch)
    modes = kept_modes(lake.read(DATE_COUNTS))
    cleaned = clean_events(events, lookups, modes=modes)
    placeholder = F.coalesce(F.col("fecha_aplicacion") == F.lit(SENTINEL_DATE), F.lit(False))
    if not (lake.exists(IMPUTED) and lake.has_batch(IMPUTED, batch)):
        rows = cleaned.where(placeholder)
        if lake.exists(IMPUTED):
            stored = lake.read(IMPUTED)
            rows = rows.unionByName(impute_sentinel_dates(stored.drop(FINAL), modes))
        lake.replace(IMPUTED, rows, batch_id=batch)
    lake.append(DATED, cleaned.where(~placeholder), batch_id=batch)


def batch_effects(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per facility and vaccine: the curated rows before, those added, and those whose imputed date changed.

    The doses of a group that have a placeholder date share one imputed date.
    """
    imputed = F.when(F.col("fecha_aplicacion") == F.lit(SENTINEL_DATE), F.struct(FINAL))
    old, new = (rows.groupBy(*MODE_KEYS).agg(F.count("*").alias(f"{name}_n"), F.count(imputed).alias(f"{name}_i"), F.max(imputed).alias(f"{name}_d"))
                .withColumnsRenamed({k: f"{name}_{k}" for k in MODE_KEYS}) for name, rows in (("old", before), ("new", after)))
    same = reduce(and_, [F.col(f"old_{k}").eqNullSafe(F.col(f"new_{k}")) for k in MODE_KEYS])
    had = F.coalesce("old_n", F.lit(0))
    changed = (F.col("old_i") > 0) & ~F.col("old_d").eqNullSafe(F.col("new_d"))
    return new.join(old, same, "left").select(
        *[F.col(f"new_{k}").alias(k) for k in MODE_KEYS], had.alias("filas_antes"), (F.col("new_n") - had).alias("filas_nuevas"),
        F.when(changed, F.col("old_i")).otherwise(0).cast("long").alias("filas_corregidas"))
