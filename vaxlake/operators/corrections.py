"""Bringing a stored table in line with a source that was corrected since."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaxlake.session import checkpointed
from vaxlake.sources.lake import Lake


def sync_table(lake: Lake, name: str, source: DataFrame, key: str) -> DataFrame:
    """Make a lake table hold exactly the rows of ``source``; returns the keys whose rows changed.

    Rows are compared in all columns, NULL equal to NULL and repeats counted.
    The changes hold ``key``, ``cambio`` (NUEVA, BORRADA or CAMBIADA) and the
    key's rows before and after. The table is replaced in one commit, and left
    alone if nothing differs.
    """
    before = lake.read(name)
    columns = before.columns
    source = source.select(columns)
    both = before.withColumns({"__b": F.lit(1), "__a": F.lit(0)}).unionByName(
        source.withColumns({"__b": F.lit(0), "__a": F.lit(1)}))
    rows = both.groupBy(*columns).agg(F.sum("__b").alias("__b"), F.sum("__a").alias("__a"))
    changes = checkpointed(
        rows.groupBy(key).agg(F.sum("__b").alias("filas_antes"), F.sum("__a").alias("filas_despues"),
                              F.max(F.col("__b") != F.col("__a")).alias("__differs"))
        .where("__differs").select(
            key, F.when(F.col("filas_antes") == 0, "NUEVA").when(F.col("filas_despues") == 0, "BORRADA")
            .otherwise("CAMBIADA").alias("cambio"), "filas_antes", "filas_despues"))
    if not changes.isEmpty():
        lake.replace(name, source)
    return changes
