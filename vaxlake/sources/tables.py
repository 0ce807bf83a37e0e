"""Reading source tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaxlake.sources.schemas import SOURCE_SCHEMAS


def table_path(root: str, name: str) -> str:
    """Path of source table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read source table ``name`` from ``root`` with its declared schema.

    Column names are lower-case in every declared schema, so the result is
    already in the lake's naming convention.
    """
    schema = SOURCE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(root, name))


class SourceTables:
    """Lazy accessor for the source tables of one folder: ``SourceTables(spark, root).dosis_covid``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_source(self.spark, self.root, name)
