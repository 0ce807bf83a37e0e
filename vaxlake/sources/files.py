"""Folder-level sources and sinks: Parquet compaction and lookup CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxlake.functions import strip_ws

# A larger file of a compacted dataset is split, as one task holds and writes a whole file.
LARGEST_FILE = 32 << 20

# Marker for NULL in CSV files, distinct from the quoted empty string.
CSV_NULL = "\\N"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def has_parquet_files(spark: SparkSession, folder: str) -> bool:
    """True when ``folder`` exists and holds at least one visible Parquet file."""
    p, fs = _fs(spark, folder)
    if not fs.exists(p):
        return False
    it = fs.listFiles(p, True)
    while it.hasNext():
        name = it.next().getPath().getName()
        if name.endswith(".parquet") and not name.startswith(("_", ".")):
            return True
    return False


def files_needed(spark: SparkSession, folder: str, least: int) -> int:
    """``least``, or more if the data of ``folder`` would make files of more than ``LARGEST_FILE`` bytes."""
    p, fs = _fs(spark, folder)
    return max(least, -(-fs.getContentSummary(p).getLength() // LARGEST_FILE))


def compact_parquet(spark: SparkSession, input_dir: str, output_path: str, num_files: int) -> bool:
    """Merge a folder of Parquet files into ``num_files`` files at another path.

    Large folders give more files, none much larger than ``LARGEST_FILE``. The
    input files stay in place. An empty or missing folder writes nothing and
    returns False. The file count changes the layout only, never the rows.
    """
    src = input_dir.rstrip("/")
    dst = output_path.rstrip("/")
    if dst == src or dst.startswith(src + "/"):
        raise ValueError("the output path must lie outside the input folder")
    if not has_parquet_files(spark, src):
        return False
    spark.read.parquet(src).repartition(files_needed(spark, src, num_files)).write.mode("errorifexists").parquet(dst)
    return True


def read_lookup_csv(spark: SparkSession, path: str, columns: list[str], sep: str = ",",
                    header: bool = True) -> DataFrame:
    """Read a lookup CSV as all-string ``columns``, trimmed, with repeated rows removed.

    No type inference: codes such as ``004`` keep their zeros and ``NA`` is a
    value. An empty first field, the lookup's key, is the empty text, quoted or
    not; other fields that are empty without quotes or missing read as NULL,
    and so does ``\\N`` anywhere. Extra trailing fields (a line ending in the
    separator) are ignored.
    """
    schema = ", ".join(f"`{c}` string" for c in columns) + ", `__extra` string"
    df = (
        spark.read.schema(schema).option("sep", sep).option("header", header)
        .option("mode", "PERMISSIVE").option("nullValue", "\0").option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    texts = {c: strip_ws(c) for c in columns}
    texts[columns[0]] = F.coalesce(texts[columns[0]], F.lit(""))
    return df.select(*[F.nullif(text, F.lit(CSV_NULL)).alias(c) for c, text in texts.items()]).distinct()


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as CSV with a header, keeping spaces; NULL as ``\\N``, empty text as ``""``.

    ``single_file`` writes one file through one task; use it for small
    summaries only.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode("errorifexists").option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("emptyValue", '""').option("nullValue", CSV_NULL).option("escape", '"').csv(path))


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV written by ``write_csv`` back with a declared schema."""
    return (spark.read.schema(schema).option("header", True).option("nullValue", CSV_NULL)
            .option("multiLine", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).csv(path))
