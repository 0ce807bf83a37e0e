"""Prepares a corpus for language-model training, stage by stage.

Each stage reads what the one before it wrote. All but the last return the
columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxlake.llm import languages, lines, mixing, sentencepiece, simhash
from vaxlake.llm.text import fresh, words
from vaxlake.session import new_run_dir
from vaxlake.sources.tables import table_path

# A document is rejected if no language holds this share of its words.
LEAST_SHARE = 0.5


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a clear language, and write the found one to ``lang``."""
    model = languages.train(docs)
    (found,) = fresh(docs, "found")
    known = docs.withColumn(found, languages.identify(model, F.col("text")))
    known = known.where((F.col(found).language != languages.UNDECIDED) & (F.col(found).score >= LEAST_SHARE))
    return known.withColumn("lang", F.col(found).language).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that stand earlier in the corpus, and documents that had nothing else."""
    left = lines.drop_repeated_lines(docs).where("text != ''")
    return left.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put documents into training order, with repeats where a source's target asks for them."""
    return mixing.training_order(mixing.mix(docs, F.size(words(F.col("text"))))).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of each document, in training order: by ``shard``, the number of its file, and ``row`` within that."""
    shard = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("int")
    placed = docs.select("doc_id", "source", "lang", "text", shard.alias("shard"), F.col("_metadata.row_index").alias("row"))
    encoded = sentencepiece.encode(placed, sentencepiece.load_vocabulary()).drop("text")
    return encoded.repartitionByRange("shard", "row").sortWithinPartitions("shard", "row")


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each writes to the shared folder."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
