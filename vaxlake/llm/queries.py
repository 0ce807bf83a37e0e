"""Each operator with its production settings, over the tables of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxlake.llm import embeddings, languages, lexical, licenses, lines, main_text, mixing, quality, sentencepiece, simhash
from vaxlake.llm.text import words
from vaxlake.sources.tables import table_path


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The piece ids of every document, and whether they decode to its text."""
    vocabulary = sentencepiece.load_vocabulary()
    encoded = sentencepiece.encode(_documents(spark, folder).select("doc_id", "text"), vocabulary)
    restored = sentencepiece.decode(F.col("ids"), vocabulary)
    return encoded.select("doc_id", "ids", F.size("ids").alias("n_ids"),
                          restored.eqNullSafe(F.coalesce("text", F.lit(""))).alias("restored"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all embeddings that share a label."""
    return embeddings.near_duplicates(spark.read.parquet(table_path(folder, "embeddings")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document, and whether it passes the base rule and the threshold table."""
    measured = quality.measures(_documents(spark, folder).select("doc_id", "text")).select("doc_id", "measures")
    m = F.col("measures")
    failed = (m.n_words < 50) | (100 * m.n_repeat_words > 50 * m.n_words)
    return measured.select("doc_id", "measures.*", failed.alias("base_failed"),
                           (~failed & quality.verdict()).alias("kept"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the passages that stand earlier in the corpus."""
    return lines.drop_repeated_lines(_documents(spark, folder).select("doc_id", "text"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints of all documents and the components they link."""
    return simhash.near_duplicates(_documents(spark, folder))


def held_out(doc_id: str = "doc_id"):
    """True for the quarter of documents that the language model doesn't learn from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document and of the spans within it."""
    docs = _documents(spark, folder)
    model = languages.train(docs.where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), languages.identify(model, F.col("text")).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.language").alias("lang_pred"), "p.score", "p.spans")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How often and when a training run takes each document, sorted by the first time."""
    docs = _documents(spark, folder).select("doc_id", "source", F.size(words(F.col("text"))).alias("n"))
    mixed = mixing.mix(docs, F.col("n")).select("doc_id", "mix.*")
    first = F.get("moments", F.lit(0))
    # Documents that are never taken have no first time; their ids spread them out.
    return mixed.repartitionByRange(first, "doc_id").sortWithinPartitions(first, "doc_id")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    found = _documents(spark, folder).select("doc_id", licenses.scan(F.col("text")).alias("s")).select("doc_id", "s.*")
    plain = F.filter("spans", lambda x: x.exact)

    def labels(spans):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda x: x.label))), ",")

    starts = F.transform(plain, lambda x: x.first_word)
    return found.select(
        "doc_id", "n_words", F.size(plain).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(plain).alias("base_labels"), labels(F.col("spans")).alias("labels"),
        "score", "spans")


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that resemble each benchmark item most by weighted terms."""
    return lexical.rank(_documents(spark, folder), spark.read.parquet(table_path(folder, "benchmark")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(table_path(folder, "pages"))
    text = main_text.extract(main_text.train(pages), F.col("html"))
    found = pages.select("page_id", "url", text.alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
