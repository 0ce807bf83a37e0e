"""The stages of the corpus pipeline, one after the other, over the small tables."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from vaxlake.llm import languages, mixing
from vaxlake.llm.text import words
from vaxlake.session import new_run_dir


def test_stages_keep_columns_and_training_order(spark, sf_small):
    folder = new_run_dir(spark, "test-pipeline")
    docs = spark.read.parquet(os.path.join(sf_small, "documents.parquet"))
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        if name == "encoding":
            mixed = mixing.mix(last, F.size(words(F.col("text"))))
            due = mixed.select("doc_id", F.explode("mix.moments").alias("moment")).orderBy("moment").collect()
        last = docs
        stage(spark, docs, sf_small).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        if name != "encoding":
            assert docs.columns == columns
        if name in ("language_id", "line_dedup", "near_dedup"):
            assert 0 < docs.count() <= before
            before = docs.count()
    found = [r.doc_id for r in docs.orderBy("shard", "row").collect()]
    assert found == [r.doc_id for r in due]


def test_more_than_128_languages(spark):
    # Made-up languages, each with two letters of its own.
    texts = [(i, " ".join([chr(0x4E00 + 2 * i) + chr(0x4E01 + 2 * i)] * 30), f"l{i:03d}") for i in range(200)] * 3
    model = languages.train(spark.createDataFrame(texts, "doc_id long, text string, lang string"))
    some = spark.createDataFrame(texts[150:153] + [(0, "ⴰⵣⵓⵍ", "")], "doc_id long, text string, lang string")
    found = [r[0].language for r in some.select(languages.identify(model, F.col("text"))).collect()]
    assert found[:3] == ["l150", "l151", "l152"] and found[3] != languages.UNDECIDED
