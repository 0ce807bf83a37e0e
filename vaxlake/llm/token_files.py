"""Counts documents and tokens of flat token files that have no index.

Such a file is one long array of token ids, in which an end-of-document id
closes each document. Spark hands out the files in blocks, and each block is
searched for that id at once. A document that reaches over blocks is put
together by a running total over the blocks of its file.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_TOKENS = 1 << 21


def write_token_files(tokens: DataFrame, path: str, end_id: int, width: int = 2) -> None:
    """Write the binary column ``tokens``, little-endian ids of ``width`` bytes, as flat files under ``path``.

    Each row becomes one document, closed by ``end_id``, in the order of the
    DataFrame. Null counts as a document without tokens.
    """
    # The text writer puts a string's bytes out as they are, and its line separator after each row.
    end = end_id.to_bytes(width, "little").decode("latin-1")
    rows = tokens.select(F.coalesce(F.col("tokens"), F.lit(b"")).cast("string").alias("value"))
    rows.write.option("encoding", "ISO-8859-1").option("lineSep", end).text(path)


def document_lengths(spark: SparkSession, path: str, end_id: int, width: int = 2,
                     block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """``file``, ``first_token`` (its place in the file) and ``n_tokens`` of every document, without its end id.

    Tokens after a file's last end id are a document too; an empty file has
    none. One executor core reads a file whole before it is cut into blocks, so
    files should have some hundred megabytes at most. Fails on a file whose
    length ``width`` doesn't divide.
    """
    kind = np.dtype(f"<u{width}")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = []
            for block, tokens, content in zip(*(batch[c] for c in ("block", "tokens", "content"))):
                ids = np.frombuffer(content.as_buffer(), kind)
                first = block.as_py() * block_tokens
                found = first + np.flatnonzero(ids == end_id)
                if first + len(ids) == tokens.as_py() and ids[-1] != end_id:
                    found = np.append(found, tokens.as_py())
                ends.append(found)
            yield pa.RecordBatch.from_arrays([batch["file"], batch["block"], pa.array(ends, pa.list_(pa.int64()))],
                                             ["file", "block", "ends"])

    size = block_tokens * width
    blocks = spark.read.format("binaryFile").load(path).where("length > 0").select(
        F.col("path").alias("file"), F.expr(
            f"if(length % {width} = 0, length div {width}, "
            "raise_error(concat('not a whole number of tokens: ', path)))").alias("tokens"),
        F.posexplode(F.expr(f"transform(sequence(0L, (length - 1) div {size}), "
                            f"i -> substring(content, cast(i * {size} + 1 as int), {size}))")).alias("block", "content"))
    found = blocks.mapInArrow(search, "file string, block int, ends array<long>")
    # A block's first document began after the last end in any block before it.
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    found = found.withColumn("before", F.coalesce(F.max(F.get("ends", F.size("ends") - 1)).over(earlier), F.lit(-1)))
    return found.select("file", F.explode(F.expr(
        "transform(ends, (e, i) -> struct(coalesce(get(ends, i - 1), before) + 1 as first_token, "
        "e - coalesce(get(ends, i - 1), before) - 1 as n_tokens))")).alias("d")).select("file", "d.*")
