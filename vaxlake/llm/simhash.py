"""Near-duplicate texts by SimHash, with an exact comparison of fingerprints in tiles.

A fingerprint's four quarters have population counts; fingerprints with the
same four counts form a tile. Two fingerprints can't be closer than their
counts are, so only tiles whose counts differ by the radius or less in total
are compared, and those in full, by exclusive or and bit counts in numpy.
Equal texts share one fingerprint and are compared once. A pair of tiles
returns links that connect its groups, never all pairs of a group.

The share of tile pairs that are compared doesn't depend on the corpus, so
the comparisons grow with the square of its distinct fingerprints: about
1e-9 seconds for each hundredth of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaxlake.llm.text import fresh
from vaxlake.llm.tiles import connect
from vaxlake.operators.graph import component_labels
from vaxlake.session import checkpointed

SHINGLE_WORDS = 3
RADIUS = 2
# Larger tiles are cut into parts of about this many fingerprints.
TILE_ROWS = 4096


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the word shingles of ``text``, repeats included; 0 without words.

    A-Z count as a-z, words end at ASCII white space, and a text with fewer
    words than a shingle is one shingle. A bit is set if over half of the
    shingles' XXH64 hashes (seed 42) have it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) > shingle_words \
        else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64)
    counts = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """``fingerprint`` of a text column as a long with the same bits."""
    @F.arrow_udf("long")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = np.fromiter((fingerprint(x.as_py(), shingle_words) for x in texts), np.uint64, len(texts))
            yield pa.array(found.view(np.int64))

    return of(text)


def _tile(bits: Column) -> Column:
    """The population counts of a fingerprint's quarters, as one number with five bits for each."""
    counts = [F.bit_count(F.shiftrightunsigned(bits, 16 * i).bitwiseAND(F.lit(0xFFFF))) + 4 for i in range(4)]
    return counts[0] + counts[1] * 32 + counts[2] * 1024 + counts[3] * 32768


def _links(a: np.ndarray, b: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that connect whatever is within ``radius`` between ``a`` and ``b``: at most one for each element."""
    near = np.empty((len(a), len(b)), bool)
    for i in range(0, len(a), 64):
        near[i:i + 64] = np.bitwise_count(a[i:i + 64, None] ^ b[None, :]) <= radius
    rows, columns = near.any(axis=1), near.any(axis=0)
    near, a, b = near[rows][:, columns], a[rows], b[columns]
    if not len(a):
        return a, b
    left, right = connect(near)
    return np.concatenate([a, b]), np.concatenate([a[left], a[right]])


def near_links(prints: DataFrame, radius: int = RADIUS, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links ``src``, ``dst`` that connect all values of ``prints.bits`` at ``radius`` or fewer differing bits."""
    if not 0 <= radius <= 4:
        raise ValueError("the radius can be 0 to 4 bits")
    prints = checkpointed(prints.select("bits").distinct().withColumn("tile", _tile(F.col("bits"))))
    parts = prints.groupBy("tile").agg(F.ceil(F.count("*") / tile_rows).alias("parts"))
    tiles = checkpointed(
        prints.join(parts, "tile").withColumn("part", F.pmod(F.xxhash64("bits"), "parts"))
        .groupBy("tile", "part").agg(F.collect_list("bits").alias("bits")))
    # Differences between the counts of two tiles that may hold near values; one of each opposite pair.
    steps = [sum(x * 32 ** i for i, x in enumerate(d))
             for d in product(range(-radius, radius + 1), repeat=4) if sum(map(abs, d)) <= radius]
    other = tiles.select("tile", F.col("part").alias("other_part"), F.col("bits").alias("others"))
    pairs = (
        tiles.withColumn("step", F.explode(F.array(*(F.lit(x) for x in steps if x >= 0))))
        .withColumn("tile", F.col("tile") + F.col("step")).join(other, "tile")
        .where("step > 0 or part <= other_part").select("bits", "others"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in zip(batch["bits"], batch["others"]):
                src, dst = _links(*(x.values.to_numpy().view(np.uint64) for x in (a, b)), radius)
                keep = src != dst
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x[keep].view(np.int64)) for x in (src, dst)], ["src", "dst"])

    # Pairs are dealt out evenly: tiles in the middle of the range hold most of them.
    return pairs.repartition(pairs.sparkSession.sparkContext.defaultParallelism * 4).mapInArrow(compare, "src long, dst long")


def _grouped(firsts: DataFrame, radius: int) -> DataFrame:
    """``firsts`` with the ``label`` of the component that each of its ``bits`` belongs to."""
    firsts = checkpointed(firsts)
    labels = component_labels(near_links(firsts, radius))
    return checkpointed(firsts.join(labels.withColumnRenamed("node", "bits"), "bits", "left").withColumn(
        "label", F.coalesce("label", "bits")))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row of ``docs``.

    Rows are linked if their fingerprints differ in ``radius`` or fewer bits;
    a component's id is the smallest document id that links reach. Null,
    empty and blank texts have fingerprint zero and are linked like others.
    """
    prints = checkpointed(docs.select(F.col(doc_id).alias("doc_id"), fingerprints(F.col(text), shingle_words).alias("bits")))
    grouped = _grouped(prints.groupBy("bits").agg(F.min("doc_id").alias("first")), radius)
    smallest = grouped.groupBy("label").agg(F.min("first").alias("component_id"))
    known = checkpointed(grouped.join(smallest, "label").select("bits", "component_id"))
    return prints.join(known, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: that with the smallest id, then text hash.

    A row without an id stays if no row with one is near it, and different texts
    that share an id are told apart. Of rows with equal id and text one stays.
    """
    (key,) = fresh(docs, "row_hash")
    docs = docs.withColumn(key, F.xxhash64(F.col(doc_id), F.col(text)))
    place = F.struct(F.col(doc_id).isNull().alias("no_id"), F.col(doc_id).alias("id"), F.col(key).alias("key"))
    prints = docs.select(place.alias("place"), fingerprints(F.col(text), shingle_words).alias("bits"))
    grouped = _grouped(prints.groupBy("bits").agg(F.min("place").alias("first")), radius)
    kept = grouped.groupBy("label").agg(F.min("first").alias("first")).select(F.col("first.key").alias(key))
    return docs.join(kept, key, "left_semi").dropDuplicates([key]).drop(key)
