"""Near-duplicate embeddings by counting collisions of one-dimensional projections.

Vectors are projected on many random directions, and each projection is
sorted. Around each vector a window is laid on every projection; the vectors
that fall into enough of its windows are checked exactly. How many are enough
follows from the recall that pairs at the threshold should have.

Vectors of one label are dealt into tiles of bounded size, and a task takes a
pair of tiles, so that a hot label spreads out. Equal vectors are compared
once. A task returns link counts and one connecting link for each vector,
never all pairs of a group. The work grows with the square of the different
vectors of a label.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb, erf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaxlake.llm.tiles import connect
from vaxlake.operators.graph import component_labels
from vaxlake.session import checkpointed

COSINE = 0.93
PROJECTIONS = 32
# Half a window, in distances between two unit vectors at the threshold.
WINDOW = 1.5
RECALL = 0.9999
TILE_ROWS = 2048


def collisions_needed(projections: int = PROJECTIONS, window: float = WINDOW, recall: float = RECALL) -> int:
    """The largest count that pairs at the threshold reach with probability ``recall``.

    Their difference on a random direction is normal, so each window catches
    them with one known probability and the count is binomial.
    """
    hit, reached = erf(window / sqrt(2)), 0.0
    for count in range(projections, 0, -1):
        reached += comb(projections, count) * hit ** count * (1 - hit) ** (projections - count)
        if reached >= recall:
            return count
    return 0


def _collisions(queries: np.ndarray, others: np.ndarray, half: float) -> np.ndarray:
    """How many windows around each query hold each of the others; both have a column for each projection."""
    counts = np.zeros((len(queries), len(others)), np.uint8)
    for q, o in zip(queries.T, others.T):
        order = np.argsort(o)
        place = np.empty(len(o), np.int16)
        place[order] = np.arange(len(o))
        low, high = (np.searchsorted(o[order], q + x, side).astype(np.int16) for x, side in ((-half, "left"), (half, "right")))
        counts += (place >= low[:, None]) & (place < high[:, None])
    return counts


def near_pairs(a: np.ndarray, b: np.ndarray, cosine: float = COSINE, projections: int = PROJECTIONS,
               window: float = WINDOW, recall: float = RECALL, seed: int = 0) -> np.ndarray:
    """Marks the pairs of rows of ``a`` and ``b``, unit vectors in double precision, with ``cosine`` or more."""
    directions = np.random.default_rng(seed).standard_normal((a.shape[1], projections))
    counts = _collisions(a @ directions, b @ directions, window * sqrt(max(2 - 2 * cosine, 0)))
    likely = counts >= collisions_needed(projections, window, recall)
    for i in range(0, len(a), 256):
        part = likely[i:i + 256]
        rows, columns = np.flatnonzero(part.any(axis=1)), np.flatnonzero(part.any(axis=0))
        part[np.ix_(rows, columns)] &= a[i + rows] @ b[columns].T >= cosine
    return likely


def _unit(vectors: pa.Scalar, count: int) -> np.ndarray:
    flat = vectors.values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(count, -1)
    flat /= np.abs(flat).max(axis=1)[:, None]  # so that squares neither overflow nor vanish
    return flat / np.linalg.norm(flat, axis=1)[:, None]


def near_duplicates(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label",
                    cosine: float = COSINE, tile_rows: int = TILE_ROWS) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors``.

    Two vectors are linked if they have the same label and length and a cosine
    of ``cosine`` or more. A component's id is the smallest id that links reach,
    and ``kept`` marks its row. A vector links with nothing if its label is null
    or if it is null, empty or zero or holds a null, infinite or undefined value.
    A tile takes 32,767 rows at most.
    """
    if tile_rows > np.iinfo(np.int16).max:
        raise ValueError(f"tile_rows is {tile_rows}; places within a tile are 16-bit numbers")
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(label).alias("label"), F.col(embedding).alias("v"))
    usable = F.coalesce(
        F.col("label").isNotNull() & F.exists("v", lambda x: x != 0)
        & F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))
    rows = checkpointed(rows.withColumn("usable", usable))
    # The joins with checkpointed tables have an exchange on both sides, so a hot vector can be split.
    classes = checkpointed(rows.where("usable").groupBy("label", "v").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies")).withColumn("length", F.size("v")))
    parts = classes.groupBy("label", "length").agg(F.ceil(F.count("*") / tile_rows).alias("parts"))
    tiles = checkpointed(
        classes.join(parts, ["label", "length"]).withColumn("part", F.pmod(F.xxhash64("first"), "parts"))
        .groupBy("label", "length", "part", "parts")
        .agg(F.collect_list(F.struct("first", "copies", "v")).alias("x"))
        .select("label", "length", "part", "parts", "x.first", "x.copies", "x.v"))
    other = tiles.select("label", "length", F.col("part").alias("other_part"),
                         *(F.col(c).alias(f"other_{c}") for c in ("first", "copies", "v")))
    pairs = tiles.join(other, ["label", "length"]).where("part <= other_part").select(
        "first", "copies", "v", "other_first", "other_copies", "other_v", (F.col("part") == F.col("other_part")).alias("same"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                ids, copies, v, other_ids, other_copies, other_v, same = (column[i] for column in batch)
                ids, copies, other_ids, other_copies = (
                    x.values.to_numpy() for x in (ids, copies, other_ids, other_copies))
                near = near_pairs(_unit(v, len(ids)), _unit(other_v, len(other_ids)), cosine)
                if same.as_py():
                    near = near | near.T
                    np.fill_diagonal(near, False)
                a, b = near.any(axis=1), near.any(axis=0)
                if not a.any():
                    continue
                near, ids, other_ids = near[a][:, b], ids[a], other_ids[b]
                # Rows and columns of one tile are the same vectors.
                rows, columns = connect(near | np.eye(len(near), dtype=bool) if same.as_py() else near)
                found = [(ids, near @ other_copies[b], ids[rows])]
                if not same.as_py():
                    found.append((other_ids, copies[a] @ near, ids[columns]))
                for part in found:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in part], ["node", "links", "near"])

    tasks = vectors.sparkSession.sparkContext.defaultParallelism * 4
    links = checkpointed(pairs.repartition(tasks).mapInArrow(compare, "node long, links long, near long"))
    labels = component_labels(links.select(F.col("node").alias("src"), F.col("near").alias("dst")))
    known = checkpointed(
        classes.select("label", "v", F.col("first").alias("node"), "copies")
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(labels.select("node", F.col("label").alias("component")), "node", "left")
        .select("label", "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "node").alias("component_id")))
    linked = rows.where("usable").join(known, ["label", "v"]).select("vec_id", "n_links", "component_id")
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
