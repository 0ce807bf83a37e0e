"""A Merkle manifest of a dataset: one digest for all of it, and a short proof for each row.

The rows of each source form a tree in which up to ``FANOUT`` neighbours share
a parent; the roots of the sources form another one below the dataset's root.
Conditional aggregates spread the children of a parent into one column for each
slot. Their concatenation gives the parent's digest; leaving out a child's own
slot gives its siblings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaxlake.session import new_run_dir

FANOUT = 16
_SLOTS = [f"slot_{i}" for i in range(FANOUT)]
_STEPS = "array<struct<left:string,right:string>>"


def leaf(*values: Column) -> Column:
    """Lowercase hex SHA-256 of ``values``: each is ``-`` if null, else its UTF-8 length, ``:`` and its text."""
    parts = [F.coalesce(F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")), F.lit("-"))
             for v in values]
    return F.sha2(F.concat(*parts), 256)


def fold(digest: Column, path: Column) -> Column:
    """The root that a leaf's ``digest`` leads to, given the siblings on its ``path``."""
    return F.aggregate(path, digest, lambda below, step: F.sha2(F.concat(step.left, below, step.right), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 of all siblings on ``path``, from the leaf to the root and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step.left, step.right)), ""), 256)


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _numbered(leaves: DataFrame, folder: str) -> DataFrame:
    """``leaves`` with their ``place`` within their ``tree`` from 0, and the tree's ``size``.

    Rows are sorted in ranges, so that a tree with most of the rows spreads over
    many tasks. What is counted for each range and tree gives the places before it.
    """
    order = ["tree", "key", "digest"]
    rows = leaves.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = _stored(rows.withColumn("at", F.monotonically_increasing_id()), f"{folder}/leaves")
    rows = rows.withColumn("part", F.shiftright("at", 33))
    tree = Window.partitionBy("tree")
    runs = rows.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    runs = runs.select(
        F.col("tree").alias("t"), F.col("part").alias("p"), F.sum("n").over(tree).alias("size"),
        (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"))
    return (rows.join(runs, _same(F.col("tree"), F.col("t")) & (F.col("part") == F.col("p")))
            .withColumn("place", F.col("at") + F.col("shift")).drop("t", "p", "part", "at", "shift", "key"))


def _levels(leaves: DataFrame, folder: str) -> list[DataFrame]:
    """The parents of each level, from the leaves up, until every tree has one node."""
    most = leaves.agg(F.max("size")).first()[0] or 0
    levels, nodes = [], leaves
    while most > 1:
        slots = [F.max(F.when(F.col("place") % FANOUT == i, F.col("digest"))).alias(s) for i, s in enumerate(_SLOTS)]
        up = F.floor(F.col("place") / FANOUT)
        parents = (nodes.where("size > 1").groupBy("tree", up.alias("place"))
                   .agg(F.ceil(F.max("size") / FANOUT).alias("size"), *slots)
                   .withColumn("digest", F.sha2(F.concat_ws("", *_SLOTS), 256)))
        nodes = _stored(parents, f"{folder}/level_{len(levels) + 1}")
        levels.append(nodes)
        most = -(-most // FANOUT)
    return levels


def _tops(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """The one node that is left of each tree."""
    tops = leaves.where("size = 1").select("tree", "digest")
    for level in levels:
        tops = tops.unionByName(level.where("size = 1").select("tree", "digest"))
    return tops


def _with_paths(nodes: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """``nodes`` with the siblings of each and of its ancestors, up to the top of its tree."""
    none = F.array().cast(_STEPS)
    if not levels:
        return nodes.withColumn("path", none)
    above = _with_paths(levels[0], levels[1:]).select(
        F.col("tree").alias("t"), F.col("place").alias("p"), F.array(*_SLOTS).alias("slots"), F.col("path").alias("rest"))
    own = (F.col("place") % FANOUT).cast("int")
    found = nodes.join(above, _same(F.col("tree"), F.col("t")) & (F.floor(F.col("place") / FANOUT) == F.col("p")), "left")
    step = F.struct(F.array_join(F.slice("slots", 1, own), "").alias("left"),
                    F.array_join(F.slice("slots", own + 2, FANOUT), "").alias("right"))
    path = F.when(F.col("p").isNull(), none).otherwise(F.concat(F.array(step), "rest"))
    return found.withColumn("path", path).drop("t", "p", "slots", "rest")


def manifest(rows: DataFrame, digest: Column, source: str = "source", key: str = "doc_id",
             keep: Sequence[str] = ()) -> DataFrame:
    """The Merkle tree over ``rows``, seen from each of them.

    ``digest`` is a row's leaf, as ``leaf`` makes it. The leaves of a source stand
    by ascending ``key``, null first, and equal keys by digest; sources stand by
    their name, null first. A null source is one of its own.

    Returns one row for each given one, repeats included: ``key``, ``keep``,
    ``leaf``, ``subroot`` (of its source), ``root`` and ``path``, the siblings on
    the way to the root. No rows give none. Other columns don't matter.
    """
    folder = new_run_dir(rows.sparkSession, "merkle")
    kept = F.struct(F.col(key).alias("key"), *[F.col(name).alias(f"keep_{i}") for i, name in enumerate(keep)])
    leaves = rows.select(F.col(source).alias("tree"), F.col(key).alias("key"), digest.alias("digest"), kept.alias("kept"))
    leaves = _numbered(leaves, f"{folder}/rows")
    levels = _levels(leaves, f"{folder}/rows")

    sources = _tops(leaves, levels).select(F.lit(0).alias("tree"), F.col("tree").alias("key"), "digest", F.col("tree").alias("source"))
    sources = _numbered(sources, f"{folder}/sources")
    source_levels = _levels(sources, f"{folder}/sources")
    root = _tops(sources, source_levels).select(F.col("tree").alias("t"), F.col("digest").alias("root"))
    sources = _with_paths(sources, source_levels).join(root, F.col("tree") == F.col("t")).select(
        "source", F.col("digest").alias("subroot"), "root", F.col("path").alias("rest"))

    found = _with_paths(leaves, levels).join(sources, _same(F.col("tree"), F.col("source")))
    return found.select(F.col("kept.key").alias(key), *[F.col(f"kept.keep_{i}").alias(name) for i, name in enumerate(keep)], F.col("digest").alias("leaf"),
                        "subroot", "root", F.concat("path", "rest").alias("path"))


def verify(found: DataFrame, claimed: Column) -> DataFrame:
    """``found``, a manifest, with the root that the ``claimed`` leaf of each row leads to, and whether it is the right one."""
    folded = found.withColumn("folded_root", fold(claimed, F.col("path")))
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))
