"""The dataset manifest against a tree built in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from vaxlake.llm import merkle


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(digests):
    """The root over ``digests``, and for each the text left and right of it on every level."""
    places, paths, nodes = list(range(len(digests))), [[] for _ in digests], list(digests)
    while len(nodes) > 1:
        for path, i in zip(paths, range(len(places))):
            start, own = places[i] // 16 * 16, places[i] % 16
            path.append(("".join(nodes[start:start + own]), "".join(nodes[start + own + 1:start + 16])))
            places[i] //= 16
        nodes = [sha("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0], paths


def plain_manifest(rows):
    def leaf(row):
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))

    def first_null(value):
        return value is not None, value if value is not None else 0

    sources = sorted({row[1] for row in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        own = sorted(((first_null(r[0]), leaf(r)) for r in rows if r[1] == source))
        trees.append((own, *plain_tree([digest for _, digest in own])))
    root, above = plain_tree([subroot for _, subroot, _ in trees])
    return sorted((str(key), digest, subroot, root, tuple(path + rest)) for (own, subroot, paths), rest in zip(trees, above)
                  for ((_, key), digest), path in zip(own, paths))


# Made up for the test: one large source, a null one, a lone row, repeated rows, a null id, odd characters.
ROWS = [(i, "web", f"text {i}" * (i % 5)) for i in range(300)] + [(i, f"s{i}", "x") for i in range(20)]
ROWS += [(7, None, None), (8, None, "ñ€"), (8, None, "ñ€"), (8, None, "other"), (None, "web", "no id"), (5, "", "")]


@pytest.mark.parametrize("rows", [ROWS, ROWS[:17], ROWS[:1], ROWS[300:317]])
def test_manifest_matches_a_plain_tree(spark, rows):
    docs = spark.createDataFrame([(*row, "a", 1) for row in rows], "doc_id long, source string, text string, root string, tree int")
    found = merkle.manifest(docs, merkle.leaf(F.col("doc_id"), F.col("source"), F.col("text")), keep=["tree"])
    got = [(str(r.doc_id if r.doc_id is not None else 0), r.leaf, r.subroot, r.root, tuple((s.left, s.right) for s in r.path))
           for r in found.collect()]
    assert sorted(got) == plain_manifest(rows)


def test_changed_rows_are_found(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, source string, text string").withColumn("key", F.concat("text", F.lit("!")))
    columns = [F.col("doc_id"), F.col("source")]
    docs = docs.withColumn("claimed", merkle.leaf(*columns, F.when(F.col("doc_id") % 3 == 0, F.col("key")).otherwise(F.col("text"))))
    found = merkle.manifest(docs, merkle.leaf(*columns, F.col("text")), keep=["claimed", "key"])
    checked = merkle.verify(found, F.col("claimed")).collect()
    assert len(checked) == len(ROWS)
    assert all(r.verified == (r.doc_id is None or r.doc_id % 3 != 0 or r.key is None) for r in checked)


def test_no_rows_give_no_manifest(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert merkle.manifest(docs, merkle.leaf(F.col("text"))).count() == 0
