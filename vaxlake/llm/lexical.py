"""The best documents for each of many search texts, by weighted terms, found exactly with two trees.

Each task builds a tree over its documents and walks it together with a tree
over the search texts. A node holds, for every term, the largest value below
it, so a pair of nodes gives a bound on all scores between them. If that is
under the weakest score that any text of the node still needs, the whole batch
is passed over.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaxlake.session import new_run_dir

# Search texts are taken together until they have this many bytes; a block's terms fit in memory.
BLOCK_BYTES = 1 << 20
# Values in the table of documents and terms that a task holds at a time.
_TABLE_CELLS = 1 << 24
_SAMPLED = 64  # one in so many documents gives the first bounds
_LEAF_DOCS, _LEAF_TEXTS, _FANOUT = 16, 8, 8
_PIECE = 1 << 20

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII; A-Z are lower-cased.
_FOLD = bytes(c if c > 127 or chr(c).isdigit() or chr(c).islower() else c + 32 if chr(c).isupper() else 32 for c in range(256))


def _terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text in order, a piece of bounded length at a time."""
    at = 0
    while at < len(text):
        end = min(at + _PIECE, len(text))
        while end < len(text) and _FOLD[text[end]] != 32:
            end += 1
        yield text[at:end].translate(_FOLD).split()
        at = end


class Texts(NamedTuple):
    """Search texts with the weights of their terms, by similarity."""

    terms: list[np.ndarray]
    weights: np.ndarray  # of each term
    floors: np.ndarray  # the least score that each text still needs
    n_docs: int
    n_terms: int  # in all documents


def _vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Documents with a term: ``n``, all their terms, and the ``counts`` of those in the vocabulary."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch["text"]:
                seen: Counter = Counter()
                for piece in _terms(text.as_py() or b""):
                    seen.update(piece)
                found = [(known[term], n) for term, n in seen.items() if term in known]
                sizes.append(seen.total())
                terms.append([term for term, _ in found])
                counts.append([n for _, n in found])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int64()))], ["doc_id", "n", "terms", "counts"])

    return docs.mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<long>").where("n > 0")


class _Node(NamedTuple):
    """Texts ``first`` to ``last`` and the largest weight of each of their terms."""

    first: int
    last: int
    terms: np.ndarray
    weights: np.ndarray
    below: list


def _text_tree(texts: Texts) -> _Node:
    nodes = []
    for i in range(0, len(texts.terms), _LEAF_TEXTS):
        own = np.unique(np.concatenate(texts.terms[i:i + _LEAF_TEXTS]))
        nodes.append(_Node(i, min(i + _LEAF_TEXTS, len(texts.terms)), own, texts.weights[own], []))
    while len(nodes) > 1:
        runs = [nodes[i:i + _FANOUT] for i in range(0, len(nodes), _FANOUT)]
        nodes = []
        for run in runs:
            own = np.unique(np.concatenate([node.terms for node in run]))
            nodes.append(_Node(run[0].first, run[-1].last, own, texts.weights[own], run))
    return nodes[0]


class Search:
    """The best documents so far for each text, over documents that come in blocks."""

    def __init__(self, texts: Texts, k: int):
        self.texts, self.k, self.tree = texts, k, _text_tree(texts)
        self.floors = texts.floors.copy()
        none = np.zeros(0, np.int64)
        self.best = [(none, none, none) for _ in texts.terms]  # scores, whether the id is null, ids
        self.pairs = 0  # compared in full
        # Sums of whole numbers are exact in doubles up to 2^53.
        most = max((int(texts.weights[t].sum()) for t in texts.terms), default=0) * 1_000_000
        self.kind = np.float64 if most < 1 << 53 else np.int64

    def add(self, ids: np.ndarray, missing: np.ndarray, n: np.ndarray, owner: np.ndarray, terms: np.ndarray,
            counts: np.ndarray) -> None:
        """Take in documents; ``owner`` says which of them has a term and its count."""
        texts = self.texts
        m = 50 + 50 * n * texts.n_docs // texts.n_terms
        impact = 1_000_000_000 * counts // (1000 * counts + 20 * m[owner])
        # Documents that use the same common term most stand together, and those with few terms apart from those with many.
        common = np.lexsort((texts.weights[terms], -counts, owner))
        heads = np.flatnonzero(np.diff(owner[common], prepend=-1))
        top = np.full(len(ids), len(texts.weights))
        top[owner[common][heads]] = terms[common][heads]
        order = np.lexsort((np.bincount(owner, minlength=len(ids)), top))
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        table = np.zeros((len(texts.weights), len(ids)), np.float32)  # impacts are at most 10^6, so exact
        table[terms, place[owner]] = impact
        self.ids, self.missing = ids[order], missing[order]
        levels = [table]
        for width in [_LEAF_DOCS] + [_FANOUT] * 9:
            levels.append(np.maximum.reduceat(levels[-1], np.arange(0, levels[-1].shape[1], width), axis=1))
            if levels[-1].shape[1] == 1:
                break
        self._walk(self.tree, levels, len(levels) - 1, np.zeros(1, np.int64))

    def _walk(self, node: _Node, levels: list[np.ndarray], level: int, alive: np.ndarray) -> None:
        """Compare the texts of ``node`` with the documents below the nodes ``alive`` of a level."""
        bound = node.weights.astype(float) @ levels[level][node.terms[:, None], alive]
        alive = alive[bound * (1 + 1e-9) >= self.floors[node.first:node.last].min()]
        if not len(alive):
            return
        if level == 1 and not node.below:
            docs = (alive[:, None] * _LEAF_DOCS + np.arange(_LEAF_DOCS)).ravel()
            self._score(node, levels[0], docs[docs < levels[0].shape[1]])
            return
        if level > 1:
            alive = (alive[:, None] * _FANOUT + np.arange(_FANOUT)).ravel()
            alive = alive[alive < levels[level - 1].shape[1]]
        for below in node.below or [node]:
            self._walk(below, levels, max(level - 1, 1), alive)

    def _score(self, node: _Node, table: np.ndarray, docs: np.ndarray) -> None:
        weights = np.zeros((node.last - node.first, len(node.terms)), self.kind)
        for row, terms in zip(weights, self.texts.terms[node.first:node.last]):
            at = np.searchsorted(node.terms, terms)
            row[at] = node.weights[at]
        scores = (weights @ table[node.terms[:, None], docs].astype(self.kind)).astype(np.int64)
        self.pairs += scores.size
        enough = scores >= self.floors[node.first:node.last, None]
        for i in np.flatnonzero(enough.any(axis=1)):
            found, text = docs[enough[i]], node.first + i
            new = (scores[i, enough[i]], self.missing[found], self.ids[found])
            score, missing, ids = (np.concatenate(x) for x in zip(self.best[text], new))
            first = np.lexsort((ids, missing, -score))[:self.k]
            self.best[text] = score[first], missing[first], ids[first]
            if len(first) == self.k:
                self.floors[text] = max(self.floors[text], score[first[-1]])


def _search(vectors: DataFrame, texts: Texts, k: int) -> DataFrame:
    """For each task and text the best ``k`` documents: ``text`` (its number), ``doc_id`` and ``score``."""
    shared = vectors.sparkSession.sparkContext.broadcast(texts)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(shared.value, k)
        rows = max(_TABLE_CELLS // len(search.texts.weights), _LEAF_DOCS)
        for batch in batches:
            for start in range(0, len(batch), rows):
                part = batch.slice(start, rows)
                terms, counts = part["terms"], part["counts"]
                owner = np.repeat(np.arange(len(part)), terms.value_lengths().to_numpy())
                search.add(part["doc_id"].fill_null(0).to_numpy(), part["doc_id"].is_null().to_numpy(False).astype(np.int64),
                           part["n"].to_numpy(), owner, terms.flatten().to_numpy(), counts.flatten().to_numpy())
        for text, (scores, missing, ids) in enumerate(search.best):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ids), text, np.int32)), pa.array(ids, mask=missing.astype(bool)), pa.array(scores)],
                ["text", "doc_id", "score"])

    return vectors.mapInArrow(find, "text int, doc_id long, score long")


def _read_texts(items: list[tuple]) -> tuple[list[np.ndarray], dict[bytes, int]]:
    """The term numbers of each text, and the number of each term."""
    vocabulary: dict[bytes, int] = {}
    return [np.unique([vocabulary.setdefault(term, len(vocabulary)) for piece in _terms(text.encode()) for term in piece])
            .astype(np.int64) for _, text in items], vocabulary


def _rank_block(docs: DataFrame, items: list[tuple], item_type: str, k: int) -> DataFrame | None:
    spark = docs.sparkSession
    terms, vocabulary = _read_texts(items)
    if not vocabulary:
        return None
    path = f"{new_run_dir(spark, 'lexical')}/vectors"
    _vectors(docs, vocabulary).write.parquet(path)
    vectors = spark.read.parquet(path)
    n_docs, n_terms = vectors.agg(F.count("*"), F.sum("n")).first()
    if not n_docs:
        return None
    weights = np.full(len(vocabulary), math.floor(1000 * math.log(2 * n_docs + 2)))
    # One row for each term of this block at most.
    for term, df in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    # Texts that share their most frequent terms stand together.
    order = sorted(range(len(items)), key=lambda i: sorted(weights[terms[i]])[:4])
    order = [i for i in order if len(terms[i])]
    texts = Texts([terms[i] for i in order], weights, np.ones(len(order), np.int64), n_docs, n_terms)
    # The k-th best score in a part of the documents is one that the k-th best of all reaches.
    best = Window.partitionBy("text").orderBy(F.desc("score"))
    part = _search(vectors.where(F.pmod(F.xxhash64("doc_id", "n"), F.lit(_SAMPLED)) == 0), texts, k)
    for text, score in part.withColumn("rank", F.row_number().over(best)).where(F.col("rank") == k).select("text", "score").collect():
        texts.floors[text] = score
    names = spark.createDataFrame([(new, items[old][0]) for new, old in enumerate(order)], f"number int, item {item_type}")
    found = _search(vectors, texts, k).withColumn(
        "rank", F.row_number().over(Window.partitionBy("text").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))))
    return (found.where(F.col("rank") <= k).join(F.broadcast(names), F.col("text") == F.col("number"))
            .select("item", "rank", "doc_id", "score"))


def rank(docs: DataFrame, items: DataFrame, k: int = 50, text: str = "text", doc_id: str = "doc_id",
         item_id: str = "item_id") -> DataFrame:
    """The ``k`` best documents for each item: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    A term weighs more the fewer documents have it; its count in a document
    counts less the longer that is. Equal scores stand by ascending id, null
    last. Documents without a term of the item aren't returned, nor are items
    whose text is null or has no term. Repeated documents are ranked one by one;
    rows of ``items`` with the same id and text count once, and different texts
    under one id are ranked apart. ``doc_id`` must be a whole number.

    Items are searched for in blocks of bounded size, each over all documents.
    """
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    wanted = items.select(F.col(item_id).alias("item"), F.col(text).alias("text")).where("text is not null").distinct()
    item_type = wanted.schema["item"].dataType.simpleString()
    size = wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    found = docs.sparkSession.createDataFrame([], f"item {item_type}, rank int, doc_id long, score long")
    for block in range(blocks):
        own = wanted.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        ranked = _rank_block(source, [tuple(row) for row in own.collect()], item_type, k)
        found = found if ranked is None else found.unionByName(ranked)
    return found.withColumnRenamed("item", item_id)
