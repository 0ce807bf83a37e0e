"""Ranked search against a plain inverted index, over small texts made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from vaxlake.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def plain_rank(docs, items, k):
    counted = [(i, Counter(terms(text))) for i, text in docs if terms(text)]
    n_docs, total = len(counted), sum(c.total() for _, c in counted)
    df = Counter(term for _, c in counted for term in c)
    ranked = []
    for item, text in {x for x in items if x[1] is not None}:
        scores = []
        for doc, counts in counted:
            m = 50 + 50 * counts.total() * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 20 * m))
                        for t in set(terms(text)) if t in counts)
            scores += [(-score, doc is None, doc or 0)] if score > 0 else []
        ranked += [(item, at + 1, None if missing else doc, -score) for at, (score, missing, doc) in enumerate(sorted(scores)[:k])]
    return sorted(ranked, key=str)


def corpus(seed, n):
    rng = random.Random(seed)
    words = [f"{a}{b}" for a in ("Ab", "cé", "d1", "日", "x") for b in range(12)]

    def text():
        return rng.choice([" ", "-", "\n", "'"]).join(rng.choices(words, weights=range(1, 61), k=rng.choice([0, 1, 4, 30, 90])))

    docs = [(i, text()) for i in range(n)]
    docs += [(3, docs[3][1]), (None, docs[5][1]), (n, None), (n + 1, "?!"), (n + 2, "ab1 " * 50_000)]
    items = [(i, text()) for i in range(40)] + [(1, "ab1 cé2"), (None, "d11"), (50, None), (51, ""), (52, "unheard"), (0, "ab1"), (0, "ab1")]
    return docs, items


@pytest.mark.parametrize("block_bytes, cells", [(1 << 20, 1 << 24), (700, 2000)])
def test_ranking_matches_a_plain_index(spark, monkeypatch, block_bytes, cells):
    monkeypatch.setattr(lexical, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(lexical, "_TABLE_CELLS", cells)
    docs, items = corpus(1, 400)
    got = lexical.rank(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                       spark.createDataFrame(items, "item_id long, text string"), k=7)
    assert sorted((tuple(r) for r in got.collect()), key=str) == plain_rank(docs, items, 7)


def test_batches_that_cannot_win_are_passed_over():
    import numpy as np

    # Two made-up topics that share no term: documents of one can't help texts of the other.
    texts = lexical.Texts([np.array([t, 2 + t]) for t in (0, 1) for _ in range(8)], np.full(4, 100), np.full(16, 1), 256, 512)
    search = lexical.Search(texts, 5)
    topic = np.arange(256) % 2
    search.add(np.arange(256), np.zeros(256, np.int64), np.full(256, 2), np.repeat(np.arange(256), 2),
               np.column_stack([topic, topic + 2]).ravel(), np.ones(512, np.int64))
    assert search.pairs <= 16 * 256 / 2
    assert [list(ids) for _, _, ids in search.best] == [[0, 2, 4, 6, 8]] * 8 + [[1, 3, 5, 7, 9]] * 8


def test_empty_tables_give_no_ranks(spark):
    docs, items = corpus(2, 6)
    docs, items = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert lexical.rank(docs.limit(0), items).count() == 0
    assert lexical.rank(docs, items.limit(0)).count() == 0
