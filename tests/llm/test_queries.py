"""The production queries over the small tables, against plain Python."""

import os
import re
from collections import Counter, defaultdict
from zlib import crc32

import pytest

from vaxlake.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def documents(spark, folder):
    return spark.read.parquet(os.path.join(folder, "documents.parquet")).collect()


def same(found, wanted):
    missing = list((Counter(wanted) - Counter(map(tuple, found))).elements())
    assert len(found) == len(wanted) and not missing[:3]


def test_quality_counts(spark, folder):
    wanted = []
    for row in documents(spark, folder):
        text = row.text or ""
        words, seen, repeated = WORD.findall(text), Counter(), 0
        lines = [line for line in text.split("\n") if WORD.search(line)]
        windows = Counter(zip(words, words[1:], words[2:]))
        inside = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        for line in lines:
            repeated += seen[line] > 0
            seen[line] += 1
        wanted.append((row.doc_id, len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), repeated, len(inside),
                       len(words) < 50 or 100 * len(inside) > 50 * len(words)))
    found = queries.document_quality(spark, folder)
    same(found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed").collect(), wanted)
    assert found.where("kept and base_failed").isEmpty() and not found.where("kept").isEmpty()


def test_held_out_languages(spark, folder):
    found = defaultdict(list)
    for row in queries.document_languages(spark, folder).collect():
        found[row.doc_id].append(row)
    right = total = 0
    for row in documents(spark, folder):
        for got in found[row.doc_id]:
            assert got.held_out == (None if row.doc_id is None else crc32(str(row.doc_id).encode()) % 4 == 2)
            assert 0 <= got.score <= 1
            if got.held_out and row.lang and len(found[row.doc_id]) == 1 and re.search(r"[^\W\d_]", row.text or ""):
                total += 1
                right += got.lang_pred == row.lang
    assert total > 20 and right >= 0.9 * total


def test_mixed_sources(spark, folder):
    docs = documents(spark, folder)
    sizes, copies = defaultdict(int), Counter()
    for row in docs:
        sizes[row.source] += len(WORD.findall(row.text or ""))
        copies[row.source, row.doc_id] += 1
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: i % 3 + 1 for i, s in enumerate(order)}
    total, targets, open_ = sum(sizes.values()), {}, set(order)
    while open_:  # sources at their limit leave the rest to the others
        left = total - sum(targets.values())
        share = {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
        full = {s for s in open_ if share[s] > 3 * sizes[s]}
        targets |= {s: 3 * sizes[s] for s in full} if full else share
        open_ -= full if full else set(open_)
    found = queries.mixed_documents(spark, folder).collect()
    assert len(found) == len(docs)
    by_size = {s: n for s, n in sizes.items()}
    taken = defaultdict(int)
    for row in found:
        assert row.taken % row.size == 0 and row.taken <= 3 * row.size if row.size else row.taken == 0
        taken[row.source_size] += row.taken
        assert any(row.source_size == n and row.target == pytest.approx(targets[s]) for s, n in by_size.items())
    longest = max(row.size for row in found)
    for n, words in taken.items():
        wanted = sum(targets[s] for s, size in by_size.items() if size == n)
        assert abs(words - wanted) <= longest * sum(size == n for size in by_size.values())


def test_license_phrases(spark, folder):
    wanted = []
    for row in documents(spark, folder):
        words = PLAIN_WORD.findall((row.text or "").translate(LOWER))
        at = sorted((i, label) for phrase, label in PHRASES.items() for i in range(len(words))
                    if words[i:i + len(phrase.split())] == phrase.split())
        wanted.append((row.doc_id, len(words), len(at), at[0][0] if at else None, at[-1][0] if at else None, ",".join(sorted({x for _, x in at}))))
    found = queries.document_licenses(spark, folder)
    same(found.select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels").collect(), wanted)
    assert all(set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in found.collect())
