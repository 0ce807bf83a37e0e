"""Language identification of whole texts, and of the spans of mixed ones.

A model of character trigrams is counted by Spark over labelled texts. Each
word is scored by it; a word's script first rules out languages that aren't
written in it. Viterbi then finds the best sequence of languages, paying a
penalty for every switch, so that single odd words don't break up a text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SWITCH_PENALTY = 12.0
SAMPLE_DOCS = 20_000
BUCKETS = 1 << 16
UNDECIDED = "und"

# First code point of each run of one script up to the next; 0 is anything else.
LATIN, GREEK, CYRILLIC, HEBREW, ARABIC, INDIC, THAI, HANGUL, KANA, HAN = range(1, 11)
SCRIPTS = (
    (0x0000, LATIN), (0x0250, 0), (0x0370, GREEK), (0x0400, CYRILLIC), (0x0530, 0), (0x0590, HEBREW),
    (0x0600, ARABIC), (0x0780, 0), (0x0900, INDIC), (0x0E00, THAI), (0x0E80, 0), (0x1100, HANGUL), (0x1200, 0),
    (0x1E00, LATIN), (0x1F00, GREEK), (0x2000, 0), (0x3040, KANA), (0x3100, 0), (0x3400, HAN), (0xA000, 0),
    (0xAC00, HANGUL), (0xD7B0, 0), (0xF900, HAN), (0xFB00, 0),
)
_STARTS, _NAMES = (np.array(x) for x in zip(*SCRIPTS))
_SCRIPT_OF = np.repeat(_NAMES, np.diff([*_STARTS, 0x10000])).astype(np.uint8)
_LETTER = re.compile(r"[^\W\d_]")
# Texts are scored together until they have this many characters.
_BLOCK_CHARS = 1 << 22


class Model(NamedTuple):
    """Log probabilities of trigram buckets, and the scripts that each language uses."""

    languages: list[str]
    scores: np.ndarray  # BUCKETS x languages
    scripts: np.ndarray  # scripts x languages


class Words(NamedTuple):
    """The words of some texts, end to end."""

    buckets: np.ndarray  # one for each character
    starts: np.ndarray  # of each word, among the characters
    scripts: np.ndarray  # of each word
    sizes: np.ndarray  # words in each text


def _words(texts: list[str]) -> Words:
    """Runs of letters, with the hash of each character and its two neighbours; digits and signs part words."""
    joined = "".join(f"\n{t}\n" for t in texts).lower()
    if len(joined) != sum(map(len, texts)) + 2 * len(texts):  # a few letters change length in lower case
        texts = [t.lower() for t in texts]
        joined = "".join(f"\n{t}\n" for t in texts)
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    # Beyond ASCII all but punctuation and signs; between those stand Glagolitic, Coptic, Georgian, Tifinagh and Ethiopic.
    letter = (points >= 0x61) & (points <= 0x7A) | (points >= 0xAA) & (
        (points < 0x2000) | (points >= 0x2C00) & (points < 0x2E00) | (points >= 0x3040))
    shown = np.where(letter, points, 32)
    mixed = np.zeros(len(points), np.uint32)
    mixed[1:-1] = shown[:-2] * 0x9E3779B1 ^ shown[1:-1] * 0x85EBCA6B ^ shown[2:] * 0xC2B2AE35
    starts = np.flatnonzero(letter[1:] & ~letter[:-1]) + 1
    script = _SCRIPT_OF[np.minimum(points, 0xFFFF)] * letter
    text_starts = np.cumsum([0, *(len(t) + 2 for t in texts)])
    return Words(np.where(letter, (mixed ^ mixed >> 16) % BUCKETS, BUCKETS), starts,
                 np.maximum.reduceat(script, starts) if len(starts) else script[:0],
                 np.diff(np.searchsorted(starts, text_starts)))


def _blocks(texts: list[str]) -> Iterator[list[str]]:
    block, chars = [], 0
    for text in texts:
        block.append(text)
        chars += len(text)
        if chars >= _BLOCK_CHARS:
            yield block
            block, chars = [], 0
    if block:
        yield block


def train(docs: DataFrame, text: str = "text", language: str = "lang", doc_id: str = "doc_id",
          sample_docs: int = SAMPLE_DOCS) -> Model:
    """A model from about ``sample_docs`` of the rows of ``docs`` with a text and a language.

    Each language gets an equal part, spread evenly by id hash. One with fewer
    rows gives all of them and leaves the rest of its part to the others.
    """
    known = docs.where(F.col(text).isNotNull() & F.col(language).isNotNull())
    sizes = sorted((n, name) for name, n in known.groupBy(language).count().collect())
    left, share = sample_docs, F.lit(1.0)
    for i, (n, name) in enumerate(sizes):
        part = max(left / (len(sizes) - i), 1)
        if n > part:
            share = F.when(F.col(language).isin([name for _, name in sizes[:i]]), 1.0)
            for size, other in sizes[i:]:
                share = share.when(F.col(language) == other, part / size)
            break
        left -= n
    sample = known.where(F.pmod(F.xxhash64(F.col(doc_id)), F.lit(1_000_000)) < share * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            rows = pd.DataFrame({"text": batch[0].to_pylist(), "language": batch[1].to_pylist()})
            for name, texts in rows.groupby("language")["text"]:
                total = totals.setdefault(name, np.zeros(BUCKETS + len(_NAMES), np.int64))
                for block in _blocks(list(texts)):
                    words = _words(block)
                    total[:BUCKETS] += np.bincount(words.buckets, minlength=BUCKETS)[:BUCKETS]
                    total[BUCKETS:] += np.bincount(words.scripts, minlength=len(_NAMES))
        for name, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at)), pa.array(at), pa.array(total[at])],
                                             ["language", "bucket", "n"])

    # At most BUCKETS rows for each language come back, whatever the size of the sample.
    counts = (sample.select(F.col(text).alias("text"), F.col(language).alias("language"))
              .mapInArrow(count, "language string, bucket long, n long")
              .groupBy("language", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["language"].unique())
    table = np.zeros((BUCKETS + len(_NAMES), len(languages)))
    table[counts["bucket"], np.searchsorted(languages, counts["language"])] = counts["n"]
    seen = table[:BUCKETS]
    scores = np.log((seen + 0.5) / (seen.sum(axis=0) + 0.5 * BUCKETS)) if languages else seen
    scripts = table[BUCKETS:] >= 0.01 * table[BUCKETS:].sum(axis=0)
    return Model(languages, np.vstack([scores, np.zeros(len(languages))]).astype(np.float32), scripts)


def label_words(model: Model, texts: list[str], penalty: float = SWITCH_PENALTY) -> list[np.ndarray]:
    """For each text the number of the best language of each of its words."""
    words = _words(texts)
    if not len(words.starts) or not model.languages:
        return [np.zeros(0, np.int16) for _ in texts]
    score = np.add.reduceat(model.scores[words.buckets], words.starts, axis=0)
    allowed = model.scripts[words.scripts]
    score -= 1e4 * (~allowed & allowed.any(axis=1)[:, None])
    # All texts step through their words together, the longest ones last to end.
    order = np.argsort(-words.sizes, kind="stable")
    first = (np.cumsum(words.sizes) - words.sizes)[order]
    active = np.searchsorted(-words.sizes[order], -np.arange(words.sizes.max()), side="left")
    best = np.zeros((len(texts), len(model.languages)), np.float32)
    came = np.empty(score.shape, np.int16)
    own = np.arange(len(model.languages), dtype=np.int16)
    for step, n in enumerate(active):
        now = best[:n]
        switch = now.max(axis=1)[:, None] - penalty
        came[first[:n] + step] = np.where(now >= switch, own, now.argmax(axis=1)[:, None])
        best[:n] = np.maximum(now, switch) + score[first[:n] + step]
    labels = np.empty(len(score), np.int16)
    state = best.argmax(axis=1)
    for step in range(len(active) - 1, -1, -1):
        at = first[:active[step]] + step
        labels[at] = state[:active[step]]
        state[:active[step]] = came[at, state[:active[step]]]
    return np.split(labels, np.cumsum(words.sizes)[:-1])


def _result(model: Model, text: str, labels: np.ndarray) -> dict:
    if not len(labels) or not model.languages or not _LETTER.search(text):
        return {"language": UNDECIDED, "score": 0.0, "spans": []}
    counts = np.bincount(labels, minlength=len(model.languages))
    cuts = np.flatnonzero(np.diff(labels, prepend=-1))
    spans = [{"first_word": int(a), "words": int(b - a), "language": model.languages[labels[a]]}
             for a, b in zip(cuts, [*cuts[1:], len(labels)])]
    top = counts.argmax()
    return {"language": model.languages[top], "score": float(counts[top] / len(labels)), "spans": spans}


def identify(model: Model, text: Column, penalty: float = SWITCH_PENALTY) -> Column:
    """A struct with a text's ``language``, its ``score`` and the ``spans`` of languages within it.

    The language is that of most words and the score their share; ``und`` and 0
    if the text is null or has no letters. Spans count words from 0.
    """
    shared = _broadcast(model)
    kind = "struct<language:string,score:double,spans:array<struct<first_word:bigint,words:bigint,language:string>>>"

    @F.arrow_udf(kind)
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        schema = pa.struct([("language", pa.string()), ("score", pa.float64()), ("spans", pa.list_(pa.struct(
            [("first_word", pa.int64()), ("words", pa.int64()), ("language", pa.string())])))])
        for batch in batches:
            texts = [x or "" for x in batch.to_pylist()]
            yield pa.array([_result(model, text, labels) for block in _blocks(texts)
                            for text, labels in zip(block, label_words(model, block, penalty))], schema)

    return of(text)


def _broadcast(model: Model):
    from pyspark.sql import SparkSession

    return SparkSession.active().sparkContext.broadcast(model)
