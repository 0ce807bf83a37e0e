"""Finds licence notices in whole texts, also where a few characters were changed.

A notice that occurs with at most k edits has one of its k + 1 parts unchanged,
so an exact search for the parts finds every place where it can stand. Only
there the ``regex`` library checks the whole notice with bounded errors.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# Phrases that count where their words stand next to each other, unchanged.
PHRASES = (("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved"))

# Short notices in lower case, without signs.
NOTICES = (
    ("licensed under the apache license version 2 0", "apache-2.0"),
    ("released under the mit license", "mit"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software", "mit"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd"),
    ("permission to use copy modify and or distribute this software for any purpose", "isc"),
    ("licensed under the gnu general public license", "gpl"),
    ("under the terms of the gnu lesser general public license", "lgpl"),
    ("subject to the terms of the mozilla public license", "mpl-2.0"),
    ("this is free and unencumbered software released into the public domain", "unlicense"),
    ("licensed under a creative commons attribution", "cc-by"),
    ("licensed under cc by nc", "cc-by-nc"),
    ("licensed under cc by sa", "cc-by-sa"),
)
# One edit is allowed for each so many characters.
CHARS_PER_EDIT = 12
# A search covers so many notices' length at a time, so that time grows with the text, however often a notice repeats.
_REGION = 8

# ASCII letters and digits, and whatever isn't ASCII, make words.
_TO_WORDS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


class Notice(NamedTuple):
    label: str
    size: int
    edits: int
    seeds: list[tuple[int, bytes]]
    pattern: regex.Pattern


def compile_notices(notices=NOTICES, chars_per_edit: int = CHARS_PER_EDIT) -> list[Notice]:
    """Each notice with its seeds and its pattern with bounded errors."""
    compiled = []
    for text, label in notices:
        raw = text.encode()
        edits = len(raw) // chars_per_edit
        cuts = [len(raw) * i // (edits + 1) for i in range(edits + 2)]
        seeds = [(a, raw[a:b]) for a, b in zip(cuts, cuts[1:])]
        pattern = regex.compile(rb"(?:%s){e<=%d}" % (regex.escape(raw), edits), regex.BESTMATCH)
        compiled.append(Notice(label, len(raw), edits, seeds, pattern))
    return compiled


def _places(text: bytes, part: bytes) -> Iterator[int]:
    at = text.find(part)
    while at >= 0:
        yield at
        at = text.find(part, at + 1)


def _best_first(text: bytes, notice: Notice, at: int, end: int) -> list[tuple[int, int, int]]:
    """Start, end and edits of the occurrences within a region, without overlap; better ones are taken first."""
    found, parts = [], [(at, end)]
    while parts:
        at, end = parts.pop()
        if end - at >= notice.size - notice.edits and (best := notice.pattern.search(text, at, end)):
            found.append((best.start(), best.end(), sum(best.fuzzy_counts)))
            parts += [(at, best.start()), (best.end(), end)]  # others can be on both sides of it
    return sorted(found)


def _near(text: bytes, notice: Notice) -> Iterator[tuple[int, int, int]]:
    """Start, end and edits of the notice's occurrences, from left to right, without overlap."""
    starts = sorted({at - offset for offset, seed in notice.seeds for at in _places(text, seed)})
    longest = notice.size + notice.edits
    done = i = 0
    while i < len(starts):
        low = high = starts[i]
        while i < len(starts) and starts[i] <= high:  # places that overlap are searched together
            high = starts[i] + notice.size
            i += 1
        at, stop = max(done, low - notice.edits), high + notice.edits
        while at < stop:
            end = min(stop, at + _REGION * longest)
            found = _best_first(text, notice, at, end)
            if end < stop:  # the next region decides on what stands at this one's end
                found = [x for x in found if x[1] <= end - longest]
            yield from found
            done = max([done, *(x[1] for x in found)])
            at = stop if end == stop else max(done, end - 2 * longest)


def scan_text(text: str | None, notices: list[Notice]) -> dict:
    """What ``scan`` returns for one text."""
    words = (text or "").encode("utf-8", "replace").translate(_TO_WORDS).split()
    plain = b" %s " % b" ".join(words)
    spaces = np.flatnonzero(np.frombuffer(plain, np.uint8) == 32)  # one before each word

    def word_at(place: int) -> int:
        return int(np.searchsorted(spaces, place, "right")) - 1

    spans = [{"label": label, "first_word": word_at(at), "words": phrase.count(" ") + 1, "edits": 0, "exact": True}
             for phrase, label in PHRASES for at in _places(plain, b" %s " % phrase.encode())]
    best = 1.0 if spans else 0.0
    for notice in notices:
        for start, end, edits in _near(plain, notice):
            spans.append({"label": notice.label, "first_word": word_at(start + (plain[start:start + 1] == b" ")),
                          "words": len(plain[start:end].split()), "edits": edits, "exact": False})
            best = max(best, 1 - edits / notice.size)
    return {"n_words": len(words), "spans": spans, "score": best}


def scan(text: Column, notices=NOTICES, chars_per_edit: int = CHARS_PER_EDIT) -> Column:
    """A struct with ``n_words``, ``spans`` and ``score`` of each whole text.

    A span has its ``label``, the ``first_word`` (from 0), how many ``words`` it
    covers and its ``edits``; ``exact`` marks those of the plain ``PHRASES``.
    The score is 1 less the share of edited characters of the best span, and 0
    without spans. Null and empty texts have no words and no spans.
    """
    span = [("label", pa.string()), ("first_word", pa.int64()), ("words", pa.int64()), ("edits", pa.int64()),
            ("exact", pa.bool_())]
    schema = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct(span))), ("score", pa.float64())])

    @F.arrow_udf("struct<n_words:bigint,spans:array<struct<label:string,first_word:bigint,words:bigint,"
                 "edits:bigint,exact:boolean>>,score:double>")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compiled = compile_notices(notices, chars_per_edit)
        for texts in batches:
            yield pa.array([scan_text(x.as_py(), compiled) for x in texts], schema)

    return of(text)
