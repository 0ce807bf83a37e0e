"""The main text of web pages, told from menus, adverts and comments by a recurrent network.

A page is read as a sequence of blocks. For each one a bidirectional LSTM sees
the elements around it and its words, and through its state all other blocks of
the page. It learns from layouts with known parts, filled with text of the
given pages.
"""

from __future__ import annotations

import io
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxlake.llm.layouts import MARK, made_up_page

SAMPLE_PAGES = 300
LONGEST_SAMPLE = 100_000  # characters of a page that the network learns words from
_STATE = 16
_PATH, _WORDS, _OTHER = 512, 128, 6
_CHUNK = 4096

# Elements that stand within a line of text, those without an end, and those whose text isn't shown.
_INLINE = set("a abbr acronym b bdi bdo big button cite code data del dfn em font i ins kbd label mark meter output q ruby rb rp "
              "rt s samp small span strike strong sub sup time tt u var".split())
_VOID = set("area base basefont bgsound br col embed frame hr img input link meta param source track wbr".split())
_HIDDEN = set("script style template title textarea iframe noframes noembed svg math object audio video canvas datalist".split())
_CLOSE_SAME = set("li dt dd tr td th option optgroup thead tbody tfoot".split())
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

_CUT = re.compile(r"<[a-zA-Z/!?]")  # a tag or comment that the page's end cuts off


class Block(NamedTuple):
    """The text between two borders, the hashed names of the elements around it, and its linked characters."""

    text: str
    path: frozenset
    inner: int
    linked: int


class _Reader(HTMLParser):
    """Cuts a page into blocks. Elements that were never closed end with the one around them."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.stack: list[tuple[str, frozenset]] = [("", frozenset())]
        self.open: Counter = Counter()
        self.links = self.linked = 0
        self.hidden = ""

    def parse_marked_section(self, i, report=1):
        end = self.rawdata.find(">", i)  # <![...]> shows nothing, whatever stands in it
        return end + 1 if end >= 0 else -1

    def flush(self):
        text = " ".join("".join(self.parts).split())
        if text:
            tag, path = self.stack[-1]
            self.blocks.append(Block(text, path, crc32(f"in {tag}".encode()) % _PATH, self.linked))
        self.parts, self.linked = [], 0

    def pop(self):
        self.open[self.stack.pop()[0]] -= 1

    def handle_starttag(self, tag, attrs):
        if self.hidden:
            return
        if tag in _HIDDEN:
            self.hidden = tag
        elif tag == "a":
            self.links = 1
        elif tag in ("br", "hr"):
            self.parts.append(" ")
        if tag in _INLINE or tag in _VOID or tag in _HIDDEN:
            return
        self.flush()
        self.links = 0
        if self.stack[-1][0] == "p":
            self.pop()
        if tag in _CLOSE_SAME and self.stack[-1][0] == tag:
            self.pop()
        names = [tag] + [f".{n.lower()}" for key, value in attrs if key in ("class", "id", "role", "itemprop")
                         for n in _NAME.findall(value or "")]
        above = self.stack[-1][1]
        own = {crc32(name.encode()) % _PATH for name in names}
        self.stack.append((tag, above if own <= above else above | own))
        self.open[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag in _HIDDEN:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if self.hidden:
            self.hidden = "" if tag == self.hidden else self.hidden
        elif tag == "a":
            self.links = 0
        elif tag not in _INLINE and tag not in _VOID:
            self.flush()
            if self.open[tag] > 0:
                while self.stack[-1][0] != tag:
                    self.pop()
                self.pop()

    def handle_data(self, data):
        if not self.hidden:
            self.parts.append(data)
            self.linked += len(data) * self.links


def read_blocks(html: str) -> list[Block]:
    """The blocks of visible text of a page, in order; white space within one is a single space."""
    reader = _Reader()
    reader.feed(html)
    if _CUT.match(reader.rawdata):
        reader.rawdata = ""
    reader.close()
    reader.flush()
    return reader.blocks


def _inputs(blocks: list[Block]) -> np.ndarray:
    """What the network sees of each block by itself."""
    x = np.zeros((len(blocks), _PATH + _WORDS + _OTHER), np.float32)
    for row, block in zip(x, blocks):
        row[[*block.path, block.inner]] = 1
        words = block.text.lower().split()
        for word in words:
            row[_PATH + crc32(word.strip(".,:;!?()").encode("utf-8", "replace")) % _WORDS] += 1
        row[_PATH:_PATH + _WORDS] /= np.linalg.norm(row[_PATH:_PATH + _WORDS]) or 1
        size = len(block.text)
        row[-_OTHER:] = (1, np.log1p(len(words)) / 5, min(block.linked / size, 1), block.text[-1] in ".!?\"”»…",
                         min(size, 20) / 20, sum(map(block.text.count, "0123456789")) / size)
    return x


def _parts(gates: np.ndarray) -> list[np.ndarray]:
    return [gates[:, i:i + _STATE] for i in range(0, 4 * _STATE, _STATE)]


class Network:
    """A bidirectional LSTM over the blocks of several pages at once."""

    def __init__(self, weights: dict[str, np.ndarray] | None = None, seed: int = 0):
        rng = np.random.default_rng(seed)
        n = _PATH + _WORDS + _OTHER
        self.weights = weights or {
            "in": rng.normal(0, 0.1, (n, 8 * _STATE)), "forward": rng.normal(0, 0.2, (_STATE, 4 * _STATE)),
            "backward": rng.normal(0, 0.2, (_STATE, 4 * _STATE)), "out": rng.normal(0, 0.2, 2 * _STATE), "bias": np.zeros(1)}
        self.weights = {name: w.astype(np.float32) for name, w in self.weights.items()}

    def _steps(self, sizes: np.ndarray, backward: bool) -> list[np.ndarray]:
        """The blocks that are read together at each step, one for each page that has that many; ``sizes`` descend."""
        first = np.cumsum(sizes) - sizes
        active = np.searchsorted(-sizes, -np.arange(sizes[0]), side="left")
        return [first[:n] + (sizes[:n] - 1 - t if backward else t) for t, n in enumerate(active)]

    def _read(self, gates: np.ndarray, name: str, steps: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The state after each block and the cell behind it; ``gates`` are turned into their values in place."""
        states = np.zeros((len(gates), _STATE), np.float32)
        cells = np.zeros_like(states)
        state = cell = np.zeros((len(steps[0]), _STATE), np.float32)
        for at in steps:
            z = gates[at] + state[:len(at)] @ self.weights[name]
            z[:, :3 * _STATE] = 1 / (1 + np.exp(-np.clip(z[:, :3 * _STATE], -30, 30)))
            z[:, 3 * _STATE:] = np.tanh(z[:, 3 * _STATE:])
            keep, let, show, new = _parts(z)
            cell = keep * cell[:len(at)] + let * new
            state = show * np.tanh(cell)
            gates[at], cells[at], states[at] = z, cell, state
        return states, cells

    def _forward(self, projected: np.ndarray, sizes: np.ndarray):
        projected[:, :_STATE] += 1  # remember at first
        projected[:, 4 * _STATE:5 * _STATE] += 1
        runs = []
        for name, half in (("forward", 0), ("backward", 1)):
            gates = np.ascontiguousarray(projected[:, 4 * _STATE * half:4 * _STATE * (half + 1)])
            steps = self._steps(sizes, half == 1)
            runs.append((name, gates, steps, *self._read(gates, name, steps)))
        states = np.hstack([run[3] for run in runs])
        return 1 / (1 + np.exp(-(states @ self.weights["out"] + self.weights["bias"]))), states, runs

    def label(self, pages: list[list[Block]]) -> list[np.ndarray]:
        """For each page the probability of each block to be main text."""
        order = sorted(range(len(pages)), key=lambda i: -len(pages[i]))
        blocks = [block for i in order for block in pages[i]]
        if not blocks:
            return [np.zeros(0)] * len(pages)
        projected = np.vstack([_inputs(blocks[i:i + _CHUNK]) @ self.weights["in"] for i in range(0, len(blocks), _CHUNK)])
        sizes = np.array([len(pages[i]) for i in order])
        likely = self._forward(projected, sizes[sizes > 0])[0]
        found = dict(zip(order, np.split(likely, np.cumsum(sizes)[:-1])))
        return [found[i] for i in range(len(pages))]

    def gradients(self, x: np.ndarray, sizes: np.ndarray, wanted: np.ndarray) -> dict[str, np.ndarray]:
        """How the mean log loss changes with each weight, by backpropagation through all blocks of the pages."""
        likely, states, runs = self._forward(x @ self.weights["in"], sizes)
        error = ((likely - wanted) / len(x)).astype(np.float32)
        found = {"out": states.T @ error, "bias": error.sum(keepdims=True)}
        into = []
        for half, (name, gates, steps, own, cells) in enumerate(runs):
            d_out = error[:, None] * self.weights["out"][half * _STATE:(half + 1) * _STATE]
            d_gates, d_weights = np.zeros_like(gates), np.zeros_like(self.weights[name])
            d_state = d_cell = np.zeros((len(steps[0]), _STATE), np.float32)
            for t in range(len(steps) - 1, -1, -1):
                at = steps[t]
                before = steps[t - 1][:len(at)] if t else None
                keep, let, show, new = _parts(gates[at])
                shown = np.tanh(cells[at])
                ds = d_out[at] + d_state[:len(at)]
                dc = d_cell[:len(at)] + ds * show * (1 - shown**2)
                old = cells[before] if t else np.zeros_like(dc)
                dz = np.hstack([dc * old * keep * (1 - keep), dc * new * let * (1 - let), ds * shown * show * (1 - show), dc * let * (1 - new**2)])
                d_gates[at] = dz
                if t:
                    d_weights += own[before].T @ dz
                    # Pages that end here have had no later step to learn from.
                    d_state, d_cell = np.zeros((2, len(steps[t - 1]), _STATE), np.float32)
                    d_state[:len(at)], d_cell[:len(at)] = dz @ self.weights[name].T, dc * keep
            found[name] = d_weights
            into.append(d_gates)
        found["in"] = x.T @ np.hstack(into)
        return found

    def learn(self, pages: list[tuple[np.ndarray, np.ndarray]], rounds: int, seed: int = 0, together: int = 32, rate: float = 0.01) -> None:
        """Fit the weights to pages of inputs and labels with Adam; the rate falls to zero."""
        rng = np.random.default_rng(seed)
        mean, square = ({name: np.zeros_like(w) for name, w in self.weights.items()} for _ in range(2))
        batches = -(-len(pages) // together)
        for step in range(rounds * batches):
            if step % batches == 0:
                order = rng.permutation(len(pages))
            own = sorted((pages[i] for i in order[step % batches * together:][:together]), key=lambda page: -len(page[0]))
            found = self.gradients(np.vstack([x for x, _ in own]), np.array([len(x) for x, _ in own]), np.concatenate([y for _, y in own]))
            for name, g in found.items():
                mean[name] += 0.1 * (g - mean[name])
                square[name] += 0.01 * (g**2 - square[name])
                now = rate * (1 - step / (rounds * batches)) * (1 - 0.99**(step + 1)) ** 0.5 / (1 - 0.9**(step + 1))
                self.weights[name] -= now * mean[name] / (square[name]**0.5 + 1e-8)


def fit(htmls: list[str], layouts: int = 1500, rounds: int = 8) -> Network:
    """A network that has learned from made-up layouts, filled with the text of ``htmls``."""
    texts = [block.text for html in htmls for block in read_blocks(html)]
    rng = np.random.default_rng(0)
    examples = []
    for _ in range(layouts):
        blocks = read_blocks(made_up_page(rng, texts))
        wanted = np.array([MARK in block.text for block in blocks], np.float32)
        examples.append((_inputs([b._replace(text=b.text.replace(MARK, "") or "-") for b in blocks]), wanted))
    network = Network()
    network.learn(examples, rounds)
    return network


def train(pages: DataFrame, html: str = "html", sample: int = SAMPLE_PAGES) -> Network:
    """A network fitted in one task to the words of ``sample`` pages, chosen by hash; the same pages give the same one."""
    some = pages.select(F.col(html).alias("html")).where(F.length("html") <= LONGEST_SAMPLE).orderBy(F.xxhash64("html")).limit(sample)

    def one(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = io.BytesIO()
        np.savez(found, **fit([text for batch in batches for text in batch["html"].to_pylist()]).weights)
        yield pa.RecordBatch.from_arrays([pa.array([found.getvalue()], pa.binary())], ["weights"])

    stored = some.coalesce(1).mapInArrow(one, "weights binary").first()
    return Network(dict(np.load(io.BytesIO(stored[0]))) if stored else None)


def extract(network: Network, html: Column) -> Column:
    """The main text of a page: its blocks of main text, joined by line ends.

    Without any, as for a null or empty page, it is the empty text. Pages are
    read whole; an executor holds about ten times the size of its longest page.
    """
    shared = SparkSession.active().sparkContext.broadcast(network.weights)

    @F.arrow_udf("string")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        network = Network(shared.value)
        for batch in batches:
            found, waiting, n = [], [], 0
            for i, html in enumerate(batch):
                waiting.append(read_blocks(html.as_py() or ""))
                n += len(waiting[-1])
                if n >= _CHUNK or i == len(batch) - 1:
                    found += ["\n".join(b.text for b, likely in zip(page, labels) if likely > 0.5)
                              for page, labels in zip(waiting, network.label(waiting))]
                    waiting, n = [], 0
            yield pa.array(found, pa.string())

    return of(html)
