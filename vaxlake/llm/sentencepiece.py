"""SentencePiece encoding and decoding as a relational lattice over distinct words.

Spark explodes each distinct word of the corpus into its substrings, joins them
to the piece table and groups what matches by word: these edges are the word's
lattice. A higher-order ``aggregate`` folds them into the word's pieces. Each
block of documents then gets the words that it has, and writes its ids.

The vocabularies are byte-pair models, whose scores order merges and don't add
up. A fold that looks for the highest total, as Viterbi does for unigram
models, would give other ids than those that language models were trained on.
This one takes the edges by score and merges where just two pieces meet.
"""

from __future__ import annotations

import heapq
import os
import re
from array import array
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
# Pieces never hold a line end, nor a space behind other characters, so that words are encoded alone.
WORD = re.compile("\n| *[^ \n]+| +")
# Documents with about this many bytes of text share one table of distinct words.
BLOCK_BYTES = 1 << 23
# A word's boundaries are the bits of one number. Longer words are merged in Python.
LATTICE_CHARS = 62


class Vocabulary(NamedTuple):
    """Pieces with spaces in place of their mark."""

    ids: dict[str, int]
    ranks: dict[str, int]  # of pieces of two characters or more: how many have a higher score
    bytes: list[int]  # id of the piece for each byte

    @property
    def longest(self) -> int:
        return max(map(len, self.ranks), default=1)


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """The pieces of a byte-pair model; by default of ``MODEL_FILE`` in the folder that TOKENIZER_DIR names."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    ids, scores = {}, {}
    for i in range(model.get_piece_size()):
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)):
            piece = model.id_to_piece(i).replace(SPACE, " ")
            ids[piece] = i
            if len(piece) > 1:
                scores[piece] = model.get_score(i)
    if any("\n" in p or " " in p.lstrip(" ") for p in ids):
        raise ValueError("the vocabulary has pieces that reach over the end of a word")
    if any(score != int(score) for score in scores.values()):  # byte-pair models number their merges
        raise ValueError("the vocabulary is not a byte-pair model: its scores are probabilities, not an order of merges")
    places = np.searchsorted(np.sort([-s for s in scores.values()]), [-s for s in scores.values()])
    return Vocabulary(ids, dict(zip(scores, map(int, places))), [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])


def merge(word: str, ranks: dict[str, int]) -> list[str]:
    """The pieces of a word of any length, by a queue of merges."""
    pieces: list[str | None] = list(word)
    after, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
    queue: list[tuple[int, int, str]] = []

    def offer(left: int, right: int) -> None:
        if left >= 0 and right < len(word) and (rank := ranks.get(both := pieces[left] + pieces[right])) is not None:
            heapq.heappush(queue, (rank, left, both))

    for i in range(len(word) - 1):
        offer(i, i + 1)
    while queue:
        _, left, both = heapq.heappop(queue)
        right = after[left]
        if pieces[left] is None or right >= len(word) or pieces[left] + pieces[right] != both:
            continue
        pieces[left], pieces[right] = both, None
        after[left] = after[right]
        if after[left] < len(word):
            before[after[left]] = left
        offer(before[left], left)
        offer(left, after[left])
    return [p for p in pieces if p is not None]


def _piece_ids(pieces: list[str], vocabulary: Vocabulary) -> bytes:
    """As four bytes each; a character without a piece becomes its bytes."""
    found = list(map(vocabulary.ids.get, pieces))
    if None in found:
        found = [i for piece, known in zip(pieces, found)
                 for i in ([vocabulary.bytes[b] for b in piece.encode("utf-8", "replace")] if known is None else [known])]
    return array("i", found).tobytes()


def split_words(text: str | None) -> list[str]:
    """The words of a text, with the spaces before them; some may be empty."""
    if not text:
        return []
    text = f" {text}".replace(SPACE, " ")
    if "  " in text or "\0" in text:
        return WORD.findall(text)
    return text.replace("\n", "\0\n\0").replace(" ", "\0 ").split("\0")  # the same, but faster


def _blocks(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The task's rows in blocks of about ``BLOCK_BYTES`` of text, numbered alike in every run."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        step = max(1, len(batch) * BLOCK_BYTES // max(batch[column].nbytes, BLOCK_BYTES))
        for at in range(0, len(batch), step):
            yield number, batch.slice(at, step)
            number += 1


# An edge is one number, so that edges sort by rank and then from left to right: the rank, then
# six bits each for the start and the characters.
_EDGE = "shiftleft(cast(rank as long), 12) | shiftleft(start, 6) | chars"
# Of the boundaries m (bit i is set if a piece starts or ends before character i), those that an
# edge spans go if its ends are boundaries and there is one between them, as just two pieces merge.
_FOLD = """aggregate(
    transform(edges, e -> struct(
        shiftleft(shiftleft(1L, cast(e & 63 as int)) | 1L, cast(shiftright(e, 6) & 63 as int)) as ends,
        shiftleft(shiftleft(1L, cast(e & 63 as int)) - 2, cast(shiftright(e, 6) & 63 as int)) as within)),
    shiftleft(2L, size) - 1,
    (m, e) -> if((m & e.ends) = e.ends and bit_count(m & e.within) = 1, m & ~e.within, m))"""


def word_boundaries(words: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``block``, ``word`` and ``boundaries`` of the ``words`` with at least one merge.

    ``words`` has columns ``block`` and ``word``, each pair once.
    """
    pieces = words.sparkSession.createDataFrame(list(vocabulary.ranks.items()), "piece string, rank int")
    words = words.repartition("word")
    edges = (
        # With its first block, which is needed nowhere, this reads the same exchange as the join below.
        words.groupBy("word").agg(F.min("block").alias("first_block"))
        .withColumn("size", F.length("word")).where(f"size between 2 and {LATTICE_CHARS}")
        .withColumn("start", F.explode(F.expr("sequence(0, size - 2)")))
        .withColumn("chars", F.explode(F.expr(f"sequence(2, least({vocabulary.longest}, size - start))")))
        .withColumn("part", F.expr("substring(word, start + 1, chars)"))
        # The vocabulary is small whatever the corpus, so it is broadcast; joins on a number are faster.
        .withColumn("hash", F.xxhash64("part"))
        .join(F.broadcast(pieces.withColumn("hash", F.xxhash64("piece"))), "hash").where("part = piece")
        .select("word", "first_block", "size", F.expr(_EDGE).alias("edge"))
    )
    lattice = edges.groupBy("word", "first_block", "size").agg(F.sort_array(F.collect_list("edge")).alias("edges"))
    folded = lattice.select("word", "first_block", F.expr(_FOLD).alias("boundaries"))
    return words.join(folded, "word")


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", to: str = "ids") -> DataFrame:
    """``docs`` with the array column ``to``: the ids of each text as the SentencePiece library gives them.

    Null and empty texts have no ids. The mark for spaces in a text counts as a
    space. An input column named ``to`` is replaced.
    """
    docs = docs.drop(to)
    column = docs.columns.index(text)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, block in _blocks(batches, 0):
            known: set[str] = set()
            for value in block[0]:  # one text's words at a time
                known.update(split_words(value.as_py()))
            found = list(known)
            for at in range(0, len(found), 100_000):
                part = found[at:at + 100_000]
                yield pa.RecordBatch.from_arrays([pa.array([number] * len(part), pa.int64()), pa.array(part)],
                                                 ["block", "word"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, block in _blocks(batches, column):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, block.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_batch(block)
            yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([sink.getvalue().to_pybytes()])],
                                             ["block", "rows"])

    def assemble(packed: pa.Table, words: pa.Table) -> pa.Table:
        vocabulary = shared.value
        known = {}
        for batch in words.select(["word", "boundaries"]).to_batches(max_chunksize=10_000):
            for word, cuts in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                at = [i for i in range(len(word) + 1) if cuts >> i & 1]
                known[word] = _piece_ids([word[a:b] for a, b in zip(at, at[1:])], vocabulary)
        tables = []
        for rows in packed["rows"]:
            table = pa.ipc.open_stream(rows.as_buffer()).read_all()
            encoded, ends = bytearray(), [0]
            for value in table[column]:
                own = split_words(value.as_py())
                for word in own:
                    if word not in known:  # longer than the lattice takes, or without a merge
                        known[word] = _piece_ids(merge(word, vocabulary.ranks), vocabulary)
                encoded += b"".join(map(known.__getitem__, own))
                ends.append(len(encoded) // 4)
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(encoded, np.int32)))
            tables.append(table.append_column(to, ids))
        return pa.concat_tables(tables)

    schema = docs.withColumn(to, F.array().cast("array<int>")).schema
    words = docs.select(text).mapInArrow(distinct_words, "block long, word string")
    return (
        docs.mapInArrow(pack, "block long, rows binary").groupBy("block")
        .cogroup(word_boundaries(words, vocabulary).groupBy("block")).applyInArrow(assemble, schema)
    )


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """The text of each array of ids; null ids give null, and ids that aren't pieces give nothing."""
    from pyspark.sql import SparkSession

    shared = SparkSession.active().sparkContext.broadcast(vocabulary)

    @F.arrow_udf("string")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = {i: piece.encode() for piece, i in shared.value.ids.items()}
        known |= {i: bytes([b]) for b, i in enumerate(shared.value.bytes)}
        for arrays in batches:
            yield pa.array([
                b"".join(known.get(i, b"") for i in x.as_py()).decode("utf-8", "replace")[1:] if x.is_valid else None
                for x in arrays], pa.string())

    return of(ids)
