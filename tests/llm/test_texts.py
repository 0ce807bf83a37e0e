"""Operators on texts against plain Python, over small rows made up for the tests."""

import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from vaxlake.llm import languages, licenses, lines, mixing, quality, sentencepiece, simhash
from vaxlake.llm.text import words

SCHEMA = "doc_id long, text string, lang string, source string, size string, words string, id int"
LONG = "the same thing again and again " * 4000
TEXTS = [
    "The cat sat on the mat.\nThe cat sat on the mat.\nIt was warm.", None, "", "   \n\t\x0b ", "one two", "one two",
    "x" * 300, LONG, "naïve café\r\nüber 日本語   text  with   spaces ", "a▁b \0 <0x41> </s> 🙂",
    "Released under the MIT License.\nCC BY, and all  rights\nreserved!", "cc by cc by", "released undr the mit licence",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 5 == 0 else "en", f"s{i % 3}" if i % 4 else None, "7", None, 0) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows + [rows[0], rows[7], (None, "no id", None, None, None, None, None)], SCHEMA).repartition(3)


def ascii_words(text):
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def test_quality_counts_match_plain_python(docs):
    for r in quality.measures(docs).collect():
        w, m = ascii_words(r.text), r.measures
        windows = Counter(zip(w, w[1:], w[2:]))
        repeated = {i + k for i, x in enumerate(zip(w, w[1:], w[2:])) if windows[x] > 1 for k in range(3)}
        full = [x for x in (r.text or "").split("\n") if ascii_words(x)]
        assert (m.n_words, m.word_chars, m.n_repeat_words, m.n_dup_lines) == (
            len(w), sum(map(len, w)), len(repeated), len(full) - len(set(full)))
        assert m.n_symbols == len(re.findall(r"[#*$%&|<>]", r.text or ""))


def test_quality_verdict(spark):
    prose = "The old house is on the hill and the road to it was long. " * 3
    texts = [prose, "### $$$ %%% " * 20, "Buy!!! Now!!! The!!! Best!!! " * 20]
    df = quality.measures(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert [r[0] for r in df.select(quality.verdict()).collect()] == [True, False, False]


def test_repeated_passages_keep_their_first_place(spark):
    passage = "first line here\nsecond line here\nthird line here\nfourth line here"
    long_line = " ".join(f"word{i}" for i in range(60))
    rows = [(1, f"own a\n{passage}\nown b"), (2, f"own c\n{passage}\n\nown d"), (3, long_line), (4, f"own e\n{long_line}"),
            (5, "second line here\nown f"), (6, None), (7, ""), (8, passage), (8, passage)]
    got = lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = [(1, rows[0][1]), (2, "own c\n\nown d"), (3, long_line), (4, "own e"), (5, rows[4][1]), (6, None), (7, ""), (8, ""), (8, "")]
    assert sorted(map(tuple, got)) == want


def test_repeated_passages_within_longer_lines(spark):
    # Made-up sentences of nine words; the passage has 53 words and begins and ends within a sentence.
    def sentence(k):
        return " ".join(f"{k}{i}" for i in "abcdefghi") + "."

    whole = " ".join(map(sentence, range(5)))
    short = " ".join(map(sentence, "xy"))
    rows = [(1, f"Own one. Own begin of it {whole} the rest\nown"), (2, f"  Own two. Then begin of it. {whole} Not the rest.\nown"),
            (3, f"Other. {short} End."), (4, f"More. {short} Stop."), (5, f"{whole} Last."), (6, f"Kept. {whole}\n\nown"),
            (7, " ".join(f"Tiny {i}." for i in range(30))), (8, "Own. " + " ".join(f"Tiny {i}." for i in range(30)))]
    got = dict(map(tuple, lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()))
    first = sentence(0)
    assert got == {1: rows[0][1], 2: f"  Own two. Then begin of it. {first} Not the rest.\nown", 3: rows[2][1], 4: rows[3][1],
                   5: "Last.", 6: "Kept.\n\nown", 7: rows[6][1], 8: "Own."}


def test_windows_are_found_once(spark, docs):
    # A job before the result is written would find them an additional time.
    spark.sparkContext.setJobGroup("line-windows", "building the query")
    try:
        lines.drop_repeated_lines(docs)
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("line-windows")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_sentences_have_the_words_of_plain_python(docs):
    for r in docs.select("text", lines._counted(F.col("text")).alias("at")).collect():
        assert sum(x.words for x in r["at"] or []) == len(ascii_words(r.text))


def test_removed_lines_always_stay_somewhere(docs):
    got = lines.drop_repeated_lines(docs)
    assert got.columns == docs.columns and got.count() == docs.count()
    left = {x for r in got.collect() for x in (r.text or "").split("\n")}
    assert {x for r in docs.collect() for x in (r.text or "").split("\n")} <= left


def brute_components(prints, radius=2):
    group = {i: i for i in prints}
    while True:
        new = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= radius) for i in prints}
        if new == group:
            return group
        group = new


@pytest.mark.parametrize("tile_rows", [3, 4096])
def test_near_fingerprints_match_brute_force(spark, tile_rows):
    import random

    from vaxlake.operators.graph import component_labels

    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(12)]
    values = sorted({c ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for c in centres for _ in range(12)} | {0, 1})
    signed = {v - (v >> 63 << 64) for v in values}
    links = simhash.near_links(spark.createDataFrame([(v,) for v in signed], "bits long"), tile_rows=tile_rows)
    labels = {r.node: r.label for r in component_labels(links).collect()}
    want = brute_components({v: v & (1 << 64) - 1 for v in signed})
    assert {v: labels.get(v, v) for v in signed} == want


def test_simhash_groups_copies(docs):
    got = {(r.doc_id, r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    by_id = {i: (f, c) for i, f, c in got}
    assert by_id[1] == by_id[2] == by_id[3] == ("0" * 16, 1) and by_id[5][1] == 4 and by_id[6][1] == 6
    kept = [r.doc_id for r in simhash.drop_near_duplicates(docs).collect()]
    assert len(kept) == len(set(kept)) and {None, 0, 1, 4}.issubset(kept) and not {2, 3, 5} & set(kept)


def test_unique_texts_without_an_own_id_stay(spark):
    a, b, c = (" ".join(f"{k}{i}" for i in range(40)) for k in "abc")
    rows = [(None, a), (1, b), (1, c), (None, b), (2, c), (1, b)]
    got = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got), key=lambda r: r[1]) == [(None, a), (1, b), (1, c)]


def test_fingerprint_counts_bits_of_shingles():
    import xxhash

    text = "A b  c\td b c d"
    w = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(x), 42) for x in zip(w, w[1:], w[2:])]
    assert simhash.fingerprint(text) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_languages_on_held_out_texts(spark):
    import random

    rng = random.Random(1)
    vocab = {"en": "the house and river with through night thing".split(), "de": "der fluss und haus mit durch nacht schön".split(),
             "ru": "река дом и ночь через вещь под небо".split()}
    make = lambda k: " ".join(rng.choices(vocab[k], k=12))
    model = languages.train(spark.createDataFrame([(i, make(k), k) for i, k in enumerate(list(vocab) * 30)], "doc_id long, text string, lang string"))
    texts = [make("en"), make("de"), make("ru"), f"{make('en')} {make('ru')} {make('ru')}", None, "", "12 + 3 = !", "дом"]
    got = [r.p for r in spark.createDataFrame([(t,) for t in texts], "text string").select(
        languages.identify(model, F.col("text")).alias("p")).collect()]
    assert [p.language for p in got] == ["en", "de", "ru", "ru", "und", "und", "und", "ru"]
    assert [(s.first_word, s.words, s.language) for s in got[3].spans] == [(0, 12, "en"), (12, 24, "ru")]
    empty = languages.train(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert spark.range(1).select(languages.identify(empty, F.lit("text")).language).first()[0] == "und"


def test_rare_languages_are_learned_from_a_small_sample(spark):
    rows = [(i, "the house and river", "en") for i in range(2000)] + [(5000 + i, f"word{i}", f"rare{i}") for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert languages.train(docs, sample_docs=60).languages == ["en", *(f"rare{i}" for i in range(6))]


def test_edited_notices_before_an_exact_one():
    text = "released undr the mit license " * 5 + "released under the mit license"
    spans = licenses.scan_text(text, licenses.compile_notices())["spans"]
    assert [(s["first_word"], s["words"], s["edits"]) for s in spans] == [(5 * i, 5, int(i < 5)) for i in range(6)]


def test_edited_notices_in_a_row_are_all_found_in_long_texts():
    # Made up for the test: intact and misspelt notices without anything between them.
    notices = ["released under the mit license", "released undr the mit license", "relesed under the mit licence"]
    n = 3000
    text = " ".join(notices[i * i % 7 % 3] for i in range(n))
    spans = licenses.scan_text(text, licenses.compile_notices())["spans"]
    assert [(s["first_word"], s["edits"]) for s in spans] == [(5 * i, i * i % 7 % 3) for i in range(n)]


def test_repeated_windows_are_exact_where_hashes_agree(spark, monkeypatch):
    monkeypatch.setattr(quality, "_WINDOWS", quality._WINDOWS.replace("xxhash64(x, get(w, i + 1), get(w, i + 2))", "length(x)"))
    text = "aa b c dd e f aa b c gg h i dd e x"
    found = quality.measures(spark.createDataFrame([(text,)], "text string")).first()
    assert found.measures.n_repeat_words == 6


def test_licence_phrases_and_edited_notices():
    found = {t: licenses.scan_text(t, licenses.compile_notices()) for t in TEXTS}
    both = found[TEXTS[10]]
    assert both["n_words"] == 11 and both["score"] == 1
    assert [(s["label"], s["first_word"], s["words"]) for s in both["spans"]] == [("cc-by", 5, 2), ("reserved", 8, 3), ("mit", 0, 5)]
    assert [s["first_word"] for s in found["cc by cc by"]["spans"]] == [0, 2]
    (edited,) = found["released undr the mit licence"]["spans"]
    assert edited["label"] == "mit" and edited["edits"] == 2 and found["released undr the mit licence"]["score"] < 1
    assert found[None] == found[""] == {"n_words": 0, "spans": [], "score": 0.0}


def test_mixing_meets_targets(spark, docs):
    many = spark.range(3000).selectExpr("id as doc_id", "if(id < 2000, 'hot', concat('s', id % 7)) as source", "1 + id % 90 as n")
    mixed = mixing.mix(many, F.col("n"))
    per = mixed.groupBy("source").agg(F.sum("mix.taken").alias("taken"), F.max("mix.target").alias("target"),
                                      F.max("mix.source_size").alias("size"), F.sum("n").alias("n")).collect()
    assert abs(sum(r.target for r in per) - sum(r.n for r in per)) < 1e-3
    assert all(abs(r.taken - r.target) <= 90 and r.target <= 3 * r["size"] + 1e-6 and r.n == r["size"] for r in per)
    order = mixing.training_order(mixed)
    assert order.agg(F.sum("n")).first()[0] == sum(r.taken for r in per)
    moments = [r.moment for r in order.collect()]
    assert moments == sorted(moments) and 0 <= moments[0] and moments[-1] <= 1
    odd = mixing.mix(docs, F.size(words(F.col("text"))))
    assert odd.count() == docs.count() and odd.columns == [*docs.columns, "mix"]
    assert mixing.mix(docs.limit(0), F.lit(1)).count() == 0


def test_vocabularies_with_probabilities_are_refused(monkeypatch):
    import sentencepiece as library

    monkeypatch.setattr(library.SentencePieceProcessor, "get_score", lambda self, i: -i / 7)
    with pytest.raises(ValueError, match="byte-pair"):
        sentencepiece.load_vocabulary()


def test_pieces_match_the_library_and_decode(docs):
    from sentencepiece import SentencePieceProcessor

    vocabulary = sentencepiece.load_vocabulary()
    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], sentencepiece.MODEL_FILE))
    got = sentencepiece.encode(docs, vocabulary, to="words").withColumn("back", sentencepiece.decode(F.col("words"), vocabulary))
    rows = got.collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert r.words == model.encode(r.text or "")
        assert r.back == (r.text or "").replace(sentencepiece.SPACE, " ")


def test_empty_tables(docs):
    none = docs.limit(0)
    assert quality.measures(none).count() == lines.drop_repeated_lines(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert sentencepiece.encode(none, sentencepiece.load_vocabulary()).count() == 0
