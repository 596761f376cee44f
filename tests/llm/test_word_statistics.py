"""Periodic runs, piece encoding and phrase collocations against plain versions and the sentencepiece library."""

import random

import pytest

from gaugewatch.llm.periodic_runs import collapse_periodic_runs
from gaugewatch.llm.phrase_graph import collocations
from gaugewatch.llm.piece_encoding import PieceCoder, decode_texts, encode_texts
from gaugewatch.llm.queries import vocabulary
from tests.llm import plain

# Extra columns whose names the operators use themselves.
CLASHING = "doc_id long, text string, lang string, id long, ids array<int>, runs int, phrase string, size int, piece long"
MODEL = "piece_bpe_32k.model"


def clashing(spark, rows):
    return spark.createDataFrame([(i, t, lang, 1, [1], 2, "p", 3, 4) for i, t, lang in rows], CLASHING).repartition(3)


def repetitive_texts():
    """Invented texts of few words with stretches that repeat, one of them long."""
    rng = random.Random(4)
    texts = [None, "", " \t\n", "one", "a " * 24, "a\n" * 23, "x y z " * 4000, "x y z " * 8]
    for _ in range(300):
        said = []
        for _ in range(rng.randint(1, 6)):
            period = rng.choices("abcd", k=rng.randint(1, 12))
            said += (period * 12)[: rng.randint(1, 150)] + rng.choices("ab", k=rng.randint(0, 9))
        texts.append(" ".join(said))
    return texts


@pytest.mark.parametrize(("min_words", "min_repeats"), [(24, 3), (6, 5)])
def test_periodic_runs(spark, min_words, min_repeats):
    texts = list(enumerate(repetitive_texts()))
    found = collapse_periodic_runs(clashing(spark, [(i, t, "en") for i, t in texts]), min_words, min_repeats).collect()
    got = {r.doc_id: ([(x.start, x.length, x.period) for x in r.runs], r.text) for r in found}
    # The long text has one run, which the plain version takes long to find.
    texts = [t for t in texts if len(t[1] or "") < 5000]
    assert got.pop(6) == ([(0, 12000, 3)], "x y z")
    plain.assert_equal(got, plain.periodic(texts, min_words, min_repeats))


def test_periodic_runs_of_repeated_rows(spark):
    rows = spark.createDataFrame([(1, "a b " * 20)] * 2 + [(1, "c"), (None, "d d")], "doc_id long, text string")
    assert sorted(r.text for r in collapse_periodic_runs(rows).collect()) == ["a b", "a b", "c", "d d"]


def odd_texts():
    """Invented texts of blanks, control strings, rare characters and long words."""
    rng = random.Random(2)
    letters = "ab e  \t\n▁.,<s>éß日本​😀\x00-01 "
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 40))) for _ in range(1500)]
    return [None, "", " ", "  ", "▁", "<s> </s> <unk> <0x0A>", "a" * 20000, " " * 3000 + "x ", "�", *texts]


def test_pieces_equal_the_library(spark):
    model, texts = vocabulary(MODEL), odd_texts()
    library = PieceCoder(model).library
    encoded = encode_texts(clashing(spark, [(i, t, "en") for i, t in enumerate(texts)]), model)
    got = {r.doc_id: (r.ids, r.text) for r in decode_texts(encoded, model).collect()}
    ids = library.encode([t or "" for t in texts])
    plain.assert_equal(got, dict(enumerate(zip(ids, library.decode(ids)))))


def test_any_ids_decode_as_in_the_library():
    rng, coder = random.Random(5), PieceCoder(vocabulary(MODEL))
    for _ in range(3000):
        # Bytes that form no characters, blanks, and the unknown id.
        ids = [rng.choice([0, rng.randrange(3, 32000), rng.randrange(3, 259)]) for _ in range(rng.randint(0, 9))]
        assert coder.decode(ids) == coder.library.decode(ids), ids


def test_word_ids_are_checked_against_the_library():
    coder = PieceCoder(vocabulary(MODEL))
    coder.costs = {p: -c for p, c in coder.costs.items()}
    with pytest.raises(RuntimeError, match="library"):
        coder.encode(["international understanding"])


def test_collocations(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("lang", "text").collect()
    # Made up: passages said whole, a language of its own, and documents without text or language.
    docs = [tuple(r) for r in docs] + [("en", "A b c d e f g. a b c d e f g\tx, a")] * 5 + [(None, "é è é, è é è")] * 9 + [(None, None), ("fr", "")]
    for longest, least, top in ((4, 5, 2000), (3, 30, 20)):
        found = collocations(clashing(spark, [(1, t, lang) for lang, t in docs]), longest, least, top=top).collect()
        assert sorted(tuple(r)[:8] for r in found) == plain.phrases_together(docs, longest, least, 80, top)


def test_passages_said_whole(spark):
    rows = spark.createDataFrame([("en", "q. u v w x y z"), ("en", "a u v w x y z b. x")] * 5, "lang string, text string")
    found = {r.phrase: r.passage_words for r in collocations(rows, least=5).collect()}
    assert found == {"a u v w": 4, "u v w x": 6, "v w x y": 6, "w x y z": 6, "x y z b": 4}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert collapse_periodic_runs(none).count() == collocations(none).count() == 0
    assert decode_texts(encode_texts(none, vocabulary(MODEL)), vocabulary(MODEL)).count() == 0
