"""Each operator against a plain Python version, on rows built here and on stored tables."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gaugewatch.llm import chat_format, warc
from gaugewatch.llm.decontaminate import find_benchmark_passages
from gaugewatch.llm.exact_dedup import Trie, exact_duplicates
from gaugewatch.llm.jaccard_join import Parts, jaccard_components
from gaugewatch.llm.language_id import identify_languages
from gaugewatch.llm.packing import pack_documents
from gaugewatch.llm.phrase_dedup import remove_repeated_phrases
from gaugewatch.llm.pii import find_personal_data
from gaugewatch.llm.queries import personal_data, vocabulary
from gaugewatch.llm.suffix_dedup import remove_repeated_strings
from tests.llm import plain

WORDS = "the of and river stone lamp Über été 12 a, b. c".split()
# Extra columns whose names the operators use themselves.
CLASHING = "doc_id long, text string, id long, n_chars long, bucket int, cluster string"


def made_up_texts():
    """Invented texts: nulls, blanks, repeats, shared and periodic passages, one long text."""
    rng = random.Random(7)
    prose = lambda n: " ".join(rng.choice(WORDS) + rng.choice(["", "s", "x"]) for _ in range(n))
    shared, base = prose(60), prose(120).split(" ")
    near = [" ".join(base[:k] + ["changed"] + base[k + 1 :]) for k in (5, 60, 110)]
    texts = [None, "", " \t\n", "one", "one ", "ab" * 300, "ab" * 300, "x" * 500, " ".join(base), *near]
    texts += [prose(rng.randint(1, 80)) + " " + shared + " " + prose(20) for _ in range(6)] + [shared, shared, prose(9000)]
    return list(enumerate(texts, start=-3))


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, 5, None, 1, "c") for i, t in texts], CLASHING).repartition(3)


def test_exact_duplicates(docs, texts):
    plain.assert_equal(plain.by_id(exact_duplicates(docs)), plain.exact(texts))


def test_trie_keeps_owner_and_copies_when_it_gives_up_subtrees():
    trie, seen = Trie(), {}
    for text, owner in [(b"abc", (3, -1, 1)), (b"abd", (3, -2, 1)), (b"ab", (2, -3, 1)), (b"abc", (4, -9, 1)), (b"x", (1, -4, 1))]:
        trie.insert(text, owner)
    while trie.root.children:
        seen.update(trie.give_up_largest())
    assert seen == {b"abc": (4, -9, 2), b"abd": (3, -2, 1), b"ab": (2, -3, 1), b"x": (1, -4, 1)}


@pytest.mark.parametrize("width", [20, 200])
def test_repeated_strings(docs, texts, width):
    plain.assert_equal(plain.by_id(remove_repeated_strings(docs, width)), plain.strings(texts, width))


def test_repeated_strings_of_rows_that_share_an_id(spark):
    rng = random.Random(11)
    prose = lambda n: "".join(rng.choice("abcdefghij ") for _ in range(n))
    whole, other = prose(900), prose(700)
    # The second text of id 1 is another one; ids 2 and 3 hold parts of the repeated row.
    rows = [(1, whole), (1, whole), (1, other), (2, prose(50) + whole[100:420] + prose(50)), (3, other[300:] + whole[500:])]
    found = remove_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), 200).collect()
    want = plain.strings(list(enumerate(t for _, t in rows)), 200)
    assert sorted((r.doc_id, *r[1:]) for r in found) == sorted((i, *want[k]) for k, (i, _) in enumerate(rows))


@pytest.mark.parametrize("width", [2, 13])
def test_repeated_phrases(docs, texts, width):
    plain.assert_equal(plain.by_id(remove_repeated_phrases(docs, width)), plain.phrases(texts, width))


def test_rows_that_occur_twice_keep_their_phrases(spark):
    text = " ".join(f"w{k}" for k in range(20))
    rows = spark.createDataFrame([(1, text), (1, text), (2, f"{text} end")], "doc_id long, text string").repartition(3)
    found = remove_repeated_phrases(rows, 13).collect()
    assert sorted((r.doc_id, r.n_words, r.n_removed) for r in found) == [(1, 20, 0), (1, 20, 0), (2, 21, 20)]


@pytest.mark.parametrize(("percent", "width"), [(90, 3), (80, 5)])
def test_jaccard_components(docs, texts, percent, width):
    plain.assert_equal(plain.by_id(jaccard_components(docs, percent, width)), plain.jaccard(texts, percent, width))


@pytest.mark.parametrize("percent", [90, 80])
def test_similar_sets_share_a_part_at_every_size(percent):
    rng, cutter = np.random.default_rng(5), Parts(percent)
    for size in [*range(1, 80), 150, 700, 3_000, 40_000, 300_000]:
        tokens = np.unique(rng.integers(0, 2**64, size, dtype=np.uint64))
        # The smallest subset, and the smallest overlap of equal sizes, that still reach the threshold.
        apart = size * (100 - percent) // (100 + percent)
        others = [tokens[rng.permutation(size)[: -(-size * percent // 100)]]]
        others.append(np.concatenate([tokens[rng.permutation(size)[apart:]], rng.integers(0, 2**64, apart, dtype=np.uint64)]))
        mine = cutter.signatures(tokens)
        assert len(mine) <= 40 * size + 400
        for other in others:
            assert len(np.intersect1d(mine, cutter.signatures(np.sort(other)))), size


def test_thousands_of_short_near_copies(spark):
    # Made up: short texts around one another, some above the threshold and most below, and many equal ones.
    rng = random.Random(9)
    base = [f"w{k}" for k in range(34)]
    texts = [" ".join(rng.choice([w, w, w, w, f"{w}x"]) if k in places else w for k, w in enumerate(base)) for places in (rng.sample(range(34), rng.choice([1, 9])) for _ in range(2000))]
    rows = list(enumerate(texts + [texts[0]] * 1000))
    found = jaccard_components(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), 80, 5)
    plain.assert_equal(plain.by_id(found), plain.jaccard(rows, 80, 5))


def test_packing_fills_sequences_without_gaps(docs, texts):
    rows = pack_documents(docs, vocabulary(), 256).collect()
    encoder = Tokenizer.from_file(vocabulary())
    sizes = {i: len(encoder.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in texts}
    sequences, pieces = {}, {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        pieces.setdefault(r.doc_id, []).append((r.piece, r.start, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256
    assert {i: sum(p[2] for p in ps) for i, ps in pieces.items()} == sizes
    assert len(sequences) <= sum(sizes.values()) / 256 * 1.1 + 1


def test_packed_ids_equal_the_tokenizer(spark, texts):
    # Made up: texts that hold the strings of special tokens.
    special = ["a<|endoftext|>b", "A <|ENDOFTEXT|> <|startoftext|>, c", "<|endof text|> <|"]
    rows = list(enumerate([t for _, t in texts] + special))
    tokenizer = Tokenizer.from_file(vocabulary())
    want = {}
    for i, t in rows:
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]
        for start in range(0, len(ids), 64):
            cut = ids[start : start + 64]
            want[i, start // 64] = (start, len(cut), zlib.crc32(np.array(cut, "<u4").tobytes()))
    found = pack_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), vocabulary(), 64).collect()
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in found} == want


def test_packing_an_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), vocabulary()).count() == 0


def test_personal_data(spark):
    # Made-up addresses and numbers.
    rows = [(1, None), (2, ""), (3, "a@b.c_x@d.ef, é +1 (555) 010-9999 10.0.0.1 999.1.1.1"), (4, "4111 1111 1111 1111 4111-1111-1111-1112 " + "7" * 5000)]
    rows += [(5, "1 2 " * 3000 + "a" * 20000 + "@"), (6, "1.2.3.4.5.6.7.8 0001.2.3.4 +12345678901234567")]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    listed = {r.doc_id: [(s.kind, s.start, s.end) for s in r.seeds] for r in found.collect()}
    assert listed == {i: plain._spans(t or "") for i, t in rows}


def test_personal_data_of_rows_that_share_an_id(spark):
    # Made-up addresses.
    texts = ["to a@b.example or c@d.example", "to a@b.example or c@d.example", "from 10.0.0.1"]
    rows = [(i, t) for i in (1, None) for t in texts]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    got = [(r.doc_id or 0, [(s.kind, s.start, s.end) for s in r.spans]) for r in found]
    assert sorted(got) == sorted((i or 0, plain._spans(t)) for i, t in rows)


def test_contexts_teach_unseen_identifiers(spark):
    # Made-up members: most numbers are phone numbers, one is of no known form.
    rows = [(i, f"please call member now +1 555 010 {i:04d} today thanks") for i in range(20)] + [(99, "please call member now AB-99-1234 today thanks")]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id = 99").first()
    assert not found.seeds and [(s.start, s.end) for s in found.spans] == [(23, 33)]


def test_new_finds_are_of_the_commonest_kind(spark):
    # Made up: the context mostly holds addresses of machines.
    rows = [(i, f"logged in from 10.0.0.{i} at night") for i in range(30)] + [(50, "logged in from +1 555 010 9999 at night"), (99, "logged in from AB-99-1234 at night")]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id = 99").first()
    assert [s.kind for s in found.spans] == ["ip"]


def test_archives_round_trip(spark, texts, scratch):
    pages = spark.createDataFrame([(i, f"http://a.example/{i} x" if i % 2 else None, t) for i, t in texts], "record_id long, uri string, payload string")
    warc.write_archives(pages, f"{scratch}/w", "2026-03-02T00:00:00Z")
    read = warc.read_archives(spark, f"{scratch}/w")
    want = plain.archives(texts)
    plain.assert_equal(plain.by_id(read, "payload_bytes", "payload_digest", "record_type", "refers_to"), want)
    stored = {r.record_id: r.payload for r in read.where("record_type = 'response'").collect()}
    assert stored == {i: t or "" for i, t in texts if want[i][2] == "response"}


def test_archives_hold_one_record_per_row(spark, scratch):
    rows = [(7, "same")] * 5 + [(7, "other"), (8, "other"), (9, "same")]
    pages = spark.createDataFrame([(i, "http://a.example/", t) for i, t in rows], "record_id long, uri string, payload string")
    warc.write_archives(pages, f"{scratch}/w", "2026-03-02T00:00:00Z")
    read = warc.read_archives(spark, f"{scratch}/w").collect()
    got = sorted((r.record_id, r.payload_bytes, r.payload or "", r.refers_to or 0) for r in read)
    assert got == [(7, 4, "same", 0)] * 5 + [(7, 5, "other", 0), (8, 5, "", 7), (9, 4, "", 7)]


def test_chat_examples_read_back(spark):
    # Made-up turns that hold control strings, repeated rows and nulls.
    turns = [(1, 0, "user", "<|end|> <\\|turn|> <"), (1, 1, "assistant", "|a <|text|>"), (1, 1, "assistant", "|a <|text|>"), (1, None, None, None)]
    turns += [(2, 0, "user", "no reply"), (3, 0, "assistant", ""), (3, 1, "user", "\\"), (None, 5, "assistant", "x")]
    examples = chat_format.reply_examples(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    got = plain.by_id(chat_format.conversation_digests(examples), "n_turns", "turns_sha256", "loss_chars", "loss_sha256")
    plain.assert_equal(got, plain.chat(turns))


def test_benchmark_passages_survive_edits(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    items = [(k, " ".join(word() for _ in range(rng.randint(15, 60)))) for k in range(40)]
    rows, want = [(-1, None), (-2, " ".join(word() for _ in range(500)))], set()
    for k, text in items:
        changed = text.split()
        for _ in range(len(changed) // 10):
            changed[rng.randrange(len(changed))] = word()
        rows.append((k, " ".join([word(), word(), *changed, word()])))
        want.add((k, k))
    found = find_benchmark_passages(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    got = {(r.doc_id, r.item_id) for r in found.collect()}
    assert got <= want and len(got) >= 0.95 * len(want)


def test_short_benchmark_items_are_found_unchanged(spark):
    items = [(1, "Red green blue"), (1, "red  green blue"), (2, "lamp"), (3, " "), (4, None), (5, "blue red green tall")]
    docs = [(1, "a red GREEN blue b"), (2, "red green"), (3, "blue lamp lamp"), (4, "red green x blue"), (5, None), (6, "blue red green"), (7, "tall")]
    found = find_benchmark_passages(
        spark.createDataFrame([(i, t, 1, 2) for i, t in docs], "doc_id long, text string, id int, item_id int"), spark.createDataFrame(items, "item_id long, text string")
    )
    assert sorted((r.doc_id, r.item_id, r.edits) for r in found.collect()) == [(1, 1, 0), (1, 1, 0), (3, 2, 0)]
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_passages(spark.createDataFrame(docs, "doc_id long, text string"), nothing).count() == 0


def test_a_rare_language_is_known(spark, data_root):
    # Spanish is declared by a handful of rows only.
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").select("doc_id", "text", "lang")
    rare = docs.where("lang = 'es' and length(text) > 500").orderBy("doc_id").limit(8)
    none = F.lit(None).cast("string")
    rows = docs.where("lang != 'es'").union(rare).select(F.col("doc_id").alias("id"), "text", F.col("lang").alias("declared"), *(none.alias(c) for c in ("host", "domain", "suffix")))
    found = identify_languages(rows).join(rare, F.col("id") == F.col("doc_id")).collect()
    assert [r.language for r in found] == ["es"] * 8


def test_languages_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    hidden = F.when(F.col("doc_id") % 4 != 0, F.col("lang"))
    none = F.lit(None).cast("string")
    rows = docs.select(F.col("doc_id").alias("id"), "text", hidden.alias("declared"), F.col("source").alias("host"), none.alias("domain"), none.alias("suffix"))
    found = identify_languages(rows).join(docs, F.col("id") == F.col("doc_id")).where("doc_id % 4 = 0")
    right, n = found.agg(F.avg((F.col("language") == F.col("lang")).cast("int")), F.count("*")).first()
    assert n == 250 and right > 0.95


def test_texts_in_none_of_the_declared_languages(spark, data_root):
    # Spanish is declared nowhere and German under another code; the last rows are made up.
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    made_up = [(-1, "12 - 5501 / 77 ## 9 " * 9, "en"), (-2, "Każdego ranka mój dziadek szedł do lasu, żeby zbierać grzyby i jagody. " * 3, "en")]
    docs = docs.union(spark.createDataFrame(made_up, "doc_id long, text string, lang string"))
    told = F.when(F.col("lang") == "de", "nds").when(F.col("lang") != "es", F.col("lang"))
    none = F.lit(None).cast("string")
    rows = docs.select(F.col("doc_id").alias("id"), "text", told.alias("declared"), *(none.alias(c) for c in ("host", "domain", "suffix")))
    found = identify_languages(rows).join(docs.withColumn("want", F.when(F.col("doc_id") < 0, "und").otherwise(F.coalesce(told, F.lit("und")))), F.col("id") == F.col("doc_id"))
    right = {r.want: r.right for r in found.groupBy("want").agg(F.avg((F.col("language") == F.col("want")).cast("int")).alias("right")).collect()}
    assert right.keys() == {"en", "fr", "nds", "und"} and min(right.values()) > 0.95
    assert {r.language for r in found.where("doc_id < 0").collect()} == {"und"}


def test_stored_documents(spark, data_root):
    for tables in ("sf0.001", "odd"):
        if os.path.isdir(f"{data_root}/{tables}"):
            rows = spark.read.parquet(f"{data_root}/{tables}/documents.parquet").select("doc_id", "text").collect()
            got = plain.by_id(personal_data(spark, f"{data_root}/{tables}"), "n_email", "n_ip", "n_card", "n_phone", "base_sha256")
            plain.assert_equal(got, plain.personal([tuple(r) for r in rows]))


@pytest.mark.parametrize("operator", [exact_duplicates, remove_repeated_strings, remove_repeated_phrases, jaccard_components, find_personal_data])
def test_empty_tables(spark, operator):
    assert operator(spark.createDataFrame([], "doc_id long, text string")).count() == 0
