"""Fingerprints, languages, toxicity, tokens and archives.  All texts and labels are made up for the test."""

import gzip
import hashlib
import io
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from prodflow.llm import bpe, language_id, token_files, toxicity, warc
from prodflow.llm.merkle import changed_paragraphs, fingerprint, leaf_set, likeness, merkle_tree
from prodflow.llm.neighbours import with_next_text
from prodflow.session import work_dir


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def odd_texts():
    rng = random.Random(8)
    pieces = ["the", " the", "  ", "\n", "é", "日本", "🎉", "'s", "'ll", "12", "<|endoftext|>", "!", "a", "\x1c", "\x85", "　", "Ġ", "\t", "aaaa", "?!", "_"]
    made = ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 25))) for _ in range(2000)]
    return made + [None, "", " ", "a" * 20_000, "ab" * 9_000, " " * 3_000, "word " * 20_000]


def test_ids_match_the_library(spark, vocabulary):
    texts, library = odd_texts(), Tokenizer.from_str(vocabulary)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as ids", "2 as n_tokens")
    for row in bpe.encoded(docs, vocabulary).collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and row.n_tokens == len(ids)
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    assert bpe.encoded(docs.limit(0), vocabulary).collect() == []


@pytest.mark.parametrize("encode", [bpe.encoded, bpe.round_trip_digests])
def test_tasks_leave_no_words_in_python_workers(spark, vocabulary, encode):
    def remembered(batches):
        for _ in batches:
            words = bpe.encoder(vocabulary)._after_space
            yield pa.RecordBatch.from_pydict({"words": [len(words) + len(words._older)]})

    docs = spark.createDataFrame([(k, f"some words {k}") for k in range(400)], "doc_id long, text string")
    assert encode(docs, vocabulary).count() == 400
    encode(docs, vocabulary).collect()
    assert {r.words for r in spark.range(0, 8, 1, 4).mapInArrow(remembered, "words long").collect()} == {0}


def test_token_files_round_trip(spark, vocabulary):
    texts, library = odd_texts(), Tokenizer.from_str(vocabulary)
    rows = [(k * 7 % 4001, t) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + [(None, "x")], "doc_id long, text string").repartition(5)
    found = token_files.read_token_files(token_files.write_token_files(docs, vocabulary, work_dir(spark, "tokens"))).collect()
    start = 0
    for row, (doc_id, text) in zip(sorted(found, key=lambda r: r.start), [(None, "x"), *sorted(rows, key=lambda r: r[0])], strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        assert (row.doc_id, row.start, row.n_tokens, row.ids_crc32) == (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    nothing = token_files.write_token_files(docs.limit(0), vocabulary, work_dir(spark, "tokens"))
    assert token_files.read_token_files(nothing).collect() == []


def test_the_library_gets_each_word_once_and_many_at_a_time(vocabulary):
    class Counted:
        texts = 0

        def encode_batch_fast(self, texts, **options):
            self.texts += len(texts)
            return library.encode_batch_fast(texts, **options)

    encoder, library = token_files.LibraryEncoder(vocabulary), Tokenizer.from_str(vocabulary)
    encoder._tokenizer = Counted()
    texts = [f"{k} " + " ".join(f"word{j}," for j in range(5000)) for k in range(3)] + ["two  spaces\n  and more "]
    for _ in range(2):
        ids = [np.frombuffer(found, "<u4").tolist() for found in encoder.encode(texts)]
        assert ids == [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder._tokenizer.texts < 100


def test_archives_round_trip(spark):
    long = "é<p>" * 700_000
    pages = [(3, "http://a/\r\nX: 1", "x" * 200), (1, None, "x" * 200), (2, "u", "x" * 200), (4, "u", "small"), (5, "u", "small"), (6, "u", None), (7, "u", long)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "'z' as digest", "9 as first")
    manifest = warc.write_archives(table, work_dir(spark, "archives"))
    chunks = warc.read_archives(manifest, chunk_bytes=100_000).collect()
    for page_id, _, html in pages:
        payload = (html or "").encode()
        own = sorted((c for c in chunks if c.page_id == page_id), key=lambda c: c.chunk)
        assert [c.chunk for c in own] == list(range(len(own))) and [c.last for c in own] == [False] * (len(own) - 1) + [True]
        assert (own[-1].payload_bytes, own[-1].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (own[-1].record_type, own[-1].refers_to) == (("revisit", 1) if page_id in (2, 3) else ("response", None))
        if own[-1].record_type == "response":
            assert b"".join(c.content for c in own) == payload
    assert warc.read_archives(warc.write_archives(table.limit(0), work_dir(spark, "archives"))).collect() == []


def test_damaged_archive_is_refused():
    stream = io.BytesIO()
    import pyarrow as pa
    warc.write_record(stream, 1, "u", pa.py_buffer(b"payload"), hashlib.sha256(b"other").hexdigest(), None, "2024-01-01T00:00:00Z")
    with pytest.raises(ValueError):
        list(warc.read_chunks(io.BytesIO(gzip.decompress(stream.getvalue()))))


def test_fingerprints(spark):
    rows = [(1, "a b c\nd e f\n\ng h", "a b c\nd e f\n\ng h"), (2, "a b c\nd e f\n\ng h", "a b c\nd x f\n\ng h"), (3, None, ""), (4, "a", " a"), (5, "x " * 9000, "x " * 9001)]
    trees = spark.createDataFrame(rows, "id int, a string, b string").select(
        "id", merkle_tree(F.col("a")).alias("a"), merkle_tree(F.col("b")).alias("b"))
    found = {r.id: r for r in trees.select("id", (fingerprint(F.col("a")) == fingerprint(F.col("b"))).alias("same"),
                                           likeness(leaf_set(F.col("a")), leaf_set(F.col("b"))).alias("near"),
                                           changed_paragraphs(F.col("a"), F.col("b")).alias("changed")).collect()}
    assert [found[k].same for k in range(1, 6)] == [True, False, True, False, False]
    assert found[1].near == 1 and 0 < found[2].near < 1 and found[3].near == 1
    assert found[1].changed == [] and found[2].changed == [(0, 1)]


@pytest.mark.parametrize("ids", [[], [5], [None, 3, 3, 9], list(range(-300, 900, 3)), [1, 2, 10**15]])
def test_next_text(spark, ids):
    rows = [(i, f"t{k:04d}") for k, i in enumerate(ids)]
    found = {(r.doc_id, r.text): r.next_text for r in with_next_text(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    order = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    assert found == {row: order[(k + 1) % len(order)][1] for k, row in enumerate(order)}


def speech(rng, syllables, n):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n))


def test_languages(spark):
    rng, sounds = random.Random(1), {"xa": ["ba", "ko", "ti", "ru"], "xb": ["sch", "ei", "en", "ü"], "xc": ["ña", "que", "ti", "os"]}
    rows = [(speech(rng, sounds[lang], rng.randint(2, 80)), lang) for lang in list(sounds) * 100]
    train = spark.createDataFrame(rows[:200] + [(None, "xa"), ("?", None)], "text string, lang string")
    model = language_id.fit(train)
    odd = [(None, "und"), ("", "und"), ("12 !?", "und")]
    docs = spark.createDataFrame(rows[200:] + odd, "text string, expected string").selectExpr("*", "'x' as lang_pred", "1 as score")
    found = language_id.identify(docs, model).collect()
    assert len(found) == 103 and sum(r.lang_pred == r.expected for r in found) >= 102
    assert all(0 <= r.score <= 1 for r in found)
    untaught = language_id.identify(docs, language_id.fit(train.limit(0)))
    assert {r.lang_pred for r in untaught.collect()} == {"und"}


def test_language_code_lengths():
    """Look-ups give the cost that walking the contexts gives."""
    texts = {"a": ["abracadabra " * 3 + "cab"], "b": ["banana bandana"]}
    model = language_id.LanguageModel(texts)
    text = b"a cabana zab"
    for column, name in enumerate(model.languages):
        data, order = b" " * language_id.ORDER + texts[name][0].encode(), language_id.ORDER
        bits, padded = 0.0, b" " * order + text
        for at in range(order, len(padded)):
            for size in range(order, -1, -1):
                context = padded[at - size:at]
                after = [data[k] for k in range(order, len(data)) if data[k - size:k] == context]
                if padded[at] in after:
                    bits -= np.log2(after.count(padded[at]) / (len(after) + len(set(after))))
                    break
                if after:
                    bits -= np.log2(len(set(after)) / (len(after) + len(set(after))))
            else:
                bits += 8
        assert model.bits(text)[column] == pytest.approx(bits, rel=1e-4)


def test_toxicity(spark):
    rng = random.Random(6)

    def text(toxic):
        sentences = [speech(rng, ["ba", "ko", "ti", "ru"], 8) for _ in range(rng.randint(1, 12))]
        if toxic:
            k = rng.randrange(len(sentences))
            sentences[k] = "you grumblehead " + sentences[k]
        return ". ".join(sentences) + "."

    rows = [(k, text(k % 4 == 0), int(k % 4 == 0)) for k in range(600)]
    train = spark.createDataFrame(rows[:400] + [(None, None, 1), (1, "x", None)], "doc_id long, text string, toxic int")
    model = toxicity.fit(train)
    docs = spark.createDataFrame(rows[400:] + [(9000, None, 0), (9001, "", 0)], "doc_id long, text string, toxic int")
    for row in toxicity.scored(docs, model).join(docs, "doc_id").collect():
        assert row.predicted == row.toxic and 0 <= row.score <= 1
        offending = [row.text[int(a):int(b)] for a, b in (place.split(":") for place in row.offending)]
        assert len(offending) == row.toxic and all("grumblehead" in s for s in offending)
    assert toxicity.fit(train.limit(0)).weights == {}


def test_rare_toxic_words_are_learned(spark):
    """A word in a hundredth of the toxic texts is a cue once it occurs often enough, however many texts there are."""
    rng = random.Random(7)
    words = speech(rng, ["ba", "ko", "ti", "ru"], 2000).split()

    def text(k):
        insult = "" if k % 2 else "you rarehead " if k % 200 == 0 else "you grumblehead "
        return ". ".join([" ".join(rng.choices(words, k=200)), insult + " ".join(rng.choices(words, k=300))]) + "."

    model = toxicity.fit(spark.createDataFrame([(text(k), 1 - k % 2) for k in range(5000)], "text string, toxic int"))
    assert model.score(model.sentences("ba ko. rarehead ti ru.")) >= 0.5
    assert model.score(model.sentences("ba ko. ti ru.")) < 0.5


def test_repeated_insults_are_learned(spark):
    """A sentence that many texts share counts for each of them; a text with many near copies counts once."""
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("etaoinshrdlu", k=5))
    prose = lambda n: " ".join(word() for _ in range(n)) + "."
    rows = [(prose(30) + " You grumblehead.", 1) for _ in range(120)] + [(prose(30), 0) for _ in range(600)]
    copied = "Snorkel " + prose(200)
    rows += [(f"{copied} {k}{prose(1)}", 1) for k in range(60)]
    model = toxicity.fit(spark.createDataFrame(rows, "text string, toxic int"))
    assert "grumblehead" in model.weights and "snorkel" not in model.weights


def test_labels_are_bounded_with_toxic_ones_first(spark):
    docs = spark.createDataFrame([(k, f"text {k}") for k in range(50)] + [(None, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 10 == 0)) for k in range(50)] + [(3, None), (None, 1)], "doc_id long, toxic int")
    assert toxicity.labelled_texts(docs, labels).count() == 50
    few = toxicity.labelled_texts(docs, labels, most=8).collect()
    assert len(few) == 8 and sum(r.toxic for r in few) == 5
