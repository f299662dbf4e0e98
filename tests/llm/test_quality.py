"""Counts of the quality rules against plain Python.  All texts are made up for the test."""

import random
import re

from prodflow.llm.quality import quality


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = {}
    for k in range(len(words) - 7):
        windows.setdefault(tuple(words[k:k + 8]), []).append(k)
    repeated = {p for places in windows.values() if len(places) > 1 for k in places for p in range(k, k + 8)}
    lines, seen, again = text.split("\n"), set(), 0
    for line in lines:
        if re.search(r"[^\x20\x09-\x0D]", line):
            again += line in seen
            seen.add(line)
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), again, len(repeated), failed


def prose(rng, n):
    common = ["the", "of", "and", "to", "in", "a", "is", "that"]
    return " ".join(rng.choice(common) if rng.random() < 0.4 else "".join(rng.choices("etaoinshr", k=6)) for _ in range(n)) + "."


def rows():
    rng = random.Random(2)
    texts = ["\n".join(prose(rng, rng.randint(1, 60)) for _ in range(rng.randint(1, 6))) for _ in range(150)]
    texts += [" ".join(rng.choice("ab") for _ in range(rng.randint(1, 80))) for _ in range(150)]
    texts += [texts[0] + "\n" + texts[0], None, "", " \n\t", "é ü #", "same\nsame\n\n\nsame", "word " * 30_000]
    return [(k, t, "en" if k % 3 else None) for k, t in enumerate(texts)] + [(None, texts[0], "xx")]


def test_counts(spark):
    made = rows()
    docs = spark.createDataFrame(made, "doc_id long, text string, lang string").selectExpr("*", "1 as words", "2 as classes")
    found = quality(docs).collect()
    assert len(found) == len(made)
    texts = {k: t for k, t, _ in made}
    for r in found:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == expected(texts.get(r.doc_id, made[0][1]))
        assert not (r.base_failed and r.kept)


def test_prose_is_kept_and_noise_is_not(spark):
    rng = random.Random(4)
    texts = [prose(rng, 200) for _ in range(50)]
    noise = [texts[0].upper().replace(" ", "!! "), " ".join(w + "$$$" for w in texts[1].split())]
    docs = spark.createDataFrame([(k, t, "en") for k, t in enumerate(texts + noise)], "doc_id long, text string, lang string")
    kept = {r.doc_id: r.kept for r in quality(docs).collect()}
    assert all(kept[k] for k in range(50)) and not kept[50] and not kept[51]


def test_separated_word_lists_are_not_kept(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("etaoinshr", k=9))
    texts = [prose(rng, 200) for _ in range(50)] + [" | ".join(word() for _ in range(25)) for _ in range(5)]
    docs = spark.createDataFrame([(k, t, "en") for k, t in enumerate(texts)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in quality(docs).collect() if r.kept} == set(range(50))


def test_without_references(spark):
    docs = spark.createDataFrame([(1, " ".join(f"w{k}" for k in range(30)), "xx")], "doc_id long, text string, lang string")
    assert quality(docs).first().kept
    assert quality(docs.limit(0)).collect() == []
