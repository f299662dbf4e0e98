"""The n-gram join against a comparison of every pair.  All texts are made up for the test."""

import random
from collections import defaultdict

import numpy as np
import pytest

from prodflow.llm.ngram_join import intersections, least_matches, near_duplicates
from prodflow.llm.shingles import shingle_set


def grams(text, words=5):
    found = (text or "").split()
    size = min(words, len(found))
    return {tuple(found[k:k + size]) for k in range(len(found) - size + 1)} if found else set()


def expected(rows, threshold=0.8):
    """(doc_id, class, links) by comparing all pairs."""
    sets = [(i, grams(t)) for i, t in rows if i is not None]
    near = defaultdict(list)
    for x, (i, a) in enumerate(sets):
        for y, (j, b) in enumerate(sets[:x]):
            if a and b and len(a & b) >= threshold * len(a | b):
                near[x].append(y)
                near[y].append(x)
    label = [i for i, _ in sets]
    changed = True
    while changed:
        changed = False
        for x, others in near.items():
            least = min([label[x], *(label[y] for y in others)])
            changed |= least < label[x]
            label[x] = least
    found = [(i, label[x], len(near[x])) for x, (i, _) in enumerate(sets)]
    return sorted(found + [(None, None, 0) for i, _ in rows if i is None], key=str)


def corpus():
    rng = random.Random(3)
    vocabulary = [f"w{k}" for k in range(400)]
    rows = []
    for k in range(60):
        base = [rng.choice(vocabulary) for _ in range(rng.randint(3, 300))]
        for _ in range(rng.choice([1, 1, 2, 6])):
            copy = list(base)
            for _ in range(rng.randint(0, 1 + len(base) // 40)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append((len(rows), " ".join(copy)))
    family = [rng.choice(vocabulary) for _ in range(150)]
    for _ in range(300):  # more near copies than one block holds
        copy = list(family)
        copy[rng.randrange(150)] = rng.choice(vocabulary)
        rows.append((len(rows), " ".join(copy)))
    return rows + [(9000, None), (9001, ""), (9002, " \n"), (None, rows[0][1]), (9003, "one two"), (9004, "one  two"),
                   (9005, "é ü"), (9005, "another text under the same id"), (9006, rows[-1][1]), (9006, rows[-1][1])]


@pytest.mark.parametrize("extra", [False, True])
def test_links_match_all_pairs(spark, extra):
    rows = corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    if extra:  # names that the operator uses itself
        docs = docs.selectExpr("*", "doc_id as set_key", "'x' as leader", "1 as links")
    got = near_duplicates(docs)
    assert sorted(((r.doc_id, r.class_id, r.n_links) for r in got.collect()), key=str) == expected(rows)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_pruning_keeps_likely_pairs():
    assert least_matches(32, 0.8, 1e-6) < 32 * 0.6
    assert least_matches(160, 0.8, 1e-6) < 160 * 0.7
    assert least_matches(160, 0.8, 1e-6) > 160 * 0.5


def test_intersections():
    sets = [np.unique(np.random.default_rng(k).integers(0, 9000, 6000)).astype(np.uint64) for k in range(5)]
    shared = intersections(sets)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            assert shared[i, j] == len(np.intersect1d(a, b))


def test_shingles_do_not_depend_on_piece_borders():
    text = " ".join(f"word{k % 5000}" for k in range(300_000)).encode()
    assert len(shingle_set(text, 5)) == 5000
