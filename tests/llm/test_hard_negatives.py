"""Hard negatives against a search through all pairs.  All vectors are made up for the test."""

import math
import random

from pyspark.sql import functions as F

from prodflow.llm import hard_negatives as H

SCHEMA = "vec_id long, label int, embedding array<float>, score string"


def expected(rows):
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v, _ in rows
            if None not in (i, label, v) and None not in v and all(map(math.isfinite, v))]
    found = set()
    for anchor, own, a in rows:
        if anchor % 10:
            continue
        score = lambda v: sum(x * y for x, y in zip(a, v))
        near = sorted((-score(v), i, label) for i, label, v in rows if i != anchor)
        for p, i, _ in [n for n in near if n[2] == own][:5]:
            negatives = [n for n in near if n[2] != own and 80 * -p <= 100 * -n[0] <= 100 * -p][:5]
            found |= {(anchor, i, k + 1, j, -p, -s) for k, (s, j, _) in enumerate(negatives)}
    return found


def made_rows(n=700, steps=3):
    rng = random.Random(5)
    vector = lambda: [rng.randint(-1, steps) / steps for _ in range(4)]  # few different values, so that scores tie
    rows = [(k, rng.randint(0, 3), vector(), "another column") for k in range(n)]
    rows += [(n + k, 1, [0.5, 0.5, 0.5, 0.5], None) for k in range(150)]  # one very common vector
    rows += [(2000, 77, vector(), None), (2001, 5, [0.0] * 4, None), (2010, 5, [-1.0] * 4, None), (2020, 5, [], None), (2030, 1, [1.0], None)]
    rows += [(2040, None, vector(), None), (2050, 1, None, None), (2060, 1, [1.0, None, 0.0, 0.0], None), (2070, 2, [math.nan] * 4, None),
             (2080, 2, [math.inf, 0.0, 0.0, 0.0], None), (None, 1, vector(), None)]
    rng.shuffle(rows)
    return rows


def test_equals_all_pairs(spark):
    rows = made_rows()
    made = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = H.hard_negatives(made, F.col("vec_id") % 10 == 0).collect()
    assert {tuple(r) for r in found} == expected(rows) and len(found) == len(expected(rows))


def test_blocks_do_not_matter():
    """Candidates of several blocks of rows, merged, give the same windows as those of one."""
    import numpy as np
    rng = np.random.default_rng(3)
    scores = rng.integers(-5, 30, 500)
    among = rng.random(500) < 0.7
    whole = H._first(scores, among, 5)
    order = lambda places: sorted(places, key=lambda p: (-scores[p], p))
    assert order(whole) == order(np.flatnonzero(among))[:5]
    parts = np.concatenate([at + H._first(scores[at:at + 100], among[at:at + 100], 5) for at in range(0, 500, 100)])
    assert order(parts)[:5] == order(whole)


def test_large_components_stay_exact():
    import numpy as np
    a = np.array([[2.0**30, 3.0], [1.0, 1.0]])
    assert H._scores(a, a)[0, 0] == 2**60 + 9


def test_without_anchors_or_rows(spark):
    rows = spark.createDataFrame([(1, 1, [1.0], None), (2, 2, [1.0], None)], SCHEMA)
    assert H.hard_negatives(rows, F.col("vec_id") % 10 == 0).count() == 0
    assert H.hard_negatives(rows.limit(0), F.lit(True)).count() == 0
