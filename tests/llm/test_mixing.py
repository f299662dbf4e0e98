"""Targets and copies of the mix.  All rows are made up for the test."""

import random

import pytest

from prodflow.llm import mixing
from prodflow.llm.queries import weighted_targets


def filled(sizes, weights, most=3):
    """Shares by weight, capped one source at a time."""
    total, targets, free = sum(sizes), {}, set(range(len(sizes)))
    while free:
        left, weight = total - sum(targets.values()), sum(weights[k] for k in free)
        over = {k for k in free if left * weights[k] / weight >= most * sizes[k]}
        for k in over or free:
            targets[k] = most * sizes[k] if over else left * weights[k] / weight
        free -= over or free
    return [targets[k] for k in range(len(sizes))]


def mix(spark, rows, most=3):
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long").withColumn("draw", mixing.draw_of("doc_id"))
    return mixing.applied(docs, mixing.plan(docs, weighted_targets(docs), most)).toPandas()


def test_targets_and_taken_sizes(spark):
    rng = random.Random(5)
    rows = [(k, rng.choice(["a", "a", "a", "b", "c", "é", None]), rng.choice([0, rng.randint(1, 400), rng.randint(1, 4000)])) for k in range(3000)]
    rows += [(5000, "tiny", 7), (5001, "empty", 0), (5002, "a", 200_000)]
    found = mix(spark, rows)
    names = ["a", "b", "c", "empty", "tiny", "é", None]
    sizes = [sum(s for _, source, s in rows if source == name) for name in names]
    expected = dict(zip(names, filled(sizes, [5, 2, 1, 5, 2, 1, 5])))
    assert len(found) == len(rows)
    assert found.copies.between(0, 3).all()
    for name, group in found.groupby(found.source.fillna("-")):
        target = expected[None if name == "-" else name]
        assert group.target.iloc[0] == pytest.approx(target)
        assert (group["size"] * group.copies).sum() == pytest.approx(target, abs=max(20, 0.001 * target))
    again = mix(spark, rows[::-1])
    assert found.set_index("doc_id").copies.sort_index().equals(again.set_index("doc_id").copies.sort_index())


def test_empty_tables_and_equal_rows(spark):
    assert len(mix(spark, [])) == 0
    assert mix(spark, [(None, None, 5)] * 4).copies.tolist() == [1] * 4
