"""Batches of a backlog: bounds, coverage, and a stop between two of them.  All messages are made up for the test."""

import random

import pytest
from prodflow.streaming import backlog as B

MESSAGE = "seq_no BIGINT, shard_key STRING, payload STRING"


@pytest.mark.parametrize("limit", [1, 900, 10**9])
def test_batches_are_bounded_and_cover_all(spark, limit):
    rng = random.Random(1)
    sizes = {3 * k: rng.choice([0, 1, 20, 60, 400, 2000]) for k in range(900)}
    rows = spark.createDataFrame([(k // 200, k, n) for k, n in sizes.items()], "task int, seq_no long, bytes long").repartition(4)
    batches = sorted(B.byte_bounded_batches(rows, limit).collect())
    covered = [k for b in batches for k in sizes if b.first_seq_no <= k <= b.last_seq_no]
    assert covered == sorted(sizes)
    for b in batches:
        own = [n for k, n in sizes.items() if b.first_seq_no <= k <= b.last_seq_no]
        assert b.payload_bytes == sum(own) and (sum(own) <= limit or len(own) == 1)
    assert len(batches) <= 2 + 2 * sum(n > limit / 8 for n in sizes.values()) + sum(sizes.values()) / (limit * 7 / 8)
