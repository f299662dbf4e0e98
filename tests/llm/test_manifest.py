"""Dataset manifests against plain recursion.  All rows are made up for the test."""

from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from prodflow.llm import manifest

FIELDS = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*values):
    parts = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values]
    return sha256("".join(parts).encode()).hexdigest()


def climb(nodes):
    """The top of a tree over ``nodes``, and the proof of each: per level the digests before and after its own."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[k:k + 3] for k in range(0, len(nodes), 3)]
        for path, place in zip(paths, at):
            run = runs[place // 3]
            path.append(("".join(run[:place % 3]), "".join(run[place % 3 + 1:])))
        nodes, at = [sha256("".join(run).encode()).hexdigest() for run in runs], [place // 3 for place in at]
    return nodes[0], paths


def expected(rows):
    key = lambda r: (r[1] is not None, (r[1] or "").encode())
    trees = []
    for _, own in groupby(sorted(rows, key=lambda r: (*key(r), r[0] is not None, r[0] or 0, digest(*r))), key):
        leaves = [digest(*r) for r in own]
        trees.append((leaves, *climb(leaves)))
    root, above = climb([subroot for _, subroot, _ in trees])
    return sorted((leaf, subroot, root, tuple(path + top))
                  for (leaves, subroot, paths), top in zip(trees, above) for leaf, path in zip(leaves, paths))


def proofs(spark, rows):
    docs = spark.createDataFrame(rows, FIELDS).withColumn("leaf", manifest.row_digest(*map(F.col, manifest.FIELDS)))
    return manifest.with_proofs(docs.withColumn("root", F.lit("another column of this name")))


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 3, "b": 4, None: 2}, {"hot": 7000, "é": 82, "z": 81, "": 1, None: 250}])
def test_equals_recursion(spark, sizes):
    rows = [(7 * k % 6577 if k % 50 else None, source, "en" if k % 3 else None, k, f"text {k % 40}\n" * (k % 4)) for source, n in sizes.items() for k in range(n)]
    rows += rows[:2]
    found = [(r.leaf, r.subroot, r.root, tuple(map(tuple, r.path))) for r in proofs(spark, rows).collect()]
    assert sorted(found) == expected(rows)


def test_many_sources(spark):
    rows = [(k, f"s{k % 300}", None, None, None) for k in range(600)]
    found = [(r.leaf, r.subroot, r.root, tuple(map(tuple, r.path))) for r in proofs(spark, rows).collect()]
    assert sorted(found) == expected(rows)


def test_paths_verify_leaves(spark):
    rows = proofs(spark, [(k, "ab"[k % 2], None, 3, "é\n" * k) for k in range(20)])
    right = rows.select((manifest.folded(F.col("leaf"), F.col("path")) == F.col("root")).alias("right"),
                        (manifest.folded(F.sha2(F.lit("x").cast("binary"), 256), F.col("path")) == F.col("root")).alias("wrong"),
                        manifest.proof_digest(F.col("path")).alias("proof"), "path").collect()
    assert all(r.right and not r.wrong for r in right)
    assert all(r.proof == sha256("".join(b + a for b, a in r.path).encode()).hexdigest() for r in right)


def test_empty_table(spark):
    assert proofs(spark, []).count() == 0
