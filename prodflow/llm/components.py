"""Connected components of an edge table, without bringing edges to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodflow.llm.storage import written


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows ``(node, root)``: every node of ``edges (a, b)`` with the smallest node it is connected to.

    Alternates the large-star and small-star steps (Kiveris et al. 2014), which
    need a number of rounds logarithmic in the component size.  Each step is an
    aggregation to the smallest neighbour and a join back, so a node with very
    many edges is neither gathered in one row nor in one task.
    """
    stars = written(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    size = _checksum(stars)
    while size[0]:
        both = stars.unionAll(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _joined_to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = written(large.where("a <> b").distinct(), "edges")
        small = _joined_to_smallest(large)
        stars = small.select(F.col("b").alias("a"), F.col("m").alias("b")).unionAll(small.select("a", F.col("m").alias("b")))
        stars = written(stars.where("a <> b").distinct(), "edges")
        before, size = size, _checksum(stars)
        if size == before:
            break
    roots = stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionAll(roots.select(F.col("root").alias("node"), "root").distinct())


def _joined_to_smallest(edges: DataFrame) -> DataFrame:
    """Each edge with ``m``, the smallest of its first node and that node's neighbours."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return edges.join(smallest, "a")


def _checksum(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    return row[0], row[1]
