"""A Merkle manifest of a dataset: one digest for all rows, and a short proof for each.

Rows are leaves.  Every source has a tree of its own, in the order of ``doc_id``:
runs of ``FANOUT`` digests are hashed together until one, the source's subroot, is
left.  The subroots form a last tree in the same way, whose top is the root.

The trees are stored by content, as records from a digest to the digests of its
children.  A stored row holds the records of a segment, ``STEPS`` levels under one
digest.  The path of a leaf is found from the root down: the digits of its rank say
which child to follow, and the children passed by are the proof.  Segments are
walked once for all leaves below them, so only the last segment of a path is
walked for each leaf.  A reversed path leads from the leaf back to the root.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from prodflow.llm.storage import written

FANOUT = 3
STEPS = 4  # levels of a segment
WIDTH = FANOUT**STEPS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

PATH = "array<struct<before: string, after: string>>"
SEGMENT = "source string, place long, size long, height int, digest string, records array<struct<digest: string, children: array<string>>>"
ENDS = f"array<struct<digest: string, steps: {PATH}>>"
_ENDS = pa.list_(pa.struct([("digest", pa.string()), ("steps", pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())])))]))
_RECORDS = pa.list_(pa.struct([("digest", pa.string()), ("children", pa.list_(pa.string()))]))


def row_digest(*fields: Column) -> Column:
    """SHA-256, in hexadecimal, of a row: its values with their sizes in bytes, so that no two rows read the same; ``-`` for null."""
    text = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in text]).cast("binary"), 256)


def parent(children: list[str]) -> str:
    return sha256("".join(children).encode()).hexdigest()


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf digest and its path, from the leaf up, lead to."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]).cast("binary"), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 of the digests that a path holds, in its order."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "").cast("binary"), 256)


def with_proofs(leaves: DataFrame) -> DataFrame:
    """Adds ``subroot``, ``root`` and ``path`` to ``leaves (source, doc_id, leaf, ...)``, in place of columns of these names.

    ``leaf`` is the digest of a row, as of ``row_digest``.  ``path`` lists, from the
    leaf up, the digests before and after the own one in its run, concatenated.
    A null source is a source like any other and comes first, as do rows without an
    id within their source; rows with equal ids are ordered by leaf.  Other columns stay.
    """
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "path")]
    rows = written(leaves, "manifest-leaves").select(F.col("source").cast("string").alias("source"), "doc_id", F.col("leaf").alias("digest"), F.struct(*kept).alias("row"))
    rows = _ranked(rows, ["source"], ["doc_id", "digest"])
    trees = _segments(rows)
    tops = reduce(DataFrame.unionAll, [t.where("size = 1").select("source", "digest", F.lit(k).alias("level")) for k, t in enumerate(trees)])
    sources = _ranked(tops.select(F.lit("").alias("tree"), "source", "digest", F.struct("source", "level", "digest").alias("row")), ["tree"], ["source"])
    sources = sources.drop("source").withColumnRenamed("tree", "source")
    top = _segments(sources)
    start = top[-1].select("source", F.lit(len(top) - 1).alias("level"), "digest", F.col("digest").alias("root"), F.array().cast(PATH).alias("path"))
    subroots = written(_walked(sources, top, start).select("row.*", "root", "path"), "manifest-sources")
    found = _walked(rows, trees, subroots.select("source", "level", "digest", F.struct("root", F.col("digest").alias("subroot")).alias("root"), "path"))
    return found.select(*[F.col("row")[c].alias(c) for c in kept], "root.subroot", "root.root", F.reverse("path").alias("path"))


def _ranked(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """Adds ``place``, from 0, in the order of each group, and ``size``, the number of its rows.

    Rows are dealt out by range, so a group of any size is sorted by many tasks.
    What is counted per group afterwards is one row for each task that holds some of it.
    """
    keys = [*group, *order]
    rows = rows.withColumn("copy", F.monotonically_increasing_id())  # parts equal rows, so that they need not share a task
    rows = rows.repartitionByRange(*keys, "copy").sortWithinPartitions(*keys, "copy").withColumn("at", F.monotonically_increasing_id()).drop("copy")
    rows = written(rows, "manifest-order").withColumn("task", F.shiftright("at", 33))
    runs = rows.groupBy(*group, "task").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy(*group)
    before = F.coalesce(F.sum("n").over(whole.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select(*[F.col(c).alias(f"run_{c}") for c in group], F.col("task").alias("run_task"),
                       (before - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("size"))
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"run_{c}")) for c in group], F.col("task") == F.col("run_task"))
    return rows.join(runs, same).select(*[c for c in rows.columns if c not in ("at", "task")], (F.col("at") + F.col("shift")).alias("place"), "size")


def _segments(leaves: DataFrame) -> list[DataFrame]:
    """The stored trees over ``leaves (source, place, size, digest)``, by level from the bottom.

    A row is a segment: its place among the ``size`` segments of its source and
    level, its top digest and the records below that.
    """
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for source, place, size, digests in zip(*(column.to_pylist() for column in batch.columns)):
                height, records = 0, []
                while len(digests) > 1 or size > WIDTH and height < STEPS:
                    runs = [digests[k:k + FANOUT] for k in range(0, len(digests), FANOUT)]
                    digests = [parent(run) for run in runs]
                    records += [{"digest": digest, "children": run} for digest, run in zip(digests, runs)]
                    height += 1
                rows.append((source, place, -(-size // WIDTH), height, digests[0], records))
            columns = list(zip(*rows)) or [[]] * 6
            types = [pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.string(), _RECORDS]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             ["source", "place", "size", "height", "digest", "records"])

    levels: list[DataFrame] = []
    while not levels or not leaves.isEmpty():
        digests = F.array_sort(F.collect_list(F.struct("place", "digest")))["digest"]  # WIDTH at most
        runs = leaves.groupBy("source", "size", F.expr(f"place div {WIDTH}").alias("run")).agg(digests.alias("digests"))
        levels.append(written(runs.select("source", "run", "size", "digests").mapInArrow(fold, SEGMENT), "manifest-segments"))
        leaves = levels[-1].where("size > 1")
    return levels


def _followed(records: dict[str, list[str]], digest: str, height: int, rank: int) -> dict:
    """The digest that the digits of ``rank`` lead to, and the children passed by at each step."""
    steps = []
    for level in reversed(range(height)):
        children, digit = records[digest], rank // FANOUT**level % FANOUT
        steps.append({"before": "".join(children[:digit]), "after": "".join(children[digit + 1:])})
        digest = children[digit]
    return {"digest": digest, "steps": steps}


def _walked(leaves: DataFrame, levels: list[DataFrame], starts: DataFrame) -> DataFrame:
    """``(row, root, path)`` of all ``leaves (source, place, row, ...)``, with paths from the root down.

    ``starts (source, level, digest, root, path)`` holds the top of each tree and the
    path that leads there.
    """
    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch, ends = whole.slice(at, 256), []
                for digest, height, records, ranks in zip(*(batch.column(k).to_pylist() for k in range(4))):
                    below = {record["digest"]: record["children"] for record in records}
                    ends.append([_followed(below, digest, height, rank) for rank in ranks])
                yield pa.RecordBatch.from_arrays([*batch.columns[4:], pa.array(ends, _ENDS)], [*batch.schema.names[4:], "ends"])

    here = None
    for level in reversed(range(len(levels))):
        tops = starts.where(F.col("level") == level).select("source", F.lit(0).cast("long").alias("place"), "digest", "root", "path")
        here = tops if here is None else here.unionAll(tops)
        below = leaves if level == 0 else levels[level - 1].withColumn("row", F.lit(None).cast("string"))
        rank = F.struct((F.col("place") % WIDTH).alias("rank"), "row")
        below = below.groupBy("source", F.expr(f"place div {WIDTH}").alias("place")).agg(F.collect_list(rank).alias("rows"))  # WIDTH at most
        below = below.toDF("own_source", "own_place", "rows")
        stored = levels[level].select("digest", "height", "records").dropDuplicates(["digest"])
        found = here.join(below, F.col("source").eqNullSafe(F.col("own_source")) & (F.col("place") == F.col("own_place"))).join(stored, "digest")
        found = found.select("digest", "height", "records", F.col("rows")["rank"].alias("ranks"), "source", "place", "root", "path", "rows")
        kept = StructType(found.schema.fields[4:]).add("ends", DataType.fromDDL(ENDS))
        found = found.mapInArrow(follow, kept).select("source", "place", "root", "path", F.explode(F.arrays_zip("rows", "ends")).alias("own"))
        path = F.concat("path", "own.ends.steps").alias("path")
        if level == 0:
            return found.select("own.rows.row", "root", path)
        here = written(found.select("source", (F.col("place") * WIDTH + F.col("own.rows.rank")).alias("place"), "own.ends.digest", "root", path),
                       "manifest-paths")
    raise ValueError("a tree has at least one level")
