"""Hard negatives: for an anchor and a row of its own label, the nearest rows of other labels.

Scores are integer inner products, so results are exact and the same on every run.
The vectors of the anchors lie in files that every task reads block by block while
it holds some of the other rows, so vectors are never shuffled.  A task keeps what
can still count: for each anchor its best rows of the same label and, once the
positives are known, the best rows of other labels below each of them.

These candidates are sorted by (anchor, descending score, id) as they are shuffled.
One pass over the sorted rows then gives the result: a positive opens a window of
scores, and the rows that follow fill the windows that are open.  No anchor's rows
are held together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prodflow.llm.files import open_file
from prodflow.llm.storage import written

ROWS = 1 << 16   # vectors that a task holds at a time
ANCHORS = 64     # anchors that are scored against them at once
SCALE = 256      # components count in steps of 1 / SCALE
LOW, HIGH = 80, 100  # a negative has from LOW percent of the positive's score to HIGH

CANDIDATE = "anchor_id long, score long, vec_id long"
NEGATIVE = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def scaled(vector: Column) -> Column:
    """The components as whole numbers."""
    return F.transform(vector, lambda x: F.floor(F.lit(SCALE) * x.cast("double")))


def usable(vector: Column) -> Column:
    """Whether a vector has finite components only."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, lambda x: finite(x.cast("double"))), F.lit(False))


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for the anchors among ``rows (vec_id, label, embedding, ...)``.

    An anchor's positives are its ``positives`` highest-scoring other rows of the
    same label; for each, the result lists the ``negatives`` highest-scoring rows of
    other labels whose score lies within ``LOW`` to ``HIGH`` percent of the
    positive's.  Ties go to the smaller id.

    Rows with a null id, label or vector, or a component that is null or not finite,
    take no part.  Missing components of shorter vectors count as 0.  Of several
    anchors with one id the first by label and vector counts; other rows with
    repeated ids count one by one, but never for the anchor of their id.  Scores
    must fit into 64 bits.  Other columns are ignored.
    """
    known = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable(F.col("embedding"))
    rows = rows.where(known).withColumn("chosen", is_anchor).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), scaled(F.col("embedding")).alias("vector"), "chosen")
    rows = written(rows, "vectors")
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, rows.count() // ROWS)
    searched = rows.drop("chosen").coalesce(tasks)

    anchors = rows.where("chosen").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
    anchors = written(anchors, "anchors")
    own = searched.mapInArrow(_search(anchors, lambda scores, same, other, _: _first(scores, same, positives)), CANDIDATE)
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id"))
    own = written(own.withColumn("place", place).where(F.col("place") <= positives).drop("place"), "positives")

    def below(scores: np.ndarray, same: np.ndarray, other: np.ndarray, limits: list[int]) -> np.ndarray:
        windows = [_first(scores, other & (scores <= p) & (HIGH * scores >= LOW * p), negatives) for p in limits]
        return np.unique(np.concatenate(windows))

    limits = own.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("score").alias("limits"))
    others = searched.mapInArrow(_search(written(anchors.join(limits, "vec_id"), "anchors"), below), CANDIDATE)
    own, others = own.withColumn("positive", F.lit(True)), others.withColumn("positive", F.lit(False))
    order = ["anchor_id", F.desc("score"), "vec_id", "positive"]
    return own.unionAll(others).repartition("anchor_id").sortWithinPartitions(*order).mapInArrow(_windows(negatives), NEGATIVE)


def _first(scores: np.ndarray, among: np.ndarray, k: int) -> np.ndarray:
    """The places of the ``k`` highest ``scores`` where ``among`` is true; the first ones of ties."""
    places = np.flatnonzero(among)
    if len(places) <= k:
        return places
    own = scores[places]
    least = np.partition(own, len(own) - k)[len(own) - k]
    above = places[own > least]
    return np.concatenate([above, places[own == least][:k - len(above)]])


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    """Vectors as the rows of a matrix of doubles, filled up with 0."""
    lengths = np.diff(vectors.offsets.to_numpy())
    matrix = np.zeros((len(lengths), max(lengths, default=0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of two matrices' rows."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    largest = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * width
    return (a @ b.T).astype(np.int64) if largest < 2**53 else a.astype(np.int64) @ b.astype(np.int64).T


def _search(anchors: DataFrame, choose: Callable) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task over rows ``(vec_id, label, vector)`` that gives the candidates that ``choose`` takes for each of the ``anchors``.

    ``choose`` gets the scores of the rows that the task holds, by id, where the
    rows of the anchor's label and of other labels are, and the anchor's limits; it
    returns places.
    """
    files = sorted(anchors.inputFiles())

    def chosen(held: pa.Table) -> Iterator[pa.RecordBatch]:
        held = held.sort_by("vec_id").combine_chunks()
        ids, vectors = held["vec_id"].to_numpy(), _matrix(held["vector"].chunk(0))
        names, labels = np.unique(held["label"].to_numpy(), return_inverse=True)
        codes = {name: code for code, name in enumerate(names)}
        for path in files:
            with open_file(path) as stream:
                for block in pq.ParquetFile(stream).iter_batches(ANCHORS):
                    found, scores = [], _scores(_matrix(block["vector"]), vectors)
                    for row, anchor in zip(scores, block.drop_columns("vector").to_pylist()):
                        same, others = labels == codes.get(anchor["label"], -1), ids != anchor["vec_id"]
                        places = choose(row, same & others, ~same & others, anchor.get("limits"))
                        found.append((np.full(len(places), anchor["vec_id"]), row[places], ids[places]))
                    if found:
                        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["anchor_id", "score", "vec_id"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= ROWS:
                yield from chosen(pa.Table.from_batches(held))
                held = []
        if sum(map(len, held)):
            yield from chosen(pa.Table.from_batches(held))

    return search


def _windows(most: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A pass over candidates in the order (anchor, descending score, id) that lists up to ``most`` negatives for each positive."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, windows, tied = None, [], []  # windows: [positive id, its score, negatives so far]
        for batch in batches:
            found = []
            for anchor, score, vec_id, positive in zip(*(column.to_pylist() for column in batch.columns)):
                if anchor != current:
                    current, windows, tied = anchor, [], []
                if tied and tied[0][0] != score:
                    tied = []
                if positive:
                    window = [vec_id, score, 0]
                    windows.append(window)
                    reached = [(window, negative) for negative in tied]  # as near as the positive, with smaller ids
                else:
                    if len(tied) < most:
                        tied.append((score, vec_id))
                    windows = [w for w in windows if w[2] < most and HIGH * score >= LOW * w[1]]
                    reached = [(window, (score, vec_id)) for window in windows]
                for window, (near, negative) in reached:
                    if HIGH * near >= LOW * window[1]:
                        window[2] += 1
                        found.append((anchor, window[0], window[2], negative, window[1], near))
            columns = list(zip(*found)) or [[]] * 6
            types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"])

    return read
