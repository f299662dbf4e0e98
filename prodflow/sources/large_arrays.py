"""JSON array files of any size, read by many tasks.

A file is cut behind closing braces, wherever they stand, and every chunk is
summarised on its own: how many quotes it holds, and how deep the nesting goes and
which braces could end an element, both for a chunk that starts outside of a text and
for one that starts inside.  Running sums over these summaries then tell where in the
array each chunk really starts, and the elements are cut out side by side.  Only
elements that cross a border between chunks are put together afterwards.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prodflow.session import work_dir

CHUNK_BYTES = 8 << 20

CHUNKS = ("file_name string, file_size long, block long, chunk long, data binary, size long, quotes long, "
          "outside struct<depth: long, ends: map<long, long>>, inside struct<depth: long, ends: map<long, long>>")
PARTS = "file_name string, block long, chunk long, position long, whole boolean, element string"
_STATE = pa.struct([("depth", pa.int64()), ("ends", pa.map_(pa.int64(), pa.int64()))])

_STEP = np.zeros(256, np.int8)
_STEP[[ord("["), ord("{")]], _STEP[[ord("]"), ord("}")]] = 1, -1
_BEFORE = {True: re.compile(rb"[ \t\r\n]*\[[ \t\r\n]*"), False: re.compile(rb"[ \t\r\n]*,[ \t\r\n]*")}
_AFTER = {True: re.compile(rb"[ \t\r\n]*\[[ \t\r\n]*\][ \t\r\n]*\}"), False: re.compile(rb"[ \t\r\n]*\][ \t\r\n]*\}")}


def _quotes(raw: np.ndarray) -> np.ndarray:
    """Where texts begin and end: the quotes that no backslash escapes."""
    quotes = np.flatnonzero(raw == ord('"'))
    slashes = np.flatnonzero(raw == ord("\\"))
    if len(slashes):
        order = np.arange(len(slashes))
        first = np.maximum.accumulate(np.where(np.diff(slashes, prepend=-2) > 1, order, 0))  # of the run that each backslash is in
        escapes = slashes[(order - first) % 2 == 0] + 1  # what follows an odd one; the next backslash, or what the run ends at
        quotes = quotes[~np.isin(quotes, escapes, assume_unique=True)]
    return quotes


def _brackets(raw: np.ndarray, quotes: np.ndarray, inside: bool) -> tuple[np.ndarray, np.ndarray]:
    """Places of the brackets outside of texts, and the depth behind each, counted from the start."""
    places = np.flatnonzero(_STEP[raw])
    places = places[(np.searchsorted(quotes, places) + inside) % 2 == 0]
    return places, np.cumsum(_STEP[raw[places]], dtype=np.int64)


def _summary(raw: np.ndarray, quotes: np.ndarray, inside: bool) -> dict:
    """How much deeper the chunk ends than it starts, and how many closing braces lead to each depth."""
    places, depth = _brackets(raw, quotes, inside)
    ends, counts = np.unique(depth[raw[places] == ord("}")], return_counts=True)
    return {"depth": int(depth[-1]) if len(depth) else 0, "ends": list(zip(ends.tolist(), counts.tolist()))}


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins ``(file_name, file_size, block, piece)`` rows into chunks and summarises them."""
    held, size, key, number = [], 0, None, 0

    def chunk() -> pa.RecordBatch:
        data = b"}".join(held) + b"}"
        raw = np.frombuffer(data, np.uint8)
        quotes = _quotes(raw)
        return pa.RecordBatch.from_arrays(
            [pa.array([key[0]], pa.string()), *(pa.array([v], pa.int64()) for v in (key[1], key[2], number)), pa.array([data], pa.binary()),
             pa.array([len(data)], pa.int64()), pa.array([len(quotes)], pa.int64()),
             *(pa.array([_summary(raw, quotes, inside)], _STATE) for inside in (False, True))],
            ["file_name", "file_size", "block", "chunk", "data", "size", "quotes", "outside", "inside"])

    for batch in batches:
        for *own, piece in zip(*(column.to_pylist() for column in batch.columns[:3]), batch.column(3)):
            if held and (own != key or size >= CHUNK_BYTES):
                yield chunk()
                held, size, number = [], 0, number + 1
            key = own
            held.append(piece.as_buffer().to_pybytes())
            size += len(held[-1]) + 1
    if held:
        yield chunk()


def _elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cuts chunks ``(file_name, block, chunk, data, inside, depth, position)`` into elements and parts of such.

    Spark hands over several chunks at once; only one of them is copied at a time.
    """
    for batch in batches:
        own = (column.to_pylist() for k, column in enumerate(batch.columns) if k != 3)
        for name, block, chunk, inside, depth, position, data in zip(*own, batch.column(3)):
            data = data.as_buffer().to_pybytes()
            raw, found = np.frombuffer(data, np.uint8), []
            places, depths = _brackets(raw, _quotes(raw), inside)
            depths = depths + depth
            starts = places[(raw[places] == ord("{")) & (depths == 2)]
            ends = places[(raw[places] == ord("}")) & (depths == 1)] + 1
            at = 0
            if inside or depth > 1:  # the chunk starts within an element
                at = int(ends[0]) if len(ends) else len(data)
                found.append((position, False, data[:at]))
                position, ends = position + (len(ends) > 0), ends[1:]
            for k, start in enumerate(starts.tolist()):
                if not _BEFORE[position == 0].fullmatch(data, at, start):
                    raise ValueError(f"export file is not an array of objects: {name}, before element {position}")
                at = int(ends[k]) if k < len(ends) else len(data)
                found.append((position, k < len(ends), data[start:at]))
                position += 1
            if at < len(data) and not _AFTER[position == 0].fullmatch(data, at):
                raise ValueError(f"export file is not an array of objects: {name}, after element {position - 1}")
            n = len(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * n, pa.string()), pa.array([block] * n, pa.int64()), pa.array([chunk] * n, pa.int64()),
                 pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.bool_()),
                 pa.array([f[2].decode() for f in found], pa.string())], ["file_name", "block", "chunk", "position", "whole", "element"])


def _with_sum_before(chunks: DataFrame, name: str, value: Column) -> DataFrame:
    """Adds the sum of ``value`` over all earlier chunks of the same file.

    Blocks are summed first, so no task sees more than the chunks of a block or one
    row for each block of a file.
    """
    chunks = chunks.withColumn("_value", value)
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    blocks = chunks.groupBy("file_name", "block").agg(F.sum("_value").alias("_total"))
    before = F.coalesce(F.sum("_total").over(earlier.partitionBy("file_name").orderBy("block")), F.lit(0))
    blocks = blocks.select("file_name", "block", before.alias("_blocks"))
    within = F.coalesce(F.sum("_value").over(earlier.partitionBy("file_name", "block").orderBy("chunk")), F.lit(0))
    return chunks.withColumn("_within", within).join(blocks, ["file_name", "block"]).withColumn(
        name, F.col("_blocks") + F.col("_within")).drop("_value", "_within", "_blocks")


def scan_large_json_arrays(spark: SparkSession, path: str) -> DataFrame:
    """``(file_name, position, element)``: the text of every element of JSON array files, unchanged.

    The elements must be objects; anything else fails the job with the file's name.
    Objects are cut out, not parsed: their own syntax is for the reader to check.  A
    file may exceed the memory of every worker by far, a single element may not.
    """
    pieces = spark.read.text(path, lineSep="}").select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_size").alias("file_size"),
        F.col("_metadata.file_block_start").alias("block"), "value")
    folder = work_dir(spark, "large-arrays")
    pieces.mapInArrow(_chunks, CHUNKS).write.parquet(f"{folder}/chunks")
    chunks = spark.read.schema(CHUNKS).parquet(f"{folder}/chunks")

    # A closing brace leads back to the array itself (depth 1) where its depth within the chunk makes up for that at the start.
    state = F.when(F.col("quotes_before") % 2 == 1, F.col("inside")).otherwise(F.col("outside"))
    starts = _with_sum_before(chunks.drop("data"), "quotes_before", F.col("quotes")).withColumn("state", state).drop("inside", "outside")
    starts = _with_sum_before(starts, "depth", F.col("state.depth"))
    ended = F.coalesce(F.try_element_at("state.ends", 1 - F.col("depth")), F.lit(0))
    starts = _with_sum_before(starts, "position", ended).withColumn("ended", ended)
    starts.select("file_name", "file_size", "block", "chunk", "size", "quotes", (F.col("quotes_before") % 2 == 1).alias("inside"),
                  "depth", F.col("state.depth").alias("change"), "position", "ended").write.parquet(f"{folder}/starts")
    starts = spark.read.parquet(f"{folder}/starts")
    _refuse_open_arrays(starts)

    parts = chunks.select("file_name", "block", "chunk", "data").join(starts, ["file_name", "block", "chunk"]).select(
        "file_name", "block", "chunk", "data", "inside", "depth", "position").mapInArrow(_elements, PARTS)
    parts.write.parquet(f"{folder}/elements")
    parts = spark.read.schema(PARTS).parquet(f"{folder}/elements")
    text = F.array_join(F.array_sort(F.collect_list(F.struct("block", "chunk", "element")))["element"], "")
    joined = parts.where("not whole").groupBy("file_name", "position").agg(text.alias("element"))
    return parts.where("whole").select("file_name", "position", "element").unionAll(joined)


def _refuse_open_arrays(starts: DataFrame) -> None:
    """Fail if a file ends within its array.

    The reader drops the brace behind each piece and tells no last piece from one
    that a brace ended, so every piece got a brace back.  The file's size shows that
    the last one is not its own.
    """
    ends = starts.groupBy("file_name").agg(F.sum("change").alias("depth"), F.sum("quotes").alias("quotes"),
                                           (F.sum("size") - F.first("file_size")).alias("extra"))
    wrong = ends.where("depth <> -1 or quotes % 2 = 1 or extra <> 1").first()
    if wrong:
        raise ValueError(f"export file is not one JSON array: {wrong['file_name']}")
