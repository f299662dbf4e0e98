"""Token ids in binary files: planes of fixed-size blocks, compressed one by one.

A file holds the documents of one range of ``doc_id`` in ascending order.  Their
ids follow each other in blocks of ``BLOCK`` ids.  A block is stored as its four
byte planes: all lowest bytes, then all second bytes and so on.  The upper planes
are almost constant and nearly vanish in zstandard.  The footer indexes the blocks
(offset and size of each plane) and the documents (id and number of ids), so any
document can be read without the rest:

    planes ... | footer, zstandard-compressed | its length, 8 bytes | "TOKPLAN1"
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from prodflow.llm.bpe import COARSE, LOOSE, byte_letters, slices
from prodflow.llm.files import new_file, one_task_each, open_file, task_number
from prodflow.llm.storage import written

BLOCK = 1 << 16
KNOWN_WORDS = 700_000
RUN = 100  # words that the library encodes at once
SPACE = byte_letters()[ord(" ")]
MAGIC = b"TOKPLAN1"
MANIFEST = "path string, part int, docs long, tokens long"


class KnownPieces:
    """The ids of pieces of text, worked out once for each different piece."""

    def __init__(self, encode: Callable[[list[str]], pa.ListArray]):
        self._encode = encode
        self._rows: defaultdict[str, int] = defaultdict(count().__next__)  # a new piece gets the next row
        self.ids = encode([])

    def rows(self, pieces: pa.StringArray) -> np.ndarray:
        """Where the ids of each piece are in ``ids``; new pieces are added."""
        different = pieces.dictionary_encode()
        texts = different.dictionary.to_numpy(zero_copy_only=False).tolist()
        rows = np.fromiter(map(self._rows.__getitem__, texts), np.int64, len(texts))
        new = np.flatnonzero(rows >= len(self.ids)).tolist()
        self.ids = pa.concat_arrays([self.ids, self._encode([texts[k] for k in new])])
        return rows[different.indices.to_numpy()]


class LibraryEncoder:
    """Ids from the tokenizers library.

    Words are encoded once and remembered: byte-level vocabularies never merge
    across the space before a word.  Texts are cut into words and put together
    from their ids as columns, so only different words cost time in Python.
    """

    def __init__(self, content: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks share the cores already
        self._tokenizer = Tokenizer.from_str(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._opens = np.zeros(max(vocabulary.values()) + 1, bool)  # whether a token begins with a space
        self._opens[[i for token, i in vocabulary.items() if token[:1] in (SPACE, " ")]] = True
        self._words = KnownPieces(self._word_ids)

    def _piece_ids(self, pieces: list[str]) -> pa.ListArray:
        found = [piece.ids for piece in self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        return _lists(np.fromiter(chain.from_iterable(found), np.uint32), np.fromiter(map(len, found), np.int64, len(found)))

    def _word_ids(self, words: list[str]) -> pa.ListArray:
        """The ids of words with the space before them.

        The library takes many words at once, which is faster; a token that begins
        with a space begins the next word.
        """
        runs = [words[at:at + RUN] for at in range(0, len(words), RUN)]
        found = self._piece_ids([" " + " ".join(run) for run in runs])
        ids = found.flatten().to_numpy()
        starts = np.flatnonzero(self._opens[ids])
        begun = np.diff(np.searchsorted(starts, found.offsets.to_numpy()))
        if begun.tolist() == [len(run) for run in runs]:
            return _lists(ids, np.diff(starts, append=len(ids)))
        return self._piece_ids([" " + word for word in words])  # a special token took the space before it

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, 4 bytes each; the texts are held together, so hand in a bounded number."""
        if len(self._words.ids) > KNOWN_WORDS:
            self._words = KnownPieces(self._word_ids)
        loose = [k for k, text in enumerate(texts) if LOOSE.search(text)]
        plain = sorted(set(range(len(texts))).difference(loose))
        split = pa.concat_arrays([pc.split_pattern(pa.array([texts[k] for k in plain], pa.string()), " "),
                                  pa.array([COARSE.split(texts[k]) for k in loose], pa.list_(pa.string()))])
        pieces, starts = split.flatten(), split.offsets.to_numpy()
        first = np.zeros(len(pieces), bool)
        first[starts[:-1]] = True
        # Starts of texts have no space before them; pieces of loose texts can hold several.
        others, at = first.copy(), starts[len(plain)]
        others[at:] |= pc.match_substring(pieces[at:], " ").to_numpy(zero_copy_only=False).astype(bool)
        rest = KnownPieces(self._piece_ids)
        rows = np.empty(len(pieces), np.int64)
        rows[~others] = self._words.rows(pieces.filter(pa.array(~others)))
        rows[others] = len(self._words.ids) + rest.rows(pa.array(
            [piece if start else " " + piece for piece, start in zip(pieces.filter(pa.array(others)).to_pylist(), first[others])], pa.string()))
        ids = pa.concat_arrays([self._words.ids, rest.ids]).take(pa.array(rows))
        data, ends = ids.flatten().to_numpy().astype("<u4", copy=False), ids.offsets.to_numpy()[starts]
        found = {k: data[start:end].tobytes() for k, start, end in zip(plain + loose, ends, ends[1:])}
        return [found[k] for k in range(len(texts))]


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Values that follow each other as lists of the given sizes."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(values, pa.uint32()))


@lru_cache(maxsize=2)
def _library(content: str) -> LibraryEncoder:
    return LibraryEncoder(content)


class PlaneWriter:
    """Writes ids in blocks; holds one block and the index."""

    def __init__(self, stream: pa.NativeFile):
        self._stream, self._held, self._size = stream, [], 0
        self._planes: list[int] = []
        self._docs: list[int] = []
        self._known: list[bool] = []
        self._lengths: list[int] = []
        self._compress = zstandard.ZstdCompressor(level=1).compress

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self._docs.append(doc_id or 0)
        self._known.append(doc_id is not None)
        self._lengths.append(len(ids) // 4)
        self._held.append(ids)
        self._size += len(ids)
        if self._size >= 4 * BLOCK:
            data = b"".join(self._held)
            whole = len(data) - len(data) % (4 * BLOCK)
            for at in range(0, whole, 4 * BLOCK):
                self._put(data[at:at + 4 * BLOCK])
            self._held, self._size = [data[whole:]], len(data) - whole

    def _put(self, block: bytes) -> None:
        for plane in np.frombuffer(block, np.uint8).reshape(-1, 4).T:
            data = self._compress(plane.tobytes())
            self._planes.append(len(data))
            self._stream.write(data)

    def close(self) -> tuple[int, int]:
        """Writes the rest and the footer; returns the numbers of documents and ids."""
        if self._size:
            self._put(b"".join(self._held))
        index = [np.array([len(self._docs), len(self._planes)], "<i8"), np.array(self._docs, "<i8"), np.array(self._known, "<i8"),
                 np.array(self._lengths, "<i8"), np.array(self._planes, "<i8")]
        footer = self._compress(b"".join(part.tobytes() for part in index))
        self._stream.write(footer + len(footer).to_bytes(8, "little") + MAGIC)
        return len(self._docs), sum(self._lengths)


class PlaneReader:
    """Reads a file that ``PlaneWriter`` wrote."""

    def __init__(self, stream: pa.NativeFile):
        self._stream, end = stream, stream.size()
        stream.seek(end - 16)
        size, magic = stream.read(8), stream.read(8)
        if magic != MAGIC:
            raise ValueError("not a file of token planes")
        size = int.from_bytes(size, "little")
        stream.seek(end - 16 - size)
        self._decompress = zstandard.ZstdDecompressor().decompress
        index = np.frombuffer(self._decompress(stream.read(size)), "<i8")
        docs, planes = index[:2]
        parts = np.split(index[2:], np.cumsum([docs, docs, docs]))
        self.doc_ids = [int(i) if known else None for i, known in zip(parts[0], parts[1])]
        self.lengths, self._planes = parts[2], parts[3]
        self._offsets = np.concatenate([[0], np.cumsum(self._planes)])

    def block(self, number: int) -> bytes:
        """The ids of one block."""
        planes = []
        for k in range(4 * number, 4 * number + 4):
            self._stream.seek(int(self._offsets[k]))
            planes.append(np.frombuffer(self._decompress(self._stream.read(int(self._planes[k]))), np.uint8))
        return np.stack(planes, axis=1).tobytes()

    def documents(self) -> Iterator[tuple[int | None, int, Iterator[bytes]]]:
        """``(doc_id, number of ids, their bytes in pieces)`` in file order; read the pieces of one before the next."""
        number, held, at = 0, b"", 0

        def pieces(left: int) -> Iterator[bytes]:
            nonlocal number, held, at
            while left:
                if at == len(held):
                    number, held, at = number + 1, self.block(number), 0
                piece = held[at:at + left]
                at, left = at + len(piece), left - len(piece)
                yield piece

        for doc_id, length in zip(self.doc_ids, self.lengths.tolist()):
            yield doc_id, length, pieces(4 * length)


def write_token_files(docs: DataFrame, vocabulary: str, folder: str, end_id: int = 0) -> DataFrame:
    """Encode ``docs (doc_id, text, ...)``, end each document with ``end_id``, and write the ids in ascending ``doc_id`` order.

    Returns the manifest ``(path, part, docs, tokens)``, written beside the files;
    ``part`` gives their order.  ``vocabulary`` is the content of a tokenizers JSON
    file.  A null text counts as empty and is the end id alone.  Rows without an id
    come first, rows with equal ids by text.  Other columns are ignored.
    """
    end = end_id.to_bytes(4, "little")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, batch = _library(vocabulary), next(batches, None)
        if batch is None:
            return
        with new_file(folder, ".tokens") as (path, stream):
            writer = PlaneWriter(stream)
            while batch is not None:
                for rows in slices(batch):
                    texts = [text or "" for text in rows.column(1).to_pylist()]
                    for doc_id, ids in zip(rows.column(0).to_pylist(), encoder.encode(texts)):
                        writer.add(doc_id, ids + end)
                batch = next(batches, None)
            count, tokens = writer.close()
        yield pa.RecordBatch.from_pylist(
            [{"path": path, "part": task_number(), "docs": count, "tokens": tokens}],
            pa.schema([("path", pa.string()), ("part", pa.int32()), ("docs", pa.int64()), ("tokens", pa.int64())]))

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return written(rows.mapInArrow(write, MANIFEST), "token-manifest")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document in the files of a manifest.

    ``start`` is the number of ids of all documents before it, ``ids_crc32`` the
    checksum of its ids as little-endian unsigned 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(batch.column(k).to_pylist() for k in range(2))):
                found = []
                with open_file(path) as stream:
                    for doc_id, length, pieces in PlaneReader(stream).documents():
                        check = 0
                        for piece in pieces:
                            check = zlib.crc32(piece, check)
                        found.append((doc_id, start, length, check))
                        start += length
                for at in range(0, len(found), 50_000):
                    yield pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64()) for c in zip(*found[at:at + 50_000])],
                                                     ["doc_id", "start", "n_tokens", "ids_crc32"])

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = manifest.select("path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))
    return one_task_each(files).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
