"""Byte-pair encoding by dynamic programming over prefixes.

For every prefix of a byte string exactly one token can be the last one of its
encoding.  Going through the prefixes in order, the candidates for prefix ``i`` are
the vocabulary entries that end there (from a suffix automaton over the
vocabulary); the right one is compatible with the last token of the prefix it
leaves, that is, encoding the two tokens' bytes together gives these two tokens.
Back-pointers then spell the encoding.  Time is linear in the length of the
string, however long it is, and the ids equal those of merging by rank.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How byte-level vocabularies split a text before merging.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# A cut before a single space that starts a word is always a cut of SPLIT as well.
COARSE = re.compile(r" (?=\S)")
LOOSE = re.compile(r" (?:\s|$)")  # a space that starts no word
CACHE_ENTRIES = 200_000
ENTRY_BYTES = 140  # what Python needs for a short text and short bytes in a dictionary
WORD_BYTES = 96 << 20  # of remembered words in a Python worker


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies: itself if printable, else the next free one from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(0x100 + k) for k, b in enumerate(others)}


class BytePairEncoder:
    """Encodes and decodes with a byte-level BPE vocabulary in the tokenizers JSON format."""

    def __init__(self, content: str):
        spec = json.loads(content)
        letters = {letter: b for b, letter in byte_letters().items()}
        to_bytes = lambda token: bytes(letters[c] for c in token)
        self.ids = {to_bytes(token): i for token, i in spec["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.bytes = {i: token for token, i in self.ids.items()} | {i: s.encode() for s, i in self.special.items()}
        pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in spec["model"]["merges"])
        self.merged: dict[tuple[int, int], tuple[int, int]] = {}  # (left, right) -> (rank, whole)
        self.parts: dict[int, tuple[int, int, int]] = {}          # whole -> (rank, left, right)
        for rank, (left, right) in enumerate(pairs):
            a, b = self.ids[to_bytes(left)], self.ids[to_bytes(right)]
            whole = self.ids[to_bytes(left + right)]
            if (a, b) not in self.merged:
                self.merged[a, b] = rank, whole
                self.parts.setdefault(whole, (rank, a, b))
        self._fits: dict[tuple[int, int], bool] = {}
        # A token that is not the encoding of its own bytes never comes up.
        alone = {i for i in self.ids.values() if i not in self.parts}
        for i, (rank, left, right) in sorted(self.parts.items(), key=lambda part: part[1][0]):
            if left in alone and right in alone and self._meet(left, right, rank):
                alone.add(i)
        self._whole = {token: i for token, i in self.ids.items() if i in alone and (len(token) == 1 or i in self.parts)}
        self._suffixes = SuffixAutomaton(self._whole)
        special = "|".join(map(re.escape, sorted(self.special, key=len, reverse=True)))
        self._special = re.compile(f"({special})") if special else None
        self._after_space = Memo(lambda word: self._split(" " + word), WORD_BYTES * 7 // 8)
        self._pieces = Memo(self._merged, WORD_BYTES // 8)

    def _meet(self, a: int, b: int, before: float = float("inf")) -> bool:
        """Whether tokens ``a`` and ``b`` come up side by side when their bytes are encoded together.

        Merges happen by rank, and from the left among equals.  This undoes the
        merges of both tokens from the latest to the earliest, and looks each time
        for a merge across the border that would have come before the next one.
        """
        while True:
            across = self.merged.get((a, b))
            if across and across[0] < before:
                return False
            in_a, in_b = self.parts.get(a), self.parts.get(b)
            if in_a and (not in_b or in_a[0] > in_b[0]):
                before, a = in_a[0], in_a[2]
            elif in_b:
                before, b = in_b[0] + 1, in_b[1]  # at the same rank, the merge across lies further left
            else:
                return True

    def encode_bytes(self, data: bytes) -> list[int]:
        """The ids of a byte string that is merged as a whole."""
        whole = self._whole.get(data)
        if whole is not None:
            return [whole]
        last = [-1] * len(data)  # the last token of the prefix that ends here
        size = [0] * len(data)   # and its length
        fits = self._fits
        follow, state = self._suffixes, b""
        for end in range(len(data)):
            state, tokens = follow[state + data[end:end + 1]]
            for token, length in tokens:
                if length <= end:
                    before = last[end - length]
                    if before < 0:
                        continue
                    pair = before, token
                    good = fits.get(pair)
                    if good is None:
                        if len(fits) >= CACHE_ENTRIES:
                            fits.clear()
                        good = fits[pair] = self._meet(before, token)
                    if not good:
                        continue
                last[end], size[end] = token, length
                break
        ids, at = [], len(data) - 1
        while at >= 0:
            ids.append(last[at])
            at -= size[at]
        return ids[::-1]

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers.

        Special tokens that occur in the text become their ids.
        """
        if self._special and self._special.search(text):
            parts = self._special.split(text)
            return b"".join(np.array([self.special[p]], "<u4").tobytes() if k % 2 else self._plain(p) for k, p in enumerate(parts))
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        if not text:
            return b""
        first, *later = COARSE.split(text) if LOOSE.search(text) else text.split(" ")
        return self._split(first) + b"".join(map(self._after_space.__getitem__, later))

    def _split(self, text: str) -> bytes:
        """The ids of a first-level part: pieces are merged one by one."""
        if text[:1] == " " and text[1:].isalpha():
            return self._merged(text)
        return b"".join(self._after_space[piece[1:]] if piece[0] == " " and piece[1:].isalpha() else self._pieces[piece] for piece in SPLIT.findall(text))

    def _merged(self, piece: str) -> bytes:
        """The ids of a piece, which is merged as a whole."""
        ids = self.encode_bytes(piece.encode())
        return pack(f"<{len(ids)}I", *ids)

    def forget(self) -> None:
        """Gives back the memory of remembered words and pairs; the vocabulary stays."""
        self._after_space.forget()
        self._pieces.forget()
        self._fits.clear()

    def decode(self, ids: bytes) -> str:
        """The text of ids as ``encode`` returns them; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


class SuffixAutomaton(dict):
    """Follows a byte string and tells which vocabulary entries end at each place.

    A state is the longest suffix of what was read that begins some entry.  The
    key ``state + next byte`` gives the next state and its entries ``(id, length)``,
    longest first; transitions are worked out when they are first taken.
    """

    def __init__(self, tokens: dict[bytes, int]):
        super().__init__()
        self._tokens = tokens
        self._begins = {token[:k] for token in tokens for k in range(len(token) + 1)}
        self._states: dict[bytes, tuple[bytes, list[tuple[int, int]]]] = {}

    def __missing__(self, read: bytes) -> tuple[bytes, list[tuple[int, int]]]:
        state = next(read[k:] for k in range(len(read) + 1) if read[k:] in self._begins)
        if state not in self._states:
            self._states[state] = state, [(self._tokens[state[k:]], len(state) - k) for k in range(len(state)) if state[k:] in self._tokens]
        if len(self) >= CACHE_ENTRIES:
            self.clear()
        self[read] = self._states[state]
        return self._states[state]


class Memo(dict):
    """Remembers the results of a function in about ``most_bytes``.

    When half of that is new, all that was not used since the last time is forgotten.
    """

    def __init__(self, compute: Callable[[str], bytes], most_bytes: int):
        super().__init__()
        self._compute, self._most, self._held, self._older = compute, most_bytes // 2, 0, {}

    def __missing__(self, key: str) -> bytes:
        value = self._older.pop(key, None)
        if value is None:
            value = self._compute(key)
        self.remember(key, value)
        return value

    def remember(self, key: str, value: bytes) -> None:
        if len(key) < 100:
            self[key] = value
            self._held += ENTRY_BYTES + len(key) + len(value)
            if self._held > self._most:
                self._older, self._held = dict(self), 0
                self.clear()

    def forget(self) -> None:
        self.clear()
        self._held, self._older = 0, {}

    def known(self, key: str) -> bool:
        """Whether the result for a key is remembered; if so, it stays for now."""
        return key in self or key in self._older and self[key] is not None


@lru_cache(maxsize=2)
def encoder(content: str) -> BytePairEncoder:
    """One encoder per Python worker.

    Workers outlive the job and go on to others, so tasks let the encoder forget its
    words when they end.
    """
    return BytePairEncoder(content)


def encoded(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``(doc_id, n_tokens, ids, decoded)`` for each row of ``docs (doc_id, text, ...)``.

    ``vocabulary`` is the content of a tokenizers JSON file with a byte-level BPE
    model; the driver reads it, so executors need no copy of the file.  ``ids`` is
    binary, 4 bytes per id, little-endian.  A null text counts as empty and has no
    ids.  Rows with null or repeated ids are treated like any other; other columns
    are ignored.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(vocabulary)
        for batch in batches:
            for rows in slices(batch):
                ids = [bpe.encode(text or "") for text in rows.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary()),
                     pa.array(list(map(bpe.decode, ids)), pa.string())], ["doc_id", "n_tokens", "ids", "decoded"])
        bpe.forget()
    return _texts(docs).mapInArrow(encode, "doc_id long, n_tokens long, ids binary, decoded string")


def round_trip_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Like ``encoded``, with SHA-256 digests ``ids_sha256`` and ``decoded_sha256`` in place of ids and text.

    Taking the digests where the ids are made keeps them out of the exchange with the JVM.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(vocabulary)
        for batch in batches:
            sizes, ids, texts = [], [], []
            for text in batch.column(1):
                found = bpe.encode(text.as_py() or "")
                sizes.append(len(found) // 4)
                ids.append(hashlib.sha256(found).hexdigest())
                texts.append(hashlib.sha256(bpe.decode(found).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.string()), pa.array(texts, pa.string())],
                                             ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
        bpe.forget()
    return _texts(docs).mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def slices(batch: pa.RecordBatch, size: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about ``size`` bytes of text each (column 1)."""
    start, held = 0, 0
    for row, text in enumerate(batch.column(1)):
        held += text.as_buffer().size if text.is_valid else 0
        if held >= size:
            yield batch.slice(start, row + 1 - start)
            start, held = row + 1, 0
    if start < batch.num_rows:
        yield batch.slice(start)
