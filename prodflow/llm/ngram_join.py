"""Near duplicates: a similarity self-join of texts on word n-grams.

Two texts are linked when the Jaccard similarity of their n-gram sets reaches a
threshold.  The join finds candidates by MinHash bands, prunes them with a
Bayesian test and verifies the survivors exactly:

1. every text gets a key of its n-gram set (equal sets are copies and compared
   once) and ``bands`` hashes of ``rows`` MinHash values each;
2. texts that agree in a band form a bucket.  Buckets with the same smallest
   member are one group, so a family of near copies meets in a few groups
   instead of once per band;
3. a group is split into blocks of bounded size and each pair of blocks is one
   unit of work, so the largest group is spread over the cluster.  Inside a unit
   MinHash values are compared a chunk at a time: after ``n`` values with ``m``
   matches and a uniform prior, the chance that the similarity reaches the
   threshold is P(Binomial(n + 1, threshold) <= m); pairs below ``tolerance``
   are dropped.  What is left is compared exactly;
4. a unit returns link counts and a spanning forest of its links, never the
   pairs, so the output stays linear in the number of texts.

A pair that meets in several groups counts in the smallest one only.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodflow.llm.components import connected_components
from prodflow.llm.shingles import MinHash, set_key, shingle_set
from prodflow.llm.storage import written

BLOCK_TEXTS = 256      # texts of a block
BLOCK_CHARS = 8 << 20  # characters of a block
FILTER_BITS = 1 << 26
CHUNK = 32             # MinHash values compared between two prunings


def near_duplicates(docs: DataFrame, threshold: float = 0.8, words: int = 5, bands: int = 32, rows: int = 5,
                    tolerance: float = 1e-6) -> DataFrame:
    """One row ``(doc_id, class_id, n_links, copy_of, text_key)`` per row of ``docs (doc_id, text, ...)``.

    ``class_id`` is the smallest ``doc_id`` among all texts connected to this one
    by links, ``n_links`` the number of other rows linked to it and ``copy_of``
    the smallest ``doc_id`` with the same n-gram set.  ``text_key`` is the text's hash
    (``xxhash64``), which tells rows with one id apart.  A text that no other
    resembles is its own class with 0 links.

    Texts with fewer than ``words`` words are one n-gram of all their words.
    Null and empty texts have no n-grams and link to nothing.  Rows without a
    ``doc_id`` are returned with null ids and 0 links and link to nothing.
    Repeated rows are copies of each other.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    keyed = docs.withColumn("text_key", F.xxhash64("text"))
    marked = written(keyed.where("doc_id is not null and text is not null")
                     .mapInArrow(_Signer(words, bands, rows), "doc_id long, text_key long, set_key long, chars long, bands array<long>"), "signatures")
    sets = marked.groupBy("set_key").agg(F.min("doc_id").alias("copy_of"), F.count("*").alias("copies"), F.max("chars").alias("chars"))
    units = _units(docs, marked, sets)
    compare = _Comparer(words, bands * rows, threshold, tolerance)
    links = written(units.mapInArrow(compare, "a long, b long, links long"), "links")

    roots = connected_components(links.where("b is not null").select("a", "b"))
    counts = links.groupBy(F.col("a").alias("set_key")).agg(F.sum("links").alias("links"))
    known = (sets.join(counts, "set_key", "left").join(roots.withColumnRenamed("node", "set_key"), "set_key", "left")
             .withColumn("root", F.coalesce("root", "set_key")))
    known = written(known.select("set_key", "copy_of", "copies", "links", "root"), "sets")
    classes = known.groupBy("root").agg(F.min("copy_of").alias("class_id"))
    known = known.join(classes, "root").select(
        "set_key", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "copy_of")
    found = marked.select("doc_id", "text_key", "set_key").join(known, "set_key").select("doc_id", "class_id", "n_links", "copy_of", "text_key")
    alone = keyed.where("doc_id is null or text is null or not text rlike '[^ \\\\x09-\\\\x0D]'").select(
        "doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"), F.col("doc_id").alias("copy_of"), "text_key")
    return found.unionAll(alone)


def _units(docs: DataFrame, marked: DataFrame, sets: DataFrame) -> DataFrame:
    """Texts dealt to units of work, sorted so that the rows of a unit follow each other."""
    keys = marked.select("set_key", F.explode("bands").alias("band"))
    buckets = keys.groupBy("band").agg(F.min("set_key").alias("leader"), F.max("set_key").alias("last")).where("leader < last")
    members = keys.join(buckets, "band").select("set_key", "leader").distinct().join(sets, "set_key")
    members = written(members, "members")
    blocks = members.groupBy("leader").agg(F.ceil(F.greatest(
        F.count("*") / BLOCK_TEXTS, F.sum("chars") / BLOCK_CHARS)).cast("int").alias("blocks"))
    places = (members.join(blocks, "leader").groupBy("set_key", "copy_of", "copies")
              .agg(F.collect_list(F.struct("leader", "blocks")).alias("groups")))  # at most one per band
    texts = _mostly_in(docs, places.select("copy_of")).join(places, F.col("doc_id") == F.col("copy_of"))
    unit = texts.select("set_key", "copies", "text", F.col("groups.leader").alias("leaders"), F.explode("groups").alias("g"))
    unit = unit.withColumn("own", F.pmod(F.xxhash64("set_key"), F.col("g.blocks")).cast("int"))
    unit = unit.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("g.blocks") - 1)))
    unit = unit.select(F.col("g.leader").alias("leader"), F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                       "own", "set_key", "copies", "leaders", "text")
    return unit.repartition("leader", "i", "j").sortWithinPartitions("leader", "i", "j")


def _mostly_in(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is among ``ids``, and few others: spares an exact join most of the texts.

    Ids are hashed to a bitmap of ``FILTER_BITS`` bits, which is what is broadcast
    (8 MB) however many ids there are; with more of them, more other rows pass.
    """
    bit = lambda column: F.pmod(F.xxhash64(column), F.lit(FILTER_BITS)) + 1
    bitmaps = (ids.select(bit("copy_of").alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("bucket"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bitmap")))
    place = F.bitmap_bit_position(bit("doc_id"))
    byte = F.conv(F.hex(F.substr("bitmap", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = docs.join(F.broadcast(bitmaps), F.bitmap_bucket_number(bit("doc_id")) == F.col("bucket"))
    return found.where(F.getbit(byte, (place % 8).cast("int")) == 1).select("doc_id", "text")


class _Signer:
    """Set key and band hashes of each text that has words."""

    def __init__(self, words: int, bands: int, rows: int):
        self.words, self.bands, self.rows = words, bands, rows

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = MinHash(self.bands * self.rows)
        salt = np.arange(self.bands, dtype=np.uint64)
        place = np.uint64(0x9E3779B97F4A7C15)
        for batch in batches:
            ids, texts, keys, chars, values = [], [], [], [], []
            for doc_id, text, text_key in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                data = text.as_buffer()
                grams = shingle_set(data, self.words)
                if not len(grams):
                    continue
                signature = hasher.signature(grams).reshape(self.bands, self.rows).astype(np.uint64)
                band = salt
                for k in range(self.rows):
                    band = (band ^ signature[:, k]) * place
                    band = band ^ (band >> np.uint64(29))
                ids.append(doc_id)
                texts.append(text_key)
                keys.append(set_key(grams))
                chars.append(data.size)
                values.append(band.view(np.int64))
            offsets = pa.array(np.arange(len(ids) + 1, dtype=np.int32) * self.bands)
            bands = pa.array(np.concatenate(values) if values else np.empty(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(column, pa.int64()) for column in (ids, texts, keys, chars)), pa.ListArray.from_arrays(offsets, bands)],
                ["doc_id", "text_key", "set_key", "chars", "bands"])


class _Comparer:
    """Finds the links inside each unit of work."""

    def __init__(self, words: int, size: int, threshold: float, tolerance: float):
        self.words, self.size, self.threshold = words, size, threshold
        self.least = {n: least_matches(n, threshold, tolerance) for n in range(CHUNK, size + CHUNK, CHUNK)}

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, unit, rows = MinHash(self.size), None, {}
        out: list[tuple] = []
        for batch in batches:
            columns = [c.to_pylist() for c in batch.columns[:7]]
            for leader, i, j, own, key, copies, leaders, text in zip(*columns, batch.column(7)):
                if unit != (leader, i, j):
                    out += self.links(unit, rows)
                    unit, rows = (leader, i, j), {}
                if key not in rows:
                    grams = shingle_set(text.as_buffer(), self.words)
                    if set_key(grams) == key:  # ids may repeat with another text
                        rows[key] = own, copies, leaders, grams, hasher.signature(grams)
            if len(out) > 10_000:
                yield _link_batch(out)
                out = []
        yield _link_batch(out + self.links(unit, rows))

    def links(self, unit: tuple | None, rows: dict) -> list[tuple]:
        """``(set, linked set or null, number of linked rows)``: counts per set, and edges that connect what is linked."""
        if len(rows) < 2:
            return []
        keys = list(rows)
        own, copies, leaders, grams, signatures = zip(*rows.values())
        a, b = self.candidates(np.array(signatures), np.array(own), unit[1] != unit[2])
        for smaller in {x for many in leaders for x in many if x < unit[0]}:  # those groups count the pair
            if not len(a):
                return []
            there = np.array([smaller in many for many in leaders])
            a, b = (x[~(there[a] & there[b])] for x in (a, b))
        if not len(a):
            return []
        used, place = np.unique(np.concatenate([a, b]), return_inverse=True)
        shared = intersections([grams[k] for k in used])[place[:len(a)], place[len(a):]]
        sizes = np.array([len(g) for g in grams])
        linked = shared >= self.threshold * (sizes[a] + sizes[b] - shared) - 1e-9
        a, b = a[linked], b[linked]
        weight = np.array(copies, np.int64)
        counts = np.zeros(len(keys), np.int64)
        np.add.at(counts, a, weight[b])
        np.add.at(counts, b, weight[a])
        return [(keys[k], None if root == k else keys[root], int(counts[k]))
                for k, root in enumerate(_roots(len(keys), a, b)) if counts[k]]

    def candidates(self, signatures: np.ndarray, own: np.ndarray, across: bool) -> tuple[np.ndarray, np.ndarray]:
        """Pairs that survive every comparison step; only pairs across the blocks if there are two."""
        n = len(signatures)
        matches = np.zeros((n, n), np.uint8)
        for column in signatures[:, :CHUNK].T:
            matches += column[:, None] == column[None, :]
        alive = np.triu(matches >= self.least[CHUNK], 1)
        if across:
            alive &= own[:, None] != own[None, :]
        a, b = np.nonzero(alive)
        seen = matches[a, b].astype(np.int32)
        for at in range(CHUNK, self.size, CHUNK):
            seen += (signatures[a, at:at + CHUNK] == signatures[b, at:at + CHUNK]).sum(axis=1)
            keep = seen >= self.least.get(min(at + CHUNK, self.size), 0)
            a, b, seen = a[keep], b[keep], seen[keep]
        return a, b


def least_matches(n: int, threshold: float, tolerance: float) -> int:
    """The fewest matches among ``n`` MinHash values that leave a chance above ``tolerance``
    that the similarity reaches ``threshold`` (uniform prior)."""
    chance = 0.0
    for m in range(n + 1):
        chance += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        if chance > tolerance:
            return m
    return n


def intersections(sets: list[np.ndarray]) -> np.ndarray:
    """The number of common elements of every two different sets (the diagonal has no meaning)."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, element, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = times[element] > 1
    owner, element = owner[common], element[common]
    order = np.argsort(element, kind="stable")
    owner, element = owner[order], element[order]
    place = np.cumsum(np.diff(element, prepend=-1) > 0) - 1  # common elements, numbered without gaps
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(place[-1]) + 1 if len(place) else 0, 4096):
        first, last = np.searchsorted(place, [low, low + 4096])
        held = np.zeros((len(sets), min(4096, int(place[-1]) + 1 - low)), np.float32)
        held[owner[first:last], place[first:last] - low] = 1
        shared += held @ held.T
    return shared.astype(np.int64)


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> list[int]:
    """The smallest index each index is connected to."""
    root = np.arange(n)
    while True:
        before = root.copy()
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        root = root[root]
        if (root == before).all():
            return root.tolist()


def _link_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ([], [], [])
    return pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64()) for c in columns], ["a", "b", "links"])
