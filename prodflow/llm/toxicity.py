"""Toxic texts and the sentences that make them so, learned from labels of whole texts.

Multiple-instance learning: a text is a bag of sentences, and toxic if at least one
of them is.  A sentence has the probability ``sigmoid(bias + sum of cue weights)``,
where cues are words that labels single out, and none without a cue.  A text
combines them by noisy-or, ``1 - (1 - leak) * product(1 - p)``.  Fitting the text's
probability to its label teaches the sentence weights without sentence labels.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from prodflow.llm.shingles import shingle_set
from prodflow.llm.storage import written

_LAST = np.uint64(2**64 - 1)
_ODD = np.uint64(0xC2B2AE3D27D4EB4F)

WORD = re.compile(r"[^\W\d_]+")
SENTENCE = re.compile(r"[^.!?\n]+[.!?]*")
LEAST_TEXTS = 5
LEAST_GAIN = 12.5     # in log-likelihood; as unlikely by chance as five standard deviations
LEAST_ODDS = 4
MOST_CUES = 5000
TEXTS_PER_CUE = 1000  # that cue weights are learned from
HELD_WORDS = 300_000  # that a task counts before it passes them on
MOST_LABELS = 1_000_000
RIDGE = 0.25          # a weight counts as normally distributed around 0 with variance 4


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[str, float]
    bias: float
    leak: float

    def sentences(self, text: str) -> list[tuple[int, int, float]]:
        """``(start, end, probability)`` of the sentences with a cue."""
        cues = self.weights.keys() & set(WORD.findall(text.lower()))  # most texts have none
        if not cues:
            return []
        found = []
        for sentence in SENTENCE.finditer(text):
            lowered = sentence[0].lower()
            near = [cue for cue in cues if cue in lowered]
            known = [self.weights[w] for w in sorted(set(WORD.findall(lowered)).intersection(near))] if near else []
            if known:
                found.append((sentence.start(), sentence.end(), _sigmoid(self.bias + sum(known))))
        return found

    def score(self, sentences: list[tuple[int, int, float]]) -> float:
        clean = 1 - self.leak
        for _, _, p in sentences:
            clean *= 1 - p
        return 1 - clean


def _sigmoid(x):
    return 1 / (1 + np.exp(-x))


def _log_odds_gain(n: Column, bad: Column, base: float) -> Column:
    """How much likelier ``bad`` of ``n`` texts are under their own share of toxic ones than under ``base``, as a logarithm."""
    part = lambda k, share: F.when(k > 0, k * F.log(k / n / share)).otherwise(0.0)
    return part(bad, base) + part(n - bad, 1 - base)


def copies_of_texts(rows: DataFrame) -> DataFrame:
    """``(key, copies)``: how many of ``rows (text, ...)`` a text stands for together with its copies and near copies.

    ``key`` is the text's hash; texts without copies are left out.  Near copies are
    told by two MinHash values of their word 5-grams, of which they nearly always
    share one.
    """
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column(1):
                shingles = shingle_set(text.as_buffer().to_pybytes(), 5)
                found.append((shingles.min(initial=_LAST), (shingles * _ODD).min(initial=_LAST)))
            values = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values[:, 0]), pa.array(values[:, 1])], ["key", "a", "b"])

    sketches = written(rows.select(F.xxhash64("text"), "text").mapInArrow(sketch, "key long, a long, b long"), "text-sketches")
    for value in ("a", "b"):
        shared = sketches.groupBy(value).agg(F.count("*").alias(f"with_{value}")).where(F.col(f"with_{value}") > 1)
        sketches = sketches.join(shared, value, "left")
    copies = F.greatest("with_a", "with_b")
    return sketches.where(copies.isNotNull()).groupBy("key").agg(F.max(copies).alias("copies"))


def find_cues(rows: DataFrame) -> dict[str, int]:
    """Words that labels single out among all ``rows (text, toxic)``, with the number of texts that each occurs in.

    A cue occurs in at least ``LEAST_TEXTS`` texts, and in toxic ones more often than
    chance allows.  In a large table that also holds for ordinary words with a slight
    leaning, so the odds of its texts must be ``LEAST_ODDS`` times those of all texts.
    A text and its copies count as one, so that the words of one text with many copies
    do not become cues.  Of more than ``MOST_CUES`` cues the clearest are taken.
    """
    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, list[float]] = {}

        def summed() -> pa.RecordBatch:
            n, bad = zip(*counts.values())
            return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(n, pa.float64()), pa.array(bad, pa.float64())], ["word", "n", "bad"])

        for batch in batches:
            for text, toxic, weight in zip(batch.column(0), batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                for word in {"", *WORD.findall(text.as_py().lower())}:  # "" stands for the text itself
                    count = counts.setdefault(word, [0.0, 0.0])
                    count[0] += weight
                    count[1] += weight * toxic
                if len(counts) > HELD_WORDS:
                    yield summed()
                    counts.clear()
        if counts:
            yield summed()

    copies = written(copies_of_texts(rows), "text-copies").withColumnRenamed("key", "copied")  # as many rows as labels at most
    weighted = rows.join(F.broadcast(copies), F.xxhash64("text") == F.col("copied"), "left").select("text", "toxic", 1 / F.coalesce("copies", F.lit(1)))
    total = lambda column: F.round(F.sum(column), 3).alias(column)  # the same in whatever order fractions are added
    counts = weighted.mapInArrow(words, "word string, n double, bad double").groupBy("word").agg(total("n"), total("bad")).where("bad > 0")
    counts = written(counts, "toxic-words")
    texts = counts.where("word = ''").first()
    if texts is None or texts["bad"] == texts["n"]:
        return {}
    n, bad, base = F.col("n"), F.col("bad"), texts["bad"] / texts["n"]
    gain = _log_odds_gain(n, bad, base)
    cues = counts.where((F.col("word") != "") & (n >= LEAST_TEXTS) & (bad * (1 - base) >= LEAST_ODDS * base * (n - bad)) & (gain >= LEAST_GAIN))
    return {r["word"]: r["n"] for r in sorted(cues.orderBy(gain.desc(), "word").limit(MOST_CUES).collect())}


def _cases(rows: DataFrame, cues: dict[str, int]) -> list[Row]:
    """``(toxic, sentences, weight)``: what a text shows of the cues, by place, and how many texts show the same.

    Of the texts with frequent cues only a sample is taken and weighted up, at a
    rate that leaves about ``TEXTS_PER_CUE`` texts of each cue; rare cues keep all.
    """
    place = {cue: k for k, cue in enumerate(cues)}
    rates = [min(1.0, TEXTS_PER_CUE / n) for n in cues.values()]

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, found, weights = [], [], []
            for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
                text = text.as_py()
                own = []
                if not place.keys().isdisjoint(WORD.findall(text.lower())):
                    own = [sorted({place[w] for w in WORD.findall(s[0].lower()) if w in place}) for s in SENTENCE.finditer(text)]
                    own = sorted(filter(None, own))
                rate = max((rates[k] for sentence in own for k in sentence), default=1.0)
                if zlib.crc32(text.encode()) < rate * 2**32:
                    labels.append(label)
                    found.append(own)
                    weights.append(1 / rate)
            yield pa.RecordBatch.from_arrays(
                [pa.array(labels, pa.int32()), pa.array(found, pa.list_(pa.list_(pa.int32()))), pa.array(weights, pa.float64())],
                ["toxic", "sentences", "weight"])

    cases = rows.mapInArrow(seen, "toxic int, sentences array<array<int>>, weight double")
    return sorted(cases.groupBy("toxic", "sentences").agg(F.sum("weight").alias("weight")).collect())


def labelled_texts(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELS) -> DataFrame:
    """``(text, toxic)`` of the ``docs (doc_id, text, ...)`` that ``labels (doc_id, toxic, ...)`` mark.

    Labels are handed to every task, so that texts need not be shuffled.  That bounds
    their number: of more than ``most`` labels, all toxic ones come first.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    known = known.orderBy(F.desc("toxic"), F.xxhash64("doc_id")).limit(most)
    return docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "toxic")


def fit(labelled: DataFrame, steps: int = 400) -> ToxicityModel:
    """Learn from ``labelled (text, toxic, ...)``.

    Cues are looked for in all rows, so that words of a small language or a rare
    insult are found once the table holds enough of them.  Rows with a null text or
    label are left out.  Without texts of both labels no sentence is ever toxic and
    the score is the share of label 1.  The rows are read three times; keep them cheap
    to read, as by ``labelled_texts``.
    """
    rows = labelled.where("toxic in (0, 1) and text is not null").select(F.col("text").cast("string").alias("text"), F.col("toxic").cast("int").alias("toxic"))
    cues = find_cues(rows)
    cases = _cases(rows, cues)
    toxic, weight = np.array([c["toxic"] for c in cases], float), np.array([c["weight"] for c in cases], float)
    if not cues:
        return ToxicityModel({}, 0.0, float(toxic @ weight / weight.sum()) if cases else 0.0)
    sentences = [(k, sentence) for k, case in enumerate(cases) for sentence in case["sentences"]]
    doc = np.array([k for k, _ in sentences], int)
    row, column = np.array([(k, cue) for k, (_, sentence) in enumerate(sentences) for cue in sentence], int).reshape(-1, 2).T

    # Gradient ascent on the likelihood (Adam), on cue weights, bias and the leak's logit, with a small ridge.
    values = np.concatenate([np.ones(len(cues)), [0.0, -3.0]])
    first, second = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        p = np.clip(_sigmoid(values[-2] + np.bincount(row, values[column], len(doc))), 1e-9, 1 - 1e-9)
        leak = _sigmoid(values[-1])
        log_clean = np.log1p(-leak) + np.bincount(doc, np.log1p(-p), len(cases))
        clean = np.clip(np.exp(log_clean), 1e-12, 1 - 1e-9)
        slope = weight * np.where(toxic > 0, clean / (1 - clean), -1.0)  # of the likelihood by -log(clean)
        by_sentence = slope[doc] * p
        gradient = np.concatenate([np.bincount(column, by_sentence[row], len(cues)), [by_sentence.sum(), (slope * leak).sum()]])
        gradient[:-1] -= RIDGE * values[:-1]
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        values += 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return ToxicityModel(dict(zip(cues, values.tolist())), float(values[-2]), float(_sigmoid(values[-1])))


def scored(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score, predicted, offending)`` for each row of ``docs (doc_id, text, ...)``.

    ``offending`` lists the sentences that are likelier toxic than not, as
    ``start:end`` in code points.  A null or empty text has the score of a text
    without cues.  Other columns are ignored.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, places = [], []
            for text in batch.column(1):
                found = model.sentences(text.as_py() or "")
                scores.append(float(model.score(found)))
                places.append([f"{start}:{end}" for start, end, p in found if p >= 0.5])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()), pa.array([int(s >= 0.5) for s in scores], pa.int32()),
                 pa.array(places, pa.list_(pa.string()))], ["doc_id", "score", "predicted", "offending"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(score, "doc_id long, score double, predicted int, offending array<string>")
