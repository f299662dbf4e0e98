"""Language identification by prediction with partial matching (PPM).

Each language has a tree of byte contexts of up to ``ORDER`` bytes with the counts
of the bytes that follow.  A byte is coded in the longest context that has seen it;
every longer one adds the cost of an escape (method C: a context with ``n``
followers, ``u`` of them different, escapes with probability u / (n + u)).  The
language under which a text has the shortest code is the prediction.

Counts are frozen after fitting, so the cost of a byte depends on the few bytes
before it alone.  Costs of all languages are tabulated by n-gram and whole texts
are scored by table look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from prodflow.llm.sampling import sampled

ORDER = 4
SAMPLE_CHARS = 1_500_000  # characters of the texts that a language is learned from
UNDETERMINED = "und"
PIECE = 1 << 18           # bytes scored at once


class LanguageModel:
    """Code lengths in bits by n-gram, for all languages at once."""

    def __init__(self, texts: dict[str, list[str]]):
        self.languages = sorted(texts)
        grams = {name: _grams(prepared("\n".join(texts[name]))) for name in self.languages}
        lower = np.full((1, len(self.languages)), 8.0)  # before any context, each byte costs 8 bits
        lower_keys = np.zeros(1, np.uint64)
        self.levels = []
        for order in range(ORDER + 1):
            shift = np.uint64(8 * order)
            counts = {name: np.unique(g & np.uint64((1 << 8 * (order + 1)) - 1), return_counts=True) for name, g in grams.items()}
            keys = np.unique(np.concatenate([k for k, _ in counts.values()])) if counts else np.empty(0, np.uint64)
            contexts = np.unique(keys >> np.uint64(8))
            below = keys & np.uint64((1 << 8 * order) - 1) if order else np.zeros(len(keys), np.uint64)
            shorter = lower[np.searchsorted(lower_keys, below)] if len(keys) else np.empty((0, len(self.languages)))
            escape, cost = np.zeros((len(contexts), len(self.languages))), np.empty((len(keys), len(self.languages)))
            for column, (own, times) in enumerate(counts.values()):
                place = np.searchsorted(contexts, own >> np.uint64(8))
                followers = np.bincount(place, times, len(contexts))
                kinds = np.bincount(place, minlength=len(contexts))
                seen = kinds > 0
                escape[seen, column] = -np.log2(kinds[seen] / (followers[seen] + kinds[seen]))
                cost[:, column] = escape[np.searchsorted(contexts, keys >> np.uint64(8)), column] + shorter[:, column]
                cost[np.searchsorted(keys, own), column] = -np.log2(times / (followers[place] + kinds[place]))
            self.levels.append((keys, cost.astype(np.float32), contexts, escape.astype(np.float32)))
            lower, lower_keys = cost, keys

    def bits(self, data: bytes) -> np.ndarray:
        """The code length of prepared bytes under each language."""
        total = np.zeros(len(self.languages))
        for at in range(0, len(data), PIECE):
            total += self._bits(_grams(data[max(0, at - ORDER):at + PIECE], at > 0))
        return total

    def _bits(self, grams: np.ndarray) -> np.ndarray:
        total = np.zeros(len(self.languages))
        for order in range(ORDER, -1, -1):
            keys, cost, contexts, escape = self.levels[order]
            place = np.minimum(np.searchsorted(keys, grams), len(keys) - 1)
            found = keys[place] == grams
            total += cost[place[found]].sum(axis=0, dtype=np.float64)
            grams = grams[~found]
            if not len(grams):
                return total
            context = grams >> np.uint64(8)
            place = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
            total += escape[place[contexts[place] == context]].sum(axis=0, dtype=np.float64)
            grams = grams & np.uint64((1 << 8 * order) - 1)
        return total + 8.0 * len(grams)

    def predict(self, data: bytes) -> tuple[str, float]:
        """The likeliest language, and its probability if all were equally likely before."""
        bits = self.bits(data)
        odds = np.exp2(np.maximum(bits.min() - bits, -1000))
        return self.languages[int(bits.argmin())], float(odds.max() / odds.sum())


def prepared(text: str) -> bytes:
    """The bytes that are scored: case does not tell languages apart."""
    return text.lower().encode()


def _grams(data: bytes, has_context: bool = False) -> np.ndarray:
    """Each byte with the ``ORDER`` bytes before it as one number; spaces stand before the text."""
    raw = np.frombuffer(data if has_context else b" " * ORDER + data, np.uint8).astype(np.uint64)
    n = max(0, len(raw) - ORDER)
    grams = np.zeros(n, np.uint64)
    for k in range(ORDER + 1):
        grams = grams << np.uint64(8) | raw[k:k + n]
    return grams


def fit(labelled: DataFrame, sample_chars: int = SAMPLE_CHARS) -> LanguageModel:
    """Learn the languages of ``labelled (text, lang, ...)`` from at most ``sample_chars`` characters each.

    Rows with a null text or language are left out.  The number of languages is
    taken to be small.
    """
    rows = labelled.where("lang is not null and text is not null").select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    texts: dict[str, list[str]] = {}
    for lang, text in sorted((r["lang"], r["text"]) for r in sampled(rows, "lang", sample_chars).collect()):
        texts.setdefault(lang, []).append(text)
    return LanguageModel(texts)


def identify(docs: DataFrame, model: LanguageModel, drop_text: bool = False) -> DataFrame:
    """Adds ``lang_pred`` and ``score`` (0 to 1) to ``docs (text, ...)``, in place of columns of these names.

    A text that is null or has no letter is ``und`` with score 0, and so is every
    text if the model knows no language.
    """
    docs = docs.drop("lang_pred", "score")
    kept = [f for f in docs.schema.fields if not (drop_text and f.name == "text")]

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            found = []
            for text, letters in zip(texts, pc.match_substring_regex(texts, r"\p{L}")):
                known = letters.as_py() and model.languages
                found.append(model.predict(prepared(text.as_py())) if known else (UNDETERMINED, 0.0))
            names = [f.name for f in kept] + ["lang_pred", "score"]
            columns = [batch.column(batch.schema.get_field_index(f.name)) for f in kept]
            yield pa.RecordBatch.from_arrays(
                columns + [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], names)

    return docs.mapInArrow(label, StructType([*kept, StructField("lang_pred", StringType()), StructField("score", DoubleType())]))
