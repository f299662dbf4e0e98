"""Quality rules: plain counts, and how far a text's make-up is from its language.

A text's histogram of character classes and its histogram of common words are
compared with those of each language by Jensen-Shannon distance.  Prose stays
near the reference of one language; text in capitals, symbol noise, tables and word lists do not.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from prodflow.llm.columns import WORD, let, whole_text
from prodflow.llm.storage import written

# The most frequent words of each language.
COMMON_WORDS = {
    "en": ("the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "was", "on", "with", "as", "be"),
    "de": ("der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf", "ist", "nicht", "ein"),
    "fr": ("de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est", "pour", "qui", "dans"),
    "es": ("de", "la", "que", "el", "en", "y", "a", "los", "del", "se", "las", "por", "un", "para", "con"),
}
# Character classes by pattern; letters in lower case and everything else form the last class.
CHARACTER_CLASSES = (r"\p{Lu}", "[0-9]", r"[.,;:!?'\"()-]", r"[#*$%&|<>=_~^@/\\+\[\]{}]")
WINDOW = 8


@dataclass(frozen=True)
class Rules:
    """Limits of the verdict; distances run from 0 to 1."""

    min_words: int = 20
    max_repeat_percent: int = 30
    character_spread: float = 3.5           # times the median distance of a language's own texts
    first_spread: float = 2.0               # the same, for the texts that references are made of
    least_character_distance: float = 0.15  # lower limits are not taken: few texts, or copies, lie too close together
    max_word_distance: float = 0.4
    guard_characters: int = 200   # shorter texts are not judged by their characters
    guard_words: int = 60         # nor texts with fewer words by their words


def quality(docs: DataFrame, rules: Rules = Rules(), common_words: dict[str, tuple[str, ...]] = COMMON_WORDS) -> DataFrame:
    """One row per row of ``docs (doc_id, text, lang, ...)``: the counts, both distances, and ``kept``.

    References are the sums over all texts of a language (``lang``) that pass the
    counting rules, taken twice: the second time without the texts that are far from
    the first, so that noise in the corpus does not become part of them.  How far the
    characters of a text may be from a language follows from the median distance of
    the language's texts.  ``lang`` has no part in judging a text, which is compared with
    every language and takes the nearest.  A null text counts as empty: all counts
    are 0 and it is not kept.  Without any text of a known language no distance is
    taken and the counting rules decide alone.  Other columns are ignored.
    """
    counted = written(measures(docs, common_words), "quality").withColumn("base_failed", _base_failed(rules))
    plain = counted.where(~F.col("base_failed"))
    # Noise in the first references lengthens every distance, so the first limit is a closer one.
    first = _with_distances(plain, _references(plain, common_words), rules, rules.first_spread)
    judged = _with_distances(counted, _references(first.where(~_far(rules)), common_words), rules, rules.character_spread)
    return judged.withColumn("kept", ~F.col("base_failed") & ~_far(rules)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "character_distance", "word_distance")


def _references(counted: DataFrame, common_words: dict[str, tuple[str, ...]]) -> list[Row]:
    """Summed histograms and the median distance from them, ``(language, classes, words, median)``, of each language of the parameter that has texts."""
    size = len(CHARACTER_CLASSES) + 1
    rows = []
    for language, words in common_words.items():
        own = counted.where(F.col("lang") == language).select("classes", F.col("common")[language].alias("words"))
        total = lambda column, n: F.array(*[F.sum(F.col(column)[k]).cast("double") for k in range(n)]).alias(column)
        rows.append(own.agg(F.lit(language).alias("language"), total("classes", size), total("words", len(words) + 1)))
    found = [row for row in reduce(DataFrame.unionAll, rows).collect() if row["classes"][0] is not None]
    if not found:
        return []
    own = [F.percentile_approx(F.when(F.col("lang") == r["language"], _distance(F.col("classes"), r["classes"])), 0.5, 1000) for r in found]
    medians = counted.agg(*[median.alias(f"median{k}") for k, median in enumerate(own)]).first()
    return [Row(**row.asDict(), median=median) for row, median in zip(found, medians)]


def _with_distances(counted: DataFrame, references: list[Row], rules: Rules, spread: float) -> DataFrame:
    """Adds the distances to the nearest language, and whether the characters are too far from every language."""
    limit = lambda r: max(rules.least_character_distance, spread * r["median"])
    apart = [_distance(F.col("classes"), r["classes"]) for r in references]
    counted = counted.withColumn("apart", F.array(*apart) if apart else F.array(F.lit(0.0)))
    odd = reduce(Column.__and__, [F.col("apart")[k] > limit(r) for k, r in enumerate(references)]) if references else F.lit(False)
    nearest = lambda values: F.array_min(F.array(*values)) if values else F.lit(0.0)
    return counted.withColumns({
        "character_distance": F.array_min("apart"),
        "odd_characters": odd,
        "word_distance": nearest([_distance(F.col("common")[r["language"]], r["words"]) for r in references])})


def _far(rules: Rules) -> Column:
    return ((F.col("n_chars") >= rules.guard_characters) & F.col("odd_characters")
            | (F.col("n_words") >= rules.guard_words) & (F.col("word_distance") > rules.max_word_distance))


def _base_failed(rules: Rules) -> Column:
    return (F.col("n_words") < rules.min_words) | (100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words"))


def measures(docs: DataFrame, common_words: dict[str, tuple[str, ...]]) -> DataFrame:
    """Counts and histograms of each text, in one pass."""
    text = F.col("text")
    words = docs.select("doc_id", F.col("lang").cast("string").alias("lang"), whole_text().alias("text"))
    words = words.withColumn("words", F.regexp_extract_all(text, F.lit(WORD), F.lit(0)))
    lines = let(F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)), lambda kept: F.size(kept) - F.size(F.array_distinct(kept)))
    without_space = F.length(F.translate(text, " \t\n\x0b\x0c\r", ""))
    counts = [F.regexp_count(text, F.lit(pattern)) for pattern in CHARACTER_CLASSES]
    everything = sorted({w for many in common_words.values() for w in many})
    known = F.filter(F.transform("words", F.lower), lambda w: w.isin(everything))
    return words.select(
        "doc_id", "lang", F.length(text).cast("long").alias("n_chars"), F.size("words").cast("long").alias("n_words"),
        without_space.cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        lines.cast("long").alias("n_dup_lines"), repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        let(F.array(*counts), lambda c: F.concat(c, F.array(without_space - sum((c[k] for k in range(len(counts))), F.lit(0))))).alias("classes"),
        let(known, lambda k: F.struct(*[_histogram(k, F.size("words"), many).alias(name) for name, many in common_words.items()])).alias("common"))


def _histogram(known: Column, total: Column, words: tuple[str, ...]) -> Column:
    """How often each of ``words`` occurs among the known words, then the number of all other words of the text."""
    counts = F.transform(F.array(*map(F.lit, words)), lambda w: F.size(known) - F.size(F.array_remove(known, w)))
    return let(counts, lambda c: F.concat(c, F.array(total - F.aggregate(c, F.lit(0), lambda a, b: a + b))))


def repeated_words(words: Column) -> Column:
    """The number of words inside ``WINDOW``-word windows that occur twice or more in the text."""
    starts = F.sequence(F.lit(1), F.size(words) - WINDOW + 1)
    hashes = F.transform(starts, lambda k: F.xxhash64(F.slice(words, k, F.lit(WINDOW))))

    def covered(found: Column) -> Column:
        """Equal windows lie side by side once sorted by hash; their places tell how many words they cover."""
        placed = F.sort_array(F.transform(found, lambda h, k: F.struct(h.alias("hash"), k.alias("at"))))
        again = lambda by: F.filter(by, lambda p, k: (F.get(by, k - 1)["hash"].eqNullSafe(p["hash"])) | (F.get(by, k + 1)["hash"].eqNullSafe(p["hash"])))
        places = let(placed, lambda by: F.sort_array(again(by)["at"]))
        width = lambda at: F.transform(at, lambda p, k: F.least(F.coalesce(F.get(at, k + 1) - p, F.lit(WINDOW)), F.lit(WINDOW)))
        return let(places, lambda at: F.aggregate(width(at), F.lit(0), lambda a, b: a + b))

    # Most texts repeat no window, which distinct hashes show without sorting.
    return F.when(F.size(words) < WINDOW, 0).otherwise(
        let(hashes, lambda found: F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(covered(found))))


def _distance(counts: Column, reference: list[float]) -> Column:
    """Jensen-Shannon distance (base 2) between a histogram of counts and a reference histogram; 0 if either is empty."""
    total = sum(reference)
    if not total:
        return F.lit(0.0)
    terms = lambda all_: F.aggregate(
        F.zip_with(counts, F.array(*[F.lit(v / total) for v in reference]), lambda c, q: _divergence(c / all_, q)),
        F.lit(0.0), lambda a, b: a + b)
    size = F.aggregate(counts, F.lit(0), lambda a, b: a + b)
    return let(size, lambda all_: F.when(all_ > 0, F.sqrt(F.greatest(terms(all_) / 2, F.lit(0.0)))).otherwise(0.0))


def _divergence(p: Column, q: Column) -> Column:
    part = lambda x, middle: F.when(x > 0, x * F.log2(x / middle)).otherwise(0.0)
    return part(p, (p + q) / 2) + part(q, (p + q) / 2)
