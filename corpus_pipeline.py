"""From raw documents to token ids, in five stages.

Each stage takes a session, the documents that the stage before kept and the
folder of the other tables; all but the last return documents with the same
columns.  ``run`` writes the result of every stage to shared storage and reads it
back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prodflow.llm import bpe, language_id, mixing, ngram_join
from prodflow.llm.columns import WORD, whole_text
from prodflow.llm.pii import masked, pii_spans
from prodflow.llm.queries import MAX_COPIES, vocabulary, weighted_targets
from prodflow.llm.storage import table, written


def with_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a language (no text, no letters); name the language where it is missing.

    Languages are learned from the documents that name theirs, and a language that a
    document names is taken as right: the prediction fills in missing ones.  If no
    document names one, all with a letter stay, and their language stays unknown.
    """
    model = language_id.fit(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify(docs, model).where(F.col("lang_pred") != language_id.UNDETERMINED)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id.

    Rows are told apart by id and text, so an id that stands for several texts loses
    none of them but copies.  Documents without an id cannot be compared and stay.
    """
    found = ngram_join.near_duplicates(docs).where("n_links > 0").groupBy(F.col("doc_id").alias("id"), "text_key").agg(F.min("class_id").alias("class_id"))
    same = (F.col("doc_id") == F.col("id")) & (F.xxhash64(F.col("text").cast("string")) == F.col("text_key"))
    rows = docs.join(found, same, "left").where("class_id is null or class_id = doc_id")
    copy = F.row_number().over(Window.partitionBy("class_id").orderBy("text"))  # rows that share the id that stays
    kept = rows.where("class_id is not null").withColumn("copy", copy).where("copy = 1").select(docs.columns)
    return rows.where("class_id is null").select(docs.columns).unionAll(kept)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    found = docs.withColumn("spans", pii_spans(F.col("text")))
    return (found.withColumn("text", masked(F.col("text"), F.col("spans"))).withColumn("n_chars", F.length("text").cast("long"))
            .select(docs.columns))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources have the sizes that their weights give them."""
    size = F.regexp_count(whole_text(), F.lit(WORD)).cast("long")
    sized = docs.select(F.struct(*docs.columns).alias("doc"), "source", size.alias("size"), mixing.draw_of("doc_id", "text").alias("draw"))
    sizes = written(sized.select("source", "size", "draw"), "sizes")
    plan = mixing.plan(sizes, written(weighted_targets(sizes), "targets"), MAX_COPIES)
    return mixing.applied(sized, plan).select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("doc.*")


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encoded(docs, vocabulary()).select("doc_id", "n_tokens", "ids")


STAGES = [
    ("language ID", with_known_language),
    ("n-gram Jaccard join", without_near_duplicates),
    ("PII", without_personal_data),
    ("mixing sources to target weights", mixed),
    ("BPE encoding and decoding", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), "stage-" + name.lower().replace(" ", "-"))
    return docs
