"""Queries that apply the operators to the ``documents`` and ``pages`` tables of a folder."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prodflow.llm import bpe, language_id, mixing, ngram_join, token_files, toxicity, warc
from prodflow.llm.columns import WORD, whole_text
from prodflow.llm.licenses import find_licenses
from prodflow.llm.merkle import fingerprint, leaf_set, likeness, merkle_tree
from prodflow.llm.neighbours import with_next_text
from prodflow.llm.pii import BASE, pii_spans, span_list
from prodflow.llm.quality import quality
from prodflow.llm.storage import table, written
from prodflow.session import work_dir

VOCABULARY = "byte_bpe_50k.json"  # a file of the folder that TOKENIZER_DIR names
SOURCE_WEIGHTS = (5, 2, 1)
MAX_COPIES = 3


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of each other: each document's class and its number of links."""
    return ngram_join.near_duplicates(table(spark, folder, "documents"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix with weighted sources takes."""
    docs = table(spark, folder, "documents").select("doc_id", "source", F.regexp_count(whole_text(), F.lit(WORD)).cast("long").alias("size"))
    docs = written(docs.withColumn("draw", mixing.draw_of("doc_id", "size")), "sizes")
    plan = mixing.plan(docs, written(weighted_targets(docs), "targets"), MAX_COPIES)
    return mixing.applied(docs, plan).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "rate", "copies")


def weighted_targets(docs: DataFrame) -> DataFrame:
    """Targets of the sources of ``docs (source, size)``: by code point, null last, they weigh 5, 2, 1 and so on again."""
    sources = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.array(*[F.lit(float(w)) for w in SOURCE_WEIGHTS])[rank % len(SOURCE_WEIGHTS)]
    return mixing.capped_targets(sources.withColumn("weight", weight), MAX_COPIES)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts by kind, and where it is."""
    docs = table(spark, folder, "documents").select("doc_id", pii_spans(whole_text()).alias("found"))
    count = lambda rank: F.size(F.filter("found", lambda s: s["rank"] == rank)).cast("long")
    base = F.filter("found", lambda s: s["rank"] < BASE)
    return docs.select("doc_id", count(0).alias("n_email"), count(1).alias("n_ip"), count(2).alias("n_card"), count(3).alias("n_phone"),
                       F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("found")).alias("spans"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts behind the verdict."""
    return quality(table(spark, folder, "documents"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of each document and of an edited version, and how alike they are.

    The edit replaces the last third of a text by the beginning of the next
    document's, so a fingerprint should stay much closer to it than to the next
    document.
    """
    docs = with_next_text(table(spark, folder, "documents").select("doc_id", whole_text().alias("text")))
    tail = F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), F.length("text") - tail), F.substr("next_text", F.lit(1), tail))
    trees = docs.select("doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2(edited, 256).alias("edited_sha256"),
                        merkle_tree(F.col("text")).alias("tree"), merkle_tree(edited).alias("edited"),
                        leaf_set(merkle_tree(F.col("next_text"))).alias("next"))
    sets = trees.withColumn("own", leaf_set(F.col("tree")))
    return sets.select("doc_id", "n_chars", "edited_sha256", fingerprint(F.col("tree")).alias("fingerprint"),
                       fingerprint(F.col("edited")).alias("edited_fingerprint"),
                       likeness(F.col("own"), leaf_set(F.col("edited"))).alias("near_edited"),
                       likeness(F.col("own"), F.col("next")).alias("near_next"))


def vocabulary(path: str | None = None) -> str:
    """The content of a tokenizer file, by default ``VOCABULARY`` in ``TOKENIZER_DIR``."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)).read_text(encoding="utf-8")


def held_out() -> Column:
    """Whether a document is in the fifth that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to."""
    return bpe.round_trip_digests(table(spark, folder, "documents"), vocabulary())


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from the labelled ones that are not held out."""
    docs = table(spark, folder, "documents")
    model = language_id.fit(docs.where(~held_out() & F.col("doc_id").isNotNull()))
    return language_id.identify(docs.select("doc_id", held_out().alias("held_out"), "text"), model, drop_text=True)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is and which sentences make it so, learned from the labelled ones that are not held out."""
    docs = table(spark, folder, "documents")
    model = toxicity.fit(toxicity.labelled_texts(docs, table(spark, folder, "labels").where(~held_out())))
    found = toxicity.scored(docs, model)
    return found.select("doc_id", held_out().alias("held_out"), "score", "predicted", "offending")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What WARC archives of all pages hold, read back from the files."""
    manifest = warc.write_archives(table(spark, folder, "pages"), work_dir(spark, "archives"))
    return warc.read_archives(manifest, content=False).where("last").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's ids lie in the token files, read back from the files."""
    manifest = token_files.write_token_files(table(spark, folder, "documents"), vocabulary(), work_dir(spark, "tokens"))
    return token_files.read_token_files(manifest)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Which licences each document names or words, and where.

    The score is 1 for a text that words a licence, 0.5 for one that only names it.
    """
    found = find_licenses(table(spark, folder, "documents"))
    labels = lambda *lists: F.array_join(F.array_sort(F.array_distinct(F.concat(*lists))), ",")
    named, worded = F.col("phrases")["label"], F.col("passages")["label"]
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(F.col("phrases")["first"]).alias("first_word"),
        F.array_max(F.col("phrases")["first"]).alias("last_word"), labels(named).alias("base_labels"), labels(named, worded).alias("labels"),
        F.when(F.size("passages") > 0, 1.0).when(F.size("phrases") > 0, 0.5).otherwise(0.0).alias("score"), "passages")
