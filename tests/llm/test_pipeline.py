"""Stages of the corpus pipeline.  All texts are made up for the test."""

from corpus_pipeline import encoded, mixed, with_known_language, without_near_duplicates, without_personal_data


def test_documents_without_any_language_label_stay(spark):
    rows = [(1, "some words", None), (2, "été", None), (3, "12 !?", None), (4, "", None), (5, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(map(tuple, with_known_language(spark, docs, "").collect())) == rows[:2]


def test_one_of_each_group_of_near_duplicates_stays(spark):
    a, b = " ".join(f"word{k}" for k in range(60)), " ".join(f"other{k}" for k in range(60))
    rows = [(1, a), (2, a), (2, b), (3, a + " end"), (3, None), (4, "alone"), (None, a), (None, a), (9, "twice said by one id"), (9, "twice said by one id")]
    kept = without_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, a), (2, b), (3, None), (4, "alone"), (None, a), (None, a), rows[-1]], key=str)


def test_personal_data_is_masked(spark):
    docs = spark.createDataFrame([(1, "write to quibble@lamp.example now", 33), (2, None, None), (3, "", 0)], "doc_id long, text string, n_chars long")
    rows = {r.doc_id: r for r in without_personal_data(spark, docs, "").collect()}
    assert "quibble" not in rows[1].text and rows[1].text.startswith("write to ") and rows[1].n_chars == len(rows[1].text)
    assert rows[2].text is None and rows[3].text == ""


def test_mixed_sources_and_their_ids(spark):
    docs = spark.createDataFrame([(k, "some words of a text", "ab"[k > 9]) for k in range(60)] + [(99, None, None)], "doc_id long, text string, source string")
    rows = mixed(spark, docs, "")
    assert rows.columns == docs.columns
    taken = {r["source"]: r["count"] for r in rows.groupBy("source").count().collect()}
    assert taken["a"] == 30 and taken["b"] == 30  # the first source reaches three times its size, the other gets the rest
    encoded_rows = encoded(spark, docs, "").collect()
    assert len(encoded_rows) == 61 and all(len(r.ids) == 4 * r.n_tokens for r in encoded_rows)
