"""The preparation stages on small invented tables: repeated rows, missing ids, no known language."""

import pytest

import corpus_pipeline
from tests.llm.test_corpus import words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def table(spark):
    def build(*rows):
        return spark.createDataFrame([(doc_id, text, None, "web", None) for doc_id, text in rows], SCHEMA)

    return build


def test_texts_stay_if_no_language_is_known(spark, table):
    docs = table((1, words(1, 30)), (2, "9 + 9"), (3, None), (4, "é"))
    assert {r["doc_id"] for r in corpus_pipeline.identify_language(spark, docs, "").collect()} == {1, 4}


def test_one_of_repeated_rows_stays_whole(spark, table):
    text, other = words(1, 90), words(2, 90)
    docs = table((5, text), (5, text), (6, other), (6, text))
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.remove_repeated_passages):
        docs = stage(spark, docs, "")
        assert sorted((r["doc_id"], r["text"]) for r in docs.collect()) == [(5, text), (6, other)]


def test_documents_without_an_id_stay(spark, table):
    texts = [words(k, 90) for k in range(3)]
    docs = table((None, texts[0]), (None, texts[1]), (7, texts[2]))
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = corpus_pipeline.stored(stage(spark, docs, ""), "test_stage")
        assert {r["doc_id"] for r in docs.collect()} == {None, 7}
        assert sum(r["doc_id"] is None for r in docs.collect()) >= 2
    assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]


def test_texts_are_decoded_once(spark, table):
    """A second decoding, for the filter on what is left, would take a Python worker more for each task."""
    passage = words(1, 90)
    left = corpus_pipeline.remove_repeated_passages(
        spark, table((1, f"{words(2, 20)} {passage}"), (2, f"{words(3, 20)} {passage}"), (3, passage)), "")
    assert left._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert {r["doc_id"]: r["text"].strip() for r in left.collect()} == {1: words(2, 20), 2: words(3, 20)}
