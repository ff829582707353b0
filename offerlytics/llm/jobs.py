"""The corpus operators applied to the tables of a data folder.

Every function takes ``(spark, data_dir)`` and returns one row per document, page
or vector.  Models learn from labelled rows outside the held-out fold and never see
a row's labels, language, source or id when they judge it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlytics.llm import (divergence, html_pages, infilling, language_id, mixing, near_duplicates, quality,
                             repeated_lines, sentencepieces, suffixes, toxicity, vectors)
from offerlytics.llm.labels import fold
from offerlytics.llm.tables import read_corpus, stored


def encode_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = sentencepieces.encode_documents(read_corpus(spark, data_dir, "documents"),
                                             f"{folder}/piece_bpe_32k.model")
    return pieces.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def extract_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length, by wrappers inferred from all pages of its host."""
    pages = read_corpus(spark, data_dir, "pages")
    texts = html_pages.main_texts(pages, html_pages.infer_wrappers(pages))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of half again the corpus takes from every document, sources weighing 5, 2, 1 in turn."""
    sized = mixing.sized_documents(read_corpus(spark, data_dir, "documents"), (5, 2, 1), share=1.5, most=2.0)
    return mixing.taken_words(sized, mixing.mixed_pieces(sized))


def link_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles, directly or through others."""
    return near_duplicates.near_duplicates(read_corpus(spark, data_dir, "documents"), width=3, least=85)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four folds in five."""
    docs, labels = read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "labels")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = toxicity.train(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_of(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document once all passages of 400 bytes that occur twice are gone."""
    return suffixes.without_repeats(read_corpus(spark, data_dir, "documents")).drop("kept")


def link_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embedding vectors of one label with a cosine of 0.93 or more."""
    found = vectors.linked_vectors(read_corpus(spark, data_dir, "embeddings"), least=0.93)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def identify_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three folds in four."""
    docs = read_corpus(spark, data_dir, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = language_id.train(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language_id.language_of(F.col("text"), model).alias("is"))
            .select("doc_id", "held_out", F.col("is.lang").alias("lang_pred"), "is.score"))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of three folds in four."""
    docs, labels = read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "labels")
    held_out = fold(F.col("doc_id"), 4) == 2
    rows = stored(docs.select("doc_id", quality.text_statistics(F.col("text")).alias("statistics")), "statistics")
    model = quality.train(rows.join(labels.where(~held_out).select("doc_id", "quality"), "doc_id"))
    scored = rows.select("doc_id", held_out.alias("held_out"),
                         quality.quality_of(F.col("statistics"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def audit_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the sources of a language differ in their words, in pairs and by their most telling terms."""
    return divergence.source_divergence(read_corpus(spark, data_dir, "documents"), least_documents=30, most_terms=50)


def fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document cut at two line borders and rearranged, with digests of the new text and of the one restored from it."""
    texts = infilling.infilling_texts(read_corpus(spark, data_dir, "documents"), seed=7, rate=100, suffix_first=50)
    restored = infilling.original_of(F.col("output"), F.col("form"))
    return texts.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))


def drop_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document once the lines that ten or more documents share are gone."""
    docs = read_corpus(spark, data_dir, "documents")
    kept = repeated_lines.without_lines(docs, repeated_lines.keep_bitmaps(docs, least_documents=10, least_chars=1))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
