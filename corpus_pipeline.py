"""Prepares a raw document table for training, stage by stage.

Documents without recognisable language go, near copies are cut down to one document,
long repeated passages are removed, the sources are mixed to their target weights, and
the result is encoded as token ids.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame.  It is written as
Parquet and read again before the next stage works on all that is left; every stage but
the last returns the columns of ``docs`` (and the row's number, see below).

Ids may be missing or repeated.  The first stage therefore adds a unique number for every
row, :data:`ROW`, by which later stages tell rows apart; the source mix, which repeats
rows, takes it away again.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlytics.llm import language_id, mixing, near_duplicates, sentencepieces, suffixes
from offerlytics.llm.tables import limit_batches, read_corpus, stored

PASSAGE_BYTES = 200  # about 50 short words
ROW, OWN_ID = "pipeline_row", "pipeline_own_id"


def by_row(docs: DataFrame) -> DataFrame:
    """``docs`` with the row's number as ``doc_id`` and the document's id as :data:`OWN_ID`.

    Rows without numbers get some first, in a stored copy, since they change with the way
    Spark splits a table.
    """
    if ROW not in docs.columns:
        docs = stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered_rows")
    return docs.withColumnRenamed("doc_id", OWN_ID).withColumnRenamed(ROW, "doc_id")


def by_id(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The ``columns`` of a table from :func:`by_row` under their former names."""
    return rows.withColumnRenamed("doc_id", ROW).withColumnRenamed(OWN_ID, "doc_id").select(columns)


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the documents in which a language is recognised; null, empty and letterless texts go.

    If no document names its language, none can be learned, and every text with a letter stays.
    """
    limit_batches(spark)
    model = language_id.train(docs)
    if model.members:
        known = language_id.language_of(F.col("text"), model).lang != language_id.UNDETERMINED
    else:
        known = F.col("text").rlike(r"\p{L}")
    kept = docs.withColumn("recognised", known).where("recognised").select(docs.columns)
    return kept.withColumn(ROW, F.monotonically_increasing_id())


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one row of each group that shares 80 % of its five-word shingles: the one with the smallest id."""
    limit_batches(spark)
    rows = by_row(docs)
    groups = near_duplicates.near_duplicates(rows, width=5, least=80).select("doc_id", "component_id")
    order = F.struct(F.col(OWN_ID).isNull(), OWN_ID, "doc_id")
    kept = (groups.join(rows.select("doc_id", OWN_ID), "doc_id").groupBy("component_id")
            .agg(F.min_by("doc_id", order).alias("doc_id")).select("doc_id"))
    return by_id(rows.join(kept, "doc_id", "left_semi"), docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes repeated passages out of the texts; a document with nothing left goes.

    Characters that a removed passage cuts through are dropped with it.
    """
    limit_batches(spark)
    rows = by_row(docs)
    kept = suffixes.without_repeats(rows, PASSAGE_BYTES).where("n_removed > 0").select("doc_id", "kept")
    left = F.when(F.col("kept").isNull(), F.col("text")).otherwise(suffixes.as_text(F.col("kept")))
    texts = rows.join(kept, "doc_id", "left").withColumn("text", left).where(F.col("text").rlike(r"\S"))
    return by_id(texts.withColumn("n_chars", F.char_length("text").cast("long")), docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mixes the sources to weights of 5, 2 and 1 in turn, half again as many words as there are."""
    limit_batches(spark)
    rows = by_row(docs)
    sized = mixing.sized_documents(rows, (5, 2, 1), share=1.5, most=2.0)
    mixed = mixing.mixed_texts(rows, mixing.mixed_pieces(sized))
    return by_id(mixed, [name for name in docs.columns if name != ROW])


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text, with the source bytes at which the pieces start and end."""
    limit_batches(spark)
    model = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    return sentencepieces.encode_documents(docs, model).select("doc_id", "ids", "offsets")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("source mix", mix_sources),
    ("token ids", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages applied to the table ``documents`` of a data folder."""
    docs = read_corpus(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
