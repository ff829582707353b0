"""Reading the corpus tables, and tables stored between steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerlytics.operators.marks import with_mark
from offerlytics.session import work_path

ROWS_PER_BATCH = 1000
BYTES_PER_BATCH = 4 << 20


def limit_batches(spark: SparkSession) -> None:
    """Have Spark hand rows to Python in batches of at most :data:`ROWS_PER_BATCH` and :data:`BYTES_PER_BATCH`.

    A batch of long texts then fits into a worker's memory; a longer text comes alone.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= ROWS_PER_BATCH:
        spark.conf.set(setting, str(ROWS_PER_BATCH))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BYTES_PER_BATCH))


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a data folder."""
    limit_batches(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and continue from that table.

    Lost executors then re-read files instead of repeating the work, and Spark knows
    the table's real size when it decides whether a join may broadcast it.
    """
    path = work_path(df.sparkSession, f"llm/{name}", fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def marked(rows: DataFrame, chosen: DataFrame, key: str) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not in the table ``chosen``, and without a shuffle."""
    return with_mark(rows, chosen, key, "marked").where("marked").select(rows.columns)


def rows_of(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """``docs`` joined with the table ``chosen`` on ``doc_id``, for a choice of few documents with long rows.

    Most other documents are left out first, so that their texts are not shuffled.
    """
    return marked(docs, chosen, "doc_id").join(chosen, "doc_id")
