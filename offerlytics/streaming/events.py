"""Structured Streaming jobs over the landing event log.

Every job reads the log as a file stream with the declared schema, processes
each micro-batch with ``foreachBatch`` and records progress in a checkpoint,
so a stopped job resumes at the first unfinished micro-batch.

Exactly-once without a transactional table format:

* A micro-batch first keeps the earliest record of each event id in the
  batch, then drops ids already stored by earlier micro-batches.  Event ids
  are given on first arrival, so stored ids live in ``event_block``
  partitions (``event_id // block_size``) and only the blocks the batch
  touches are read.
* Everything a micro-batch writes goes to partitions that carry its
  ``batch_id`` and is written with dynamic partition overwrite.  When a
  micro-batch is re-run after a failure, it ignores its own earlier output
  (only ``batch_id`` below its own counts as seen) and replaces it, so
  nothing is lost or written twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlytics.functions.columns import event_profit, normalize_event, safe_ratio
from offerlytics.operators.dedupe import one_per_key_by_block
from offerlytics.operators.upsert import read_if_exists, touched_partitions
from offerlytics.sources import schemas

BLOCK_SIZE = 1_000_000  # event ids per stored block
ACCOUNT_BUCKETS = 64  # hash buckets of the stored account ids
EVENT_COLUMNS = [f.name for f in schemas.EVENTS.fields]

# stored results of micro-batches
ACCOUNTS = T.StructType().add("users", "long").add("batch_id", "long")
PROFITS = T.StructType().add("time_since_test_start", "double").add("profit", "double").add("batch_id", "long")
TIMELINE = (T.StructType().add("time_since_test_start", "double").add("profit", "double").add("users", "long")
            .add("profit_per_user", "double").add("batch_id", "long"))
COUNTS = T.StructType().add("offer_label", "string").add("event", "string").add("rows", "long")


def event_stream(spark: SparkSession, source: str | tuple[str, str]) -> DataFrame:
    """Event records landing in a folder, as a stream with the declared schema.

    ``source`` is a landing folder, or a pair (folder, file-name glob) to
    stream only the matching files of a shared folder.  All files that have
    landed form one micro-batch, so the earliest record of an event is found
    whatever order its files are listed in.
    """
    reader = spark.readStream.schema(schemas.EVENTS)
    if isinstance(source, tuple):
        folder, glob = source
        return reader.option("pathGlobFilter", glob).parquet(folder)
    return reader.parquet(source)


def run_available(stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None]) -> None:
    """Process everything available now in micro-batches, then stop."""
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _overwrite_partitions(df: DataFrame, path: str, *partition_cols: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def store_new_events(batch: DataFrame, batch_id: int, path: str, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Store the events of ``batch`` not stored by earlier micro-batches; return them.

    Rows keep all raw columns; an event is represented by its earliest record.
    """
    spark = batch.sparkSession
    rows = batch.select(
        *EVENT_COLUMNS,
        F.floor(F.col("event_id") / F.lit(block_size)).cast("long").alias("event_block"),
        F.lit(batch_id).cast("long").alias("batch_id"))
    stored = read_if_exists(spark, path, rows.schema)
    if stored is not None:
        seen = (touched_partitions(stored, rows, "event_block")
                .where(F.col("batch_id") < batch_id).select("event_id"))
        rows = rows.join(seen, "event_id", "left_anti")
    first = one_per_key_by_block(rows, "event_id", "ingested_at", "event_block")
    _overwrite_partitions(first, path, "event_block", "batch_id")
    return spark.read.schema(first.schema).parquet(path).where(F.col("batch_id") == batch_id)


def store_new_accounts(events: DataFrame, batch_id: int, path: str) -> DataFrame:
    """Store the accounts of ``events`` not stored by earlier micro-batches; return them.

    Equal ids are reduced before the shuffle, so a busy account costs one row per task, and only
    the buckets that the accounts fall into are read again.
    """
    spark = events.sparkSession
    bucket = F.pmod(F.xxhash64("account_id"), F.lit(ACCOUNT_BUCKETS)).alias("account_bucket")
    rows = events.select("account_id", bucket).distinct()
    schema = rows.schema.add("batch_id", "long")
    stored = read_if_exists(spark, path, schema)
    if stored is not None:
        seen = (touched_partitions(stored, rows, "account_bucket")
                .where(F.col("batch_id") < batch_id).select(F.col("account_id").alias("seen_id")))
        rows = rows.join(seen, F.col("account_id").eqNullSafe(F.col("seen_id")), "left_anti")
    _overwrite_partitions(rows.withColumn("batch_id", F.lit(batch_id).cast("long")).repartition("account_bucket"),
                          path, "account_bucket", "batch_id")
    return spark.read.schema(schema).parquet(path).where(F.col("batch_id") == batch_id)


def _write_batch_result(df: DataFrame, batch_id: int, path: str) -> None:
    # a result is small next to its events: one row per time or per offer and stage; all tasks take part in making it
    _overwrite_partitions(df.withColumn("batch_id", F.lit(batch_id).cast("long")).repartition(1), path, "batch_id")


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The stored table at ``path``; without rows when nothing has been stored yet."""
    found = read_if_exists(spark, path, schema)
    return found if found is not None else spark.createDataFrame([], schema)


# --- the four streaming jobs ------------------------------------------------------------

def ingest(spark: SparkSession, source: str | tuple[str, str], target: str, checkpoint: str) -> DataFrame:
    """Append every landed record, unchanged and repeats included, to a Parquet table.

    The file sink records committed micro-batches in its own log, so a restart
    neither loses nor repeats records.  Returns the table read back.
    """
    query = (event_stream(spark, source).writeStream.format("parquet")
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(target))
    query.awaitTermination()
    return spark.read.schema(schemas.EVENTS).parquet(target)


def dedupe(spark: SparkSession, source: str | tuple[str, str], home: str) -> DataFrame:
    """Emit each event once, as its earliest-arriving record, into an append-only table."""
    table = f"{home}/events"
    run_available(event_stream(spark, source), f"{home}/checkpoint",
                  lambda df, bid: store_new_events(df, bid, table))
    return read_or_empty(spark, table, schemas.EVENTS).select(*EVENT_COLUMNS)


def profit_timeline(spark: SparkSession, source: str | tuple[str, str], home: str) -> DataFrame:
    """Keep profit per time and the distinct-account count up to date as events land.

    Each micro-batch adds the profit of its new events per exact time and the number of
    accounts it sees for the first time, then stores the whole result, so readers have a
    current table after every micro-batch.  The contributions are a table of at most
    (times x micro-batches) rows.
    """
    events, sums, ids, accounts, result = (
        f"{home}/{name}" for name in ("events", "profit", "account_ids", "accounts", "timeline"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = store_new_events(batch, batch_id, events)
        contrib = new.groupBy("time_since_test_start").agg(
            F.sum(event_profit(F.coalesce("amount", F.lit(0.0)), F.coalesce("reward", F.lit(0.0))))
            .alias("profit"))
        _write_batch_result(contrib, batch_id, sums)
        joined = store_new_accounts(new, batch_id, ids)
        _write_batch_result(joined.agg(F.count("*").alias("users")), batch_id, accounts)
        users = read_or_empty(spark, accounts, ACCOUNTS).agg(F.sum("users").alias("users"))
        per_time = (read_or_empty(spark, sums, PROFITS).groupBy("time_since_test_start")
                    .agg(F.sum("profit").alias("profit")))
        now = per_time.crossJoin(F.broadcast(users)).select(
            "time_since_test_start", "profit", "users", safe_ratio("profit", "users").alias("profit_per_user"))
        _write_batch_result(now, batch_id, result)

    run_available(event_stream(spark, source), f"{home}/checkpoint", handle)
    results = read_or_empty(spark, result, TIMELINE)
    last = results.agg(F.max("batch_id").alias("batch_id"))
    return results.join(F.broadcast(last), "batch_id").drop("batch_id")


def stage_counts(spark: SparkSession, source: str | tuple[str, str], catalog: DataFrame, home: str) -> DataFrame:
    """Running counts of distinct received, viewed and completed events per offer label."""
    events, counts = f"{home}/events", f"{home}/counts"
    labels = catalog.select("offer_id", "offer_label")

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = store_new_events(batch, batch_id, events)
        named = new.select("offer_id", normalize_event("event").alias("event")).where(
            F.col("event").isin(*schemas.OFFER_STAGES))
        contrib = named.join(labels, "offer_id").where(F.col("offer_label").isNotNull()).groupBy(
            "offer_label", "event").agg(F.count(F.lit(1)).alias("rows"))
        _write_batch_result(contrib, batch_id, counts)

    run_available(event_stream(spark, source), f"{home}/checkpoint", handle)
    return read_or_empty(spark, counts, COUNTS).groupBy("offer_label", "event").agg(F.sum("rows").alias("rows"))
