"""Lines that many documents share, such as menus, licences and notices.

Lines are compared by a key: white space at both ends goes and ``A-Z`` are lower-cased.
The keys' hashes are range-partitioned and sorted by document and position, so one pass
over each sorted range tells in how many documents a key occurs, by counting its first
occurrence in each.  The rows of a very common line may fill many ranges.  Therefore a
pass also reports how many documents it saw of the keys at either end of what it read,
and these few counts are added up.

The result is not text but a compressed bitmap per document that tells which lines stay.

Null and empty texts have one empty line.  Rows that agree in id and text count as one
document; rows with one id (or none) but different texts as several.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlytics.llm.tables import stored

SPACE = b" \t\n\v\f\r"


def _own() -> Column:
    return F.xxhash64("doc_id", F.coalesce("text", F.lit("")))


def line_keys(docs: DataFrame, least_chars: int = 1) -> DataFrame:
    """One row per line whose key has ``least_chars`` code points or more.

    ``high`` and ``low`` are the key's hash, ``doc_id`` and ``own`` (a hash of id and text)
    its document and ``line`` its position, counted from 0.
    """
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, places, hashes = [], [], []
            for row, raw in enumerate(batch.column("text").cast(pa.binary()).to_pylist()):
                for place, line in enumerate((raw or b"").lower().split(b"\n")):
                    key = line.strip(SPACE)
                    if len(key) >= least_chars and (len(key) >= 4 * least_chars or len(key.decode()) >= least_chars):
                        rows.append(row)
                        places.append(place)
                        hashes.append(blake2b(key, digest_size=16).digest())
            halves = np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2)
            found = batch.select(["doc_id", "own"]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(halves[:, 0]), pa.array(halves[:, 1]), *found.columns, pa.array(places, pa.int32())],
                ["high", "low", "doc_id", "own", "line"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", _own().alias("own"), "text").mapInArrow(
        keys, f"high long, low long, doc_id {kind}, own long, line int")


def common_lines(lines: DataFrame, least_documents: int) -> DataFrame:
    """The rows (``doc_id``, ``own``, ``line``) of :func:`line_keys` whose key occurs in that many documents."""
    def passes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = np.full(4, -1)
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.stack([batch.column(name).to_numpy() for name in ("high", "low", "own", "line")], 1)
            changed = np.vstack([before, rows])
            changed = changed[1:] != changed[:-1]
            before = rows[-1]
            new_key = changed[:, :2].any(1)
            new_key[0] = True  # a run that goes on from the batch before gets a count of its own
            first = changed[:, :3].any(1)  # the key's first occurrence in the document
            run = np.cumsum(new_key) - 1
            documents = np.bincount(run, first).astype(np.int64)
            common = documents >= least_documents
            ends = np.unique([0, run[-1]])
            unsure = np.zeros(len(common), bool)
            unsure[ends] = ~common[ends]
            out = np.flatnonzero((common | unsure)[run] & changed.any(1))  # a repeated row counts once
            sure, starts = common[run[out]], np.flatnonzero(new_key)[ends]
            found, nothing = batch.take(pa.array(out)), pa.nulls(len(ends))
            yield pa.RecordBatch.from_arrays([
                pa.concat_arrays([found.column("doc_id"), nothing.cast(found.column("doc_id").type)]),
                pa.concat_arrays([found.column("own"), nothing.cast(pa.int64())]),
                pa.concat_arrays([found.column("line"), nothing.cast(pa.int32())]),
                pa.array(np.concatenate([rows[out, 0], rows[starts, 0]]), mask=np.append(sure, np.zeros(len(ends), bool))),
                pa.array(np.concatenate([rows[out, 1], rows[starts, 1]])),
                pa.array(np.append(np.zeros(len(out), np.int64), documents[ends]))],
                ["doc_id", "own", "line", "high", "low", "documents"])

    place = ["high", "low", "doc_id", "own"]
    kind = lines.schema["doc_id"].dataType.simpleString()
    found = stored(lines.repartitionByRange(*place).sortWithinPartitions(*place, "line").mapInArrow(
        passes, f"doc_id {kind}, own long, line int, high long, low long, documents long"), "common_lines")
    ends = (found.where("line is null").groupBy("high", "low").agg(F.sum("documents").alias("documents"))
            .where(F.col("documents") >= least_documents))
    lines = found.where("line is not null")
    return (lines.where("high is null").select("doc_id", "own", "line")
            .unionByName(lines.where("high is not null").join(ends, ["high", "low"], "left_semi")
                         .select("doc_id", "own", "line")))


def keep_bitmaps(docs: DataFrame, least_documents: int = 10, least_chars: int = 1) -> DataFrame:
    """Which lines stay: ``doc_id``, ``own``, ``n_dropped`` and ``keep`` of every document that loses some.

    All lines go whose key has ``least_chars`` code points and occurs in ``least_documents``
    documents.  ``keep`` is a zlib-compressed bitmap, first line first; lines after its end stay.
    """
    @F.pandas_udf("binary")
    def bitmap(dropped: pd.Series) -> pd.Series:
        out = []
        for lines in dropped:
            keep = np.ones(max(lines) + 1, bool)
            keep[lines] = False
            keep = np.append(keep, np.ones(-len(keep) % 8, bool))
            out.append(zlib.compress(np.packbits(keep).tobytes()))
        return pd.Series(out, dtype=object)

    found = common_lines(stored(line_keys(docs, least_chars), "line_keys"), least_documents)
    return (found.groupBy("doc_id", "own").agg(F.collect_list("line").alias("lines"))
            .select("doc_id", "own", F.size("lines").cast("long").alias("n_dropped"), bitmap("lines").alias("keep")))


def without_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Per row of ``docs`` its ``doc_id``, ``n_lines`` (before), ``n_dropped`` and the text ``kept``.

    The lines that stay are joined by line feeds.
    """
    @F.pandas_udf("string")
    def kept(texts: pd.Series, keeps: pd.Series) -> pd.Series:
        out = []
        for text, keep in zip(texts, keeps):
            if keep is not None:
                lines = text.split("\n")
                bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))[:len(lines)]
                text = "\n".join([line for line, stays in zip(lines, bits) if stays] + lines[len(bits):])
            out.append(text)
        return pd.Series(out, dtype=object)

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), _own().alias("own"))
    marks = bitmaps.withColumnRenamed("doc_id", "id")
    rows = texts.join(marks, F.col("doc_id").eqNullSafe(F.col("id")) & (texts["own"] == marks["own"]), "left")
    changed = F.when(F.col("keep").isNotNull(), F.col("text"))  # other texts need not go to Python
    return rows.select("doc_id", (F.regexp_count("text", F.lit("\n")) + 1).cast("long").alias("n_lines"),
                       F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
                       F.coalesce(kept(changed, F.col("keep")), F.col("text")).alias("kept"))
