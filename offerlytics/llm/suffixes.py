"""Removing long passages that a corpus holds more than once, by sorting suffixes.

A passage is a run of ``length`` bytes.  Every occurrence of a repeated passage is
found, wherever it starts, in three steps:

1. *Sampled suffixes.*  Among the starts in each passage-long stretch of text, the one
   with the smallest hash of its next ``length // 2`` bytes is its anchor.  Equal
   passages have equal anchors, so text whose anchor occurs once holds no repeat.  A
   region, all passages that share an anchor, is wholly repeated if an equal region
   exists.
2. *Suffix sort.*  Where regions with one anchor differ, each of their passages becomes
   a suffix.  Spark samples splitters and deals the suffixes out by their leading bytes;
   every bucket is sorted by multikey quicksort, and equal neighbours are repeats.  A
   very frequent passage may fill several buckets: the rows at the buckets' ends are
   compared with one another afterwards.
3. The bytes under any repeated passage are removed from each text.

Suffixes are compared by their first eight bytes and by a hash of the whole passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlytics.llm.shingles import mix, powers
from offerlytics.llm.tables import marked, rows_of, stored

LENGTH = 400
ROWS_PER_BUCKET = 500_000
FREQUENT = 1000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE = mix(np.arange(1000, 1256, dtype=np.uint64) * _FACTOR)


def as_bytes(text: str | None) -> bytes:
    """UTF-8 bytes of a text; none for null."""
    return (text or "").encode("utf-8", "surrogatepass")


def as_text(raw: Column) -> Column:
    """Text of UTF-8 bytes, without characters that were cut through.

    Spark repeats a deterministic function below each filter on its result, in a Python worker
    of its own, and executors keep those workers.  This one is therefore declared otherwise.
    """
    @F.pandas_udf("string")
    def decode(parts: pd.Series) -> pd.Series:
        return pd.Series([part.decode("utf-8", "ignore") for part in parts], dtype=object)

    return decode.asNondeterministic()(F.coalesce(raw, F.lit(b"")))


class Hashes:
    """Hashes of any stretches of one text."""

    def __init__(self, raw: bytes):
        self.sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(_BYTE[np.frombuffer(raw, np.uint8)] * powers(_FACTOR, len(raw)), out=self.sums[1:])
        self.back = powers(_INVERSE, len(raw) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts] + (ends - starts).astype(np.uint64))


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Where the smallest of each ``width`` neighbouring values stands, the first of equals."""
    places = np.arange(len(values))
    done = 1
    while done < width:
        step = min(done, width - done)
        ahead = places[step:]
        places = places[:-step]
        places = np.where(values[ahead] < values[places], ahead, places)
        done += step
    return places


def regions(raw: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, region hash, first and last passage start of each region of a text."""
    if len(raw) < length:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2
    half, hashes = length // 2, Hashes(raw)
    begins = np.arange(len(raw) - half + 1)
    leading = hashes.of(begins, begins + half)
    anchors = lowest(leading, length - half + 1)
    edges = np.flatnonzero(np.diff(anchors)) + 1
    first, last = np.concatenate(([0], edges)), np.concatenate((edges, [len(anchors)])) - 1
    return leading[anchors[first]], hashes.of(first, last + length), first, last


def multikey_quicksort(tokens: np.ndarray) -> np.ndarray:
    """Order of rows by their tokens (columns), by splitting around a pivot token at a time."""
    order = np.arange(len(tokens))
    stack = [(0, len(order), 0)]
    while stack:
        low, high, depth = stack.pop()
        if high - low < 2 or depth == tokens.shape[1]:
            continue
        part = order[low:high]
        if high - low <= 64:
            order[low:high] = part[np.lexsort(tokens[part, depth:].T[::-1])]
            continue
        token = tokens[part, depth]
        pivot = np.partition(token[:: max(1, len(token) // 63)], 31)[31]
        less, same = token < pivot, token == pivot
        order[low:high] = np.concatenate((part[less], part[same], part[~less & ~same]))
        one, two = low + less.sum(), low + less.sum() + same.sum()
        stack += [(low, one, depth), (one, two, depth + 1), (two, high, depth)]
    return order


def repeated_suffixes(suffixes: DataFrame, total: int) -> DataFrame:
    """``doc_id`` and ``start`` of suffixes with an equal one, from ``total`` rows of ``lead``, ``digest``, ``doc_id``, ``start``.

    A suffix takes far more room than the byte it starts at, so they are made twice, for the
    splitters and for sorting, rather than stored.
    """
    buckets = max(suffixes.sparkSession.sparkContext.defaultParallelism, total // ROWS_PER_BUCKET + 1)

    def sort_bucket(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(batches)
        if not parts or not sum(map(len, parts)):
            return
        rows = pd.concat(parts)
        rows = rows.iloc[multikey_quicksort(rows[["lead", "digest"]].to_numpy())]
        tokens = rows[["lead", "digest"]].to_numpy()
        equal = (tokens[1:] == tokens[:-1]).all(1)
        rows["repeated"] = np.append(equal, False) | np.append(False, equal)
        rows["edge"] = np.arange(len(rows)) % max(1, len(rows) - 1) == 0
        yield rows[rows["repeated"] | rows["edge"]]

    found = stored(suffixes.repartitionByRange(buckets, "lead", "digest", "doc_id", "start")
                   .mapInPandas(sort_bucket, "lead long, digest long, doc_id long, start int, "
                                             "repeated boolean, edge boolean"), "sorted_suffixes")
    edges = found.where("edge")
    across = edges.groupBy("lead", "digest").count().where("count > 1").drop("count")
    return (found.where("repeated").select("doc_id", "start")
            .unionByName(edges.where("not repeated").join(across, ["lead", "digest"]).select("doc_id", "start")))


def with_kinds(rows: DataFrame, kinds: DataFrame, keys: list[str], total: int) -> DataFrame:
    """Inner join of stored ``rows`` with stored ``kinds``, which has one row for each value of ``keys`` and its number of ``rows``.

    Kinds with more than one in :data:`FREQUENT` of all ``total`` rows, fewer than that many, are
    sent to every task, so that no task gets all rows of a frequent one.
    """
    often = F.col("rows") * FREQUENT > total
    frequent, others = (kinds.where(chosen).drop("rows") for chosen in (often, ~often))
    return (rows.join(F.broadcast(frequent), keys)
            .unionByName(rows.join(F.broadcast(frequent.select(keys)), keys, "left_anti").join(others, keys)))


def repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id`` with ``first`` and ``last``: every passage that starts between them occurs more than once."""
    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [regions(as_bytes(text), length) for text in batch["text"]]
            if found:
                anchor, region, first, last = map(np.concatenate, zip(*found))
                yield pd.DataFrame({"doc_id": np.repeat(batch["doc_id"].to_numpy(), [len(f[0]) for f in found]),
                                    "anchor": anchor.view(np.int64), "region": region.view(np.int64),
                                    "first": first, "last": last})

    sampled = stored(docs.select("doc_id", "text").mapInPandas(
        sample, "doc_id long, anchor long, region long, first int, last int"), "regions")
    total = sampled.count()
    anchors = (sampled.groupBy("anchor").agg(F.count("*").alias("rows"), F.min("region").alias("low"),
                                             F.max("region").alias("high")).where("rows > 1")
               .select("anchor", "rows", (F.col("low") != F.col("high")).alias("differ")))
    anchors = stored(anchors, "anchors")
    shared = stored(with_kinds(marked(sampled, anchors, "anchor"), anchors, ["anchor"], total), "shared_regions")
    whole = shared.where("not differ").select("doc_id", "first", "last")
    kinds = (shared.where("differ").groupBy("anchor", "region")
             .agg(F.count("*").alias("rows"), F.min(F.struct("doc_id", "first", "last")).alias("one")))
    kinds = stored(kinds, "differing_regions")
    equal = with_kinds(shared.where("differ"), kinds.where("rows > 1").select("anchor", "region", "rows"),
                       ["anchor", "region"], total).select("doc_id", "first", "last")
    parts = kinds.groupBy("one.doc_id").agg(F.collect_list(F.struct("one.first", "one.last")).alias("parts"))

    def suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc_id, text, spans in zip(batch["doc_id"], batch["text"], batch["parts"]):
                raw = as_bytes(text)
                starts = np.concatenate([np.arange(span["first"], span["last"] + 1) for span in spans])
                data = np.frombuffer(raw, np.uint8).astype(np.int64)
                lead = np.zeros(len(starts), np.int64)
                for k in range(8):
                    lead = lead << 8 | data[starts + k]
                digest = Hashes(raw).of(starts, starts + length)
                yield pd.DataFrame({"lead": lead, "digest": digest.view(np.int64), "doc_id": doc_id, "start": starts})

    rows = rows_of(docs.select("doc_id", "text"), parts).mapInPandas(
        suffixes, "lead long, digest long, doc_id long, start int")
    starts = kinds.agg(F.sum(F.col("one.last") - F.col("one.first") + 1)).first()[0] or 0
    single = repeated_suffixes(rows, starts).select("doc_id", F.col("start").alias("first"), F.col("start").alias("last"))
    return whole.unionByName(equal).unionByName(single)


def covered(spans: list, size: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of the maximal stretches under the passages that start in ``spans``."""
    marks = np.zeros(size + 1, np.int64)
    first = np.array([span["first"] for span in spans], np.int64)
    last = np.array([span["last"] for span in spans], np.int64)
    np.add.at(marks, first, 1)
    np.add.at(marks, last + length, -1)
    inside = np.concatenate(([False], np.cumsum(marks[:-1]) > 0, [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Every document less all bytes under repeated passages.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept`` (the remaining
    bytes) and ``kept_sha256``.  Null and empty texts have no bytes; texts shorter than
    ``length`` stay whole.  ``doc_id`` must be unique.
    """
    docs = docs.select("doc_id", "text")
    spans = (repeated_passages(docs, length).groupBy("doc_id")
             .agg(F.collect_list(F.struct("first", "last")).alias("spans")))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, found in zip(batch["doc_id"], batch["text"], batch["spans"]):
                raw = as_bytes(text)
                begins, ends = covered(found if found is not None else [], len(raw), length)
                kept = b"".join(raw[a:b] for a, b in zip([0, *ends], [*begins, len(raw)]))
                rows.append((doc_id, len(raw), len(raw) - len(kept), len(begins), kept, sha256(kept).hexdigest()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    return docs.join(spans, "doc_id", "left").mapInPandas(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")
