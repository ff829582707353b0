"""How far the sources of a language differ in the words they use.

Terms are runs of letters (``A-Z`` lower-cased) and of other characters beyond ASCII.
A language's vocabulary are the terms found in enough of its documents.  It is found by
iceberg refinement: count in how many documents each prefix of a few bytes occurs, drop
the prefixes that stay below the threshold together with all their terms, look at
longer prefixes of the terms that are left, and so on until no unfinished prefix is
left.  The many rare terms of a corpus thus go early, and each level only counts
what may still be kept.

Surviving prefixes reach the next level as a bitmap of fixed size.  Two prefixes may
share a bit, which costs work but changes no result, since every level counts exactly.

Null texts, languages and sources count as empty; repeated rows count as often as they occur.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlytics.llm.tables import stored

FIRST_LEVEL = 6  # bytes of the shortest prefixes; every level doubles them
BITMAP_BITS = 1 << 25
MOST_COUNTS = 200_000  # counts that a task holds before it passes them on
SMOOTHING = 5
FOLD = bytes(byte + 32 if 65 <= byte <= 90 else byte if byte >= 128 or 97 <= byte <= 122 else 32 for byte in range(256))


class Surviving(dict):
    """Remembers for prefixes of one language whether they reached the threshold."""

    def __init__(self, lang: str, bitmap: np.ndarray) -> None:
        super().__init__()
        self.start, self.bitmap = crc32(lang.encode()), bitmap

    def __missing__(self, prefix: bytes) -> bool:
        bit = crc32(prefix, self.start) % BITMAP_BITS
        if len(self) >= MOST_COUNTS:
            self.clear()
        self[prefix] = alive = bool(self.bitmap[bit >> 6] >> (bit & 63) & 1)
        return alive


def _surviving(bitmap: np.ndarray | None) -> Callable[[str], Surviving]:
    found = {}
    return lambda lang: found.get(lang) or found.setdefault(lang, Surviving(lang, bitmap))


def terms_of(text: bytes) -> list[bytes]:
    """All terms of a UTF-8 text in order."""
    return text.translate(FOLD).split()


def prefix_documents(docs: DataFrame, below: int, upto: int, bitmap: np.ndarray | None) -> DataFrame:
    """In how many ``documents`` terms and prefixes occur: ``lang``, ``longer``, ``prefix``, ``documents``.

    Counts the terms of ``below`` + 1 to ``upto`` bytes and, with ``longer`` set, the first ``upto``
    bytes of longer ones; of both only those whose first ``below`` bytes survived.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, longer, surviving = defaultdict(Counter), defaultdict(Counter), _surviving(bitmap)

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, counts in terms.items():
                alive = surviving(lang)
                found = {term: n for term, n in counts.items()
                         if below < len(term) <= upto and (not below or alive[term[:below]])}
                yield _counts([lang, False], found)
            for lang, counts in longer.items():
                yield _counts([lang, True], counts)
            terms.clear()
            longer.clear()

        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            for lang, text in zip(batch.column("lang").to_pylist(), texts):
                own, alive = set(terms_of(text)), surviving(lang)
                terms[lang].update(own)
                longer[lang].update({term[:upto] for term in own if len(term) > upto and (not below or alive[term[:below]])})
            if sum(map(len, terms.values())) + sum(map(len, longer.values())) > MOST_COUNTS:
                yield from flush()
        yield from flush()

    return (docs.select("lang", "text").mapInArrow(count, "lang string, longer boolean, prefix binary, documents long")
            .groupBy("lang", "longer", "prefix").agg(F.sum("documents").alias("documents")))


def _counts(group: list, counts: dict[bytes, int]) -> pa.RecordBatch:
    """Rows of the ``group``'s values, a term and its count."""
    columns = [pa.repeat(value, len(counts)) for value in group]
    columns += [pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())]
    return pa.RecordBatch.from_arrays(columns, [str(k) for k in range(len(columns))])


def bitmap_of(prefixes: DataFrame) -> np.ndarray | None:
    """Bitmap of the rows' ``lang`` and ``prefix``; None without rows.  Its size does not depend on them."""
    bit = F.crc32(F.concat(F.col("lang").cast("binary"), "prefix")) % BITMAP_BITS
    words = (prefixes.select(F.shiftright(bit, 6).alias("word"), (bit % 64).cast("int").alias("bit"))
             .groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toPandas())
    if words.empty:
        return None
    bitmap = np.zeros(BITMAP_BITS >> 6, np.int64)
    bitmap[words["word"]] = words["bits"]
    return bitmap


def vocabulary(docs: DataFrame, least_documents: int) -> DataFrame:
    """The terms found in that many documents of their language, as ``lang`` and ``prefix`` (all bytes of the term).

    ``docs`` has the columns ``lang`` and ``text`` without nulls.
    """
    below, upto, bitmap, kept = 0, FIRST_LEVEL, None, []
    while not below or bitmap is not None:
        level = stored(prefix_documents(docs, below, upto, bitmap).where(F.col("documents") >= least_documents)
                       .select("lang", "longer", "prefix"), "prefixes")
        kept.append(level.where("not longer").drop("longer"))
        bitmap = bitmap_of(level.where("longer"))
        below, upto = upto, 2 * upto
    return reduce(DataFrame.unionByName, kept)


def term_counts(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """How often each source uses the ``terms`` of :func:`vocabulary`: ``lang``, ``term``, ``counts``.

    ``counts`` is a list of ``source`` and ``times``, without the sources that never use the term.
    """
    bitmap = bitmap_of(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times, surviving = defaultdict(Counter), _surviving(bitmap)

        def held() -> int:
            return sum(map(len, times.values()))

        def keep_surviving() -> None:
            for (lang, source), counts in times.items():
                alive = surviving(lang)
                times[lang, source] = Counter({term: n for term, n in counts.items() if alive[term]})

        def flush() -> Iterator[pa.RecordBatch]:
            keep_surviving()
            for group, counts in times.items():
                yield _counts(list(group), counts)
            times.clear()

        for batch in batches if bitmap is not None else ():
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), texts):
                times[lang, source].update(terms_of(text))
            if held() > 2 * MOST_COUNTS:
                keep_surviving()
                if held() > MOST_COUNTS:
                    yield from flush()
        yield from flush()

    found = (docs.select("lang", "source", "text").mapInArrow(count, "lang string, source string, prefix binary, times long")
             .groupBy("lang", "source", "prefix").agg(F.sum("times").alias("times")))
    return (found.join(terms, ["lang", "prefix"]).groupBy("lang", F.col("prefix").cast("string").alias("term"))
            .agg(F.collect_list(F.struct("source", "times")).alias("counts")))


def shares(counts: np.ndarray, totals: np.ndarray, terms: int) -> np.ndarray:
    """Smoothed shares of ``counts`` in parts per billion, plus one, exact for totals below 9e15."""
    left, whole = counts + SMOOTHING, totals + SMOOTHING * terms
    out = left // whole
    for _ in range(3):  # three decimal digits at a time, so that nothing overflows
        left = left % whole * 1000
        out = out * 1000 + left // whole
    return out + 1


def source_divergence(docs: DataFrame, least_documents: int = 30, most_terms: int = 50) -> DataFrame:
    """Differences between the sources of each language: ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``.

    Part ``pair`` has a row for each other source of the language, with the sum of the
    differences between both sources' shares of all kept terms.  Part ``term`` has the
    ``most_terms`` terms that the source uses most above the language's own share.

    The totals of every language and source, one row each, are held by every task.
    """
    docs = docs.select(*[F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")])
    kept = stored(term_counts(docs, vocabulary(docs, least_documents)), "vocabulary")
    groups = stored(docs.select("lang", "source").distinct(), "groups")
    totals = (kept.select("lang", F.explode("counts").alias("count")).groupBy("lang", F.col("count.source").alias("source"))
              .agg(F.sum("count.times").alias("total")))
    facts = groups.join(totals, ["lang", "source"], "left").fillna(0, ["total"]).toPandas()
    sizes = {row["lang"]: row["count"] for row in kept.groupBy("lang").count().collect()}
    sources = {lang: (rows["source"].tolist(), rows["total"].to_numpy(np.int64)) for lang, rows in facts.groupby("lang")}

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {lang: np.zeros((len(names), len(names)), np.int64) for lang, (names, _) in sources.items()}
        places = {lang: {name: k for k, name in enumerate(names)} for lang, (names, _) in sources.items()}
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                names, total = sources[lang]
                times = np.zeros((len(rows), len(names)), np.int64)
                for row, counts in enumerate(rows["counts"]):
                    for count in counts:
                        times[row, places[lang][count["source"]]] = count["times"]
                own = shares(times, total, sizes[lang])
                for k in range(len(names)):
                    sums[lang][k] += np.abs(own - own[:, k:k + 1]).sum(0)
                above = own - shares(times.sum(1), total.sum(), sizes[lang])[:, None]
                row, k = np.nonzero((times > 0) & (above > 0))
                yield pd.DataFrame({"lang": lang, "source": np.array(names, object)[k], "part": "term",
                                    "item": rows["term"].to_numpy()[row], "value": above[row, k]})
        for lang, found in sums.items():
            one, other = np.nonzero(found)
            names = np.array(sources[lang][0], object)
            yield pd.DataFrame({"lang": lang, "source": names[one], "part": "pair", "item": names[other],
                                "value": found[one, other]})

    found = stored(kept.mapInPandas(compare, "lang string, source string, part string, item string, value long"), "differences")
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    terms = found.where("part = 'term'").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most_terms)
    pairs = (groups.withColumn("part", F.lit("pair")).join(groups.withColumnRenamed("source", "item"), "lang")
             .where("source != item")
             .join(found.where("part = 'pair'").groupBy("lang", "source", "item").agg(F.sum("value").alias("value")),
                   ["lang", "source", "item"], "left")
             .select("lang", "source", "part", "item", F.coalesce("value", F.lit(0)).cast("long").alias("value"))
             .withColumn("rank", F.row_number().over(order)))
    return terms.unionByName(pairs)
