"""Mixing document sources to target weights, in exact quotas of word blocks.

The documents of a source are strung together in a random but repeatable order
and cut into blocks of equal length.  A source's target says how many of its
blocks the mix takes: whole passes over all blocks and a last, partial pass.  A
splitting tree deals these block quotas out to the output shards: every node
halves its shards and draws the left half's blocks of each source from the
multivariate hypergeometric distribution, so shards get equal numbers of blocks
and quotas add up exactly.  Each shard then owns a range of the source's
permuted blocks that no other shard has, and reads its pieces in random order.

Only one row per source, and one number per source and shard, pass through the
driver; documents never do.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlytics.llm.shingles import mix
from offerlytics.llm.tables import stored

BLOCK_WORDS = 1024
SHARDS = 64
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: np.ndarray, weights: np.ndarray, share: float, most: float) -> np.ndarray:
    """Words to take from each source: ``share`` of all words by weight, at most ``most`` times a source's size.

    What a source cannot give is shared among the others by weight until none is above
    its limit.
    """
    limits = most * sizes
    order = np.argsort(limits / weights, kind="stable")
    left = share * sizes.sum() - np.cumsum(limits[order]) + limits[order]
    level = left / np.cumsum(weights[order][::-1])[::-1]
    return np.minimum(limits, weights * level.max(initial=0))


def splitting_tree(quotas: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Where each shard's range of every source's block draws begins; one last column holds the quotas."""
    begins = np.zeros((len(quotas), shards + 1), np.int64)
    begins[:, shards] = quotas
    total = int(quotas.sum())
    stack = [(0, shards, quotas.astype(np.int64), np.zeros(len(quotas), np.int64))]
    while stack:
        low, high, own, before = stack.pop()
        begins[:, low] = before
        if high - low < 2:
            continue
        half = (low + high) // 2
        room = total * half // shards - total * low // shards
        rng = np.random.default_rng((seed, low, high))
        left = rng.multivariate_hypergeometric(own, room, method="marginals")
        stack += [(low, half, left, before), (half, high, own - left, before + left)]
    return begins


def permuted(numbers: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Each number's place in a random order of 0 .. size - 1 that ``key`` picks (a Feistel network)."""
    out, todo = numbers.astype(np.uint64), np.arange(len(numbers))
    bits = np.ceil(np.log2(np.maximum(sizes, 2)) / 2).astype(np.uint64)
    while len(todo):
        b, key = bits[todo], keys[todo].astype(np.uint64)
        mask = (np.uint64(1) << b) - np.uint64(1)
        high, low = out[todo] >> b, out[todo] & mask
        for turn in range(4):
            high, low = low, high ^ (mix(low * np.uint64(8) + np.uint64(turn) + mix(key)) & mask)
        out[todo] = high << b | low
        todo = todo[out[todo] >= sizes[todo].astype(np.uint64)]  # outside: go on until inside
    return out.astype(np.int64)


def sized_documents(docs: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Stored table of ``doc_id``, ``source``, ``size`` with their source's number, size, weight and ``target``.

    Weights go to the sources in code-point order, null last, and repeat.
    """
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
               .orderBy(F.col("source").asc_nulls_last()).collect())
    totals = np.array([row["source_size"] for row in sources], float)
    each = np.resize(np.array(weights, float), len(sources))
    wanted = targets(totals, each, share, most)
    table = docs.sparkSession.createDataFrame(
        [(k, row["source"], row["source_size"], row["documents"], float(wanted[k])) for k, row in enumerate(sources)],
        "number int, source string, source_size long, documents long, target double")
    return sizes.join(table.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")


def _places(sized: DataFrame) -> DataFrame:
    """Adds ``start``: how many words of the source come before the document in its random order.

    Documents are ordered by a hash within hashed parts of their source, and the parts'
    totals are summed up apart, so no source is ever sorted in one task.
    """
    parts = F.ceil(F.sqrt("documents")).cast("int")
    hashed = (sized.withColumn("draw", F.xxhash64("doc_id", F.lit(1)))
              .withColumn("part", F.pmod(F.xxhash64("doc_id"), parts)))
    within = Window.partitionBy("number", "part").orderBy("draw", "doc_id", "size")
    before = Window.partitionBy("number").orderBy("part")
    sums = hashed.groupBy("number", "part").agg(F.sum("size").alias("words"))
    sums = sums.select("number", "part", (F.sum("words").over(before) - F.col("words")).alias("offset"))
    return (hashed.withColumn("start", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)))
            .join(sums, ["number", "part"]).withColumn("start", F.col("offset") + F.col("start") - F.col("size")))


def mixed_pieces(sized: DataFrame, block_words: int = BLOCK_WORDS, shards: int = SHARDS, seed: int = 11) -> DataFrame:
    """The mix: ``doc_id``, ``round``, ``first_word``, ``words``, ``shard`` and ``place``.

    A row stands for ``words`` words of the document from ``first_word`` on (counted from 0)
    that go to ``shard``; a shard reads its rows in the order of ``place``.  ``round`` counts
    the passes over the source.  ``sized`` comes from :func:`sized_documents`.
    """
    facts = (sized.groupBy("number").agg(F.first("source_size").alias("size"), F.first("target").alias("target"))
             .orderBy("number").toPandas())
    size, target = facts["size"].to_numpy(np.int64), facts["target"].to_numpy()
    blocks = np.maximum(1, -(-size // block_words))
    length = np.maximum(1, -(-size // blocks))
    blocks = np.maximum(1, -(-size // length))
    passes = np.where(size > 0, np.floor(target / np.maximum(size, 1) + 1e-9), 0).astype(np.int64)
    rest = np.rint(target - passes * size).astype(np.int64)
    partial = -(-rest // length)
    begins = splitting_tree(passes * blocks + partial, shards, seed)

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            k, turn, block = (rows[c].to_numpy() for c in ("number", "round", "block"))
            drawn = permuted(block, blocks[k], mix((k * 64 + turn + seed * 4096).astype(np.uint64)))
            last = (turn == passes[k]) & (drawn == partial[k] - 1)
            ends = block * length[k] + np.where(last, rest[k] - (partial[k] - 1) * length[k], length[k])
            start, stop = rows["start"].to_numpy(), (rows["start"] + rows["size"]).to_numpy()
            first = np.maximum(start, block * length[k])
            words = np.minimum(stop, ends) - first
            taken = (words > 0) & ((turn < passes[k]) | (drawn < partial[k]))
            number = turn * blocks[k] + drawn
            shard = np.array([np.searchsorted(begins[s], n, "right") - 1 for s, n in zip(k[taken], number[taken])])
            yield pd.DataFrame({"doc_id": rows["doc_id"][taken], "round": turn[taken],
                                "first_word": (first - start)[taken], "words": words[taken],
                                "shard": np.minimum(shard, shards - 1)})

    lengths = F.lit(length.tolist() or [1])
    own = F.element_at(lengths, F.col("number") + 1)
    spread = (_places(sized.where("size > 0")).select("doc_id", "number", "start", "size", "target", "source_size")
              .withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / own).cast("long"),
                                                        F.floor((F.col("start") + F.col("size") - 1) / own).cast("long"))))
              .withColumn("round", F.explode(F.sequence(F.lit(0), F.floor(F.col("target") / F.col("source_size")
                                                                           + 1e-9).cast("int")))))
    pieces = spread.select("doc_id", "number", "start", "size", "block", "round").mapInPandas(
        draw, "doc_id long, round int, first_word long, words long, shard int")
    return pieces.withColumn("place", F.xxhash64("doc_id", "round", "first_word", F.lit(seed)))


def taken_words(sized: DataFrame, pieces: DataFrame) -> DataFrame:
    """Per document its ``size``, ``source_size``, ``target`` (of its source), the words ``taken`` and the ``shards`` they go to."""
    taken = pieces.groupBy("doc_id").agg(F.sum("words").alias("taken"), F.sort_array(F.collect_set("shard")).alias("shards"))
    return (sized.join(taken, "doc_id", "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"),
                    F.coalesce("shards", F.array().cast("array<int>")).alias("shards")))


def mixed_texts(docs: DataFrame, pieces: DataFrame) -> DataFrame:
    """The documents as the mix has them, in the columns of ``docs``.

    A document gives one row for every pass and shard that take words from it; its ``text`` has
    the words taken (the text as it was, if these are all) and ``n_chars`` their length.  The
    rows of a shard stand together in one partition, in the order of ``place``.
    """
    @F.pandas_udf("string")
    def taken(texts: pd.Series, parts: pd.Series) -> pd.Series:
        out = []
        for text, spans in zip(texts, parts):
            edges = [(m.start(), m.end()) for m in re.finditer(WORD, text)]
            if sum(span["words"] for span in spans) < len(edges):
                text = "\n".join(text[edges[span["first_word"]][0]:edges[span["first_word"] + span["words"] - 1][1]]
                                 for span in spans)
            out.append(text)
        return pd.Series(out, dtype=object)

    spans = pieces.groupBy("doc_id", "round", "shard").agg(
        F.min("place").alias("place"), F.sort_array(F.collect_list(F.struct("first_word", "words"))).alias("parts"))
    spans = spans.select("doc_id", "parts", F.col("shard").alias("mix_shard"), F.col("place").alias("mix_place"))
    return (docs.join(spans, "doc_id").withColumn("text", taken("text", "parts"))
            .withColumn("n_chars", F.char_length("text").cast("long"))
            .repartition("mix_shard").sortWithinPartitions("mix_shard", "mix_place").select(docs.columns))
