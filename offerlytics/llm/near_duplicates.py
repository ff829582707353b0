"""Near-duplicate documents by an LSH forest over MinHash signatures.

A document is its set of word shingles.  Documents with equal sets are joined into
one first.  Every signature is then read in several rotations; each rotation, sorted,
is one tree of the forest, in which documents with a long common prefix stand next
to each other.  Neighbours that share at least the shallowest level are candidates;
where many documents share it, only those with the longest common prefixes are, so
the depth adapts to each region.  Candidates are confirmed on their full sets.

That is done in two turns, and documents that the first one connects are not compared
again, so groups of many near copies cost few comparisons per document.  First come
direct neighbours; then neighbours further away and, in crowded regions, every
document and the region's best-linked ones.

A crowded region that still holds several components afterwards is joined exactly: two
sets as similar as asked share one of their rarest shingles, so every two documents of
different components that do so are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlytics.llm.components import components
from offerlytics.llm.shingles import mix, shingle_sets
from offerlytics.llm.tables import rows_of, stored

TREES, DEPTH = 16, 4
VALUES = TREES * DEPTH
NEIGHBOURS = 8
CENTRES = 4
COUNTERS = 1 << 17
ROWS_PER_PART = 500
_SEEDS = mix(np.arange(1, VALUES + 1, dtype=np.uint64))


def signature(shingles: np.ndarray) -> bytes:
    """The smallest of the shingles' hashes under each of :data:`VALUES` hash functions."""
    smallest = np.full(VALUES, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 4096):
        part = (shingles[at:at + 4096, None] ^ _SEEDS) * np.uint64(0x9E3779B97F4A7C15)
        smallest = np.minimum(smallest, (part ^ (part >> np.uint64(29))).min(0))
    return (mix(smallest) >> np.uint64(32)).astype(">u4").tobytes()


def describe(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, number of shingles, two hashes of the whole set, and its signature."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(len(s), int(mix(s).sum().view(np.int64)), int(mix(s ^ _SEEDS[0]).sum().view(np.int64)),
                      signature(s)) for s in shingle_sets(batch["text"], width)]
            yield pd.DataFrame(found, columns=["n_shingles", "low", "high", "signature"]).assign(
                doc_id=batch["doc_id"].to_numpy())

    return stored(docs.select("doc_id", "text").mapInPandas(
        rows, "doc_id long, n_shingles long, low long, high long, signature binary"), "signatures")


def neighbours(rows: pd.DataFrame, reach: int) -> pd.DataFrame:
    """Pairs of unconnected rows, at most ``reach`` rows apart in the order of ``key``.

    They share the first level and at least as many signature values as their region's ``alike``.
    """
    values = np.frombuffer(b"".join(key[1:] for key in rows["key"]), ">u4").reshape(len(rows), VALUES)
    tree, pairs = np.array([key[0] for key in rows["key"]]), []
    ids, group, alike = (rows[name].to_numpy(np.int64) for name in ("doc_id", "component", "alike"))
    for step in range(1, min(reach, len(rows) - 1) + 1):
        near = (tree[step:] == tree[:-step]) & (group[step:] != group[:-step])
        at = np.flatnonzero(near)
        same = values[at + step] == values[at]
        at = at[same[:, :DEPTH].all(1) & (same.sum(1) >= alike[at])]
        pairs.append(np.stack((ids[at], ids[at + step]), 1))
    pairs = np.concatenate([*pairs, np.zeros((0, 2), np.int64)])
    return pd.DataFrame({"one": pairs.min(1), "other": pairs.max(1)}).drop_duplicates()


def candidates(keys: DataFrame, reach: int) -> DataFrame:
    """Neighbours ``one``, ``other`` in all trees, some repeated, from rows of ``key``, ``doc_id``, ``component`` and ``alike``.

    Spark sorts the keys over all tasks; the rows at the ends of the tasks' ranges are
    compared once more, region by region, so no neighbours are lost between tasks.
    """
    def in_range(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for batch in batches:
            if len(batch):
                if last is None:
                    yield batch[:reach].assign(one=None, other=None)
                rows = pd.concat([last, batch]) if last is not None else batch
                yield neighbours(rows, reach).assign(key=None, doc_id=None, component=None, alike=None)
                last = rows[-reach:]
        if last is not None:
            yield last.assign(one=None, other=None)

    found = stored(keys.repartitionByRange("key", "doc_id").sortWithinPartitions("key", "doc_id")
                   .mapInPandas(in_range, "key binary, doc_id long, component long, alike int, one long, other long"),
                   "neighbours")
    ends = found.where("one is null").select("key", "doc_id", "component", "alike")
    between = ends.groupBy(F.substring("key", 1, 1 + 4 * DEPTH)).applyInPandas(
        lambda rows: neighbours(rows.drop_duplicates(["key", "doc_id"]).sort_values(["key", "doc_id"]), reach), "one long, other long")
    return found.where("one is not null").select("one", "other").unionByName(between)


def with_component(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Adds the ``component`` of each ``doc_id``; a document without links is its own."""
    return (docs.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .withColumn("component", F.coalesce("component", "doc_id")))


def towards_centres(crowded: DataFrame, links: DataFrame, groups: DataFrame, signatures: DataFrame, alike: int) -> DataFrame:
    """Pairs of each region's documents and its :data:`CENTRES` best-linked ones, if not connected yet.

    Like neighbours, they share at least ``alike`` signature values.
    """
    @F.pandas_udf("boolean")
    def near(left: pd.Series, right: pd.Series) -> pd.Series:
        one, other = (np.frombuffer(b"".join(side), ">u4").reshape(-1, VALUES) for side in (left, right))
        return pd.Series((one == other).sum(1) >= alike)

    degrees = links.select(F.explode(F.array("one", "other")).alias("doc_id")).groupBy("doc_id").count()
    known = with_component(crowded.join(degrees, "doc_id", "left"), groups).select(
        "bucket", "doc_id", "component", F.coalesce("count", F.lit(0)).alias("links"))
    known = stored(known, "crowded_regions")
    best = Window.partitionBy("bucket").orderBy(F.desc("links"), "doc_id")
    centres = stored(known.withColumn("place", F.row_number().over(best)).where(F.col("place") <= CENTRES)
                     .select("bucket", F.struct("doc_id", "component").alias("centre")), "centres")
    pairs = (known.join(centres, "bucket").where(F.col("component") != F.col("centre.component"))
             .select(F.least("doc_id", "centre.doc_id").alias("one"), F.greatest("doc_id", "centre.doc_id").alias("other"))
             .distinct())
    left, right = (signatures.select(F.col("doc_id").alias(side), F.col("signature").alias(f"{side}_signature"))
                   for side in ("one", "other"))
    return (pairs.join(left, "one").join(right, "other").where(near("one_signature", "other_signature"))
            .select("one", "other"))


def confirmed(pairs: DataFrame, docs: DataFrame, width: int, least: int) -> DataFrame:
    """Those of the stored ``pairs`` whose full sets share at least ``least`` percent of their union."""
    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["doc_id"], "shingles": [
                s.tobytes() for s in shingle_sets(batch["text"], width)]})

    @F.pandas_udf("boolean")
    def alike(left: pd.Series, right: pd.Series) -> pd.Series:
        out = []
        for one, other in zip(left, right):
            a, b = np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)
            both = len(np.intersect1d(a, b, assume_unique=True))
            out.append(100 * both >= least * (len(a) + len(b) - both))
        return pd.Series(out, dtype=bool)

    met = pairs.select(F.explode(F.array("one", "other")).alias("doc_id")).distinct()
    known = stored(rows_of(docs.select("doc_id", "text"), met).mapInPandas(sets, "id long, shingles binary"), "sets")
    both = (pairs.join(known.select(F.col("id").alias("one"), F.col("shingles").alias("left")), "one")
            .join(known.select(F.col("id").alias("other"), F.col("shingles").alias("right")), "other"))
    return stored(both.where(alike("left", "right")).select("one", "other"), "confirmed")


def joined(links: DataFrame, groups: DataFrame) -> DataFrame:
    """The components once ``links`` are added; former ``groups`` stand for the links that made them."""
    return components(links.unionByName(groups.select(F.col("node").alias("one"), F.col("component").alias("other"))))


def undecided(crowded: DataFrame, groups: DataFrame) -> DataFrame:
    """``doc_id`` and ``component`` of all documents in crowded regions that hold several components."""
    known = with_component(crowded, groups)
    several = (known.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
               .where("low != high").select("bucket"))
    return stored(known.join(several, "bucket").select("doc_id", "component").distinct(), "undecided")


def rarest_shingles(docs: DataFrame, width: int, least: int) -> DataFrame:
    """``doc_id``, ``component``, ``size`` of the set, and its rarest shingles with their ``place`` from 0 on.

    There are as many as it takes for two sets that share ``least`` percent of their union to
    have one in common.  That holds for any order of the shingles that all documents use, so
    hashed counters are enough to put frequent ones last.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for found in shingle_sets(batch["text"], width):
                np.add.at(counts, found & np.uint64(COUNTERS - 1), 1)
        counter = np.flatnonzero(counts)
        yield pd.DataFrame({"counter": counter, "rows": counts[counter]})

    seen = (docs.select("text").mapInPandas(count, "counter int, rows long")
            .groupBy("counter").agg(F.sum("rows").alias("rows")).toPandas())
    counts = np.zeros(COUNTERS, np.int64)
    counts[seen["counter"].to_numpy(np.int64)] = seen["rows"]

    def rarest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc_id, component, found in zip(batch["doc_id"], batch["component"], shingle_sets(batch["text"], width)):
                order = np.lexsort((found, counts[found & np.uint64(COUNTERS - 1)]))
                first = found[order[:len(found) - -(-least * len(found) // 100) + 1]]
                yield pd.DataFrame({"doc_id": doc_id, "component": component, "size": len(found),
                                    "shingle": first.view(np.int64), "place": np.arange(len(first))})

    return stored(docs.select("doc_id", "component", "text").mapInPandas(
        rarest, "doc_id long, component long, size int, shingle long, place int"), "rarest_shingles")


def across_components(rarest: DataFrame, least: int) -> DataFrame:
    """Pairs ``one``, ``other`` of different components with a common row in :func:`rarest_shingles`.

    Pairs whose sets differ too much before that shingle, or in size, are left out: they cannot
    share ``least`` percent.  One of each pair is outside the shingle's largest component, so
    only those rows meet all others.  The rows of a frequent shingle are dealt out in parts.
    """
    holders = (rarest.groupBy("shingle", "component").agg(F.count("*").alias("rows")).groupBy("shingle")
               .agg(F.sum("rows").alias("all"), F.max(F.struct("rows", "component")).alias("largest"),
                    F.count("*").alias("components"))
               .where("components > 1")
               .select("shingle", F.col("largest.component").alias("largest"),
                       F.ceil(F.col("all") / ROWS_PER_PART).cast("int").alias("parts"),
                       F.ceil((F.col("all") - F.col("largest.rows")) / ROWS_PER_PART).cast("int").alias("outer_parts")))
    met = stored(rarest.join(holders, "shingle"), "common_shingles")

    def dealt(rows: DataFrame, side: str, own: str, others: str) -> DataFrame:
        part, each = F.pmod(F.xxhash64("doc_id"), own), F.explode(F.sequence(F.lit(0), F.col(others) - 1))
        rows = rows.withColumn(own, part.cast("int")).withColumn(others, each)
        return rows.select("shingle", "parts", "outer_parts",
                           F.struct("doc_id", "component", "size", "place", "largest").alias(side))

    both = dealt(met, "a", "parts", "outer_parts").join(
        dealt(met.where("component != largest"), "b", "outer_parts", "parts"), ["shingle", "parts", "outer_parts"])
    common = F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place"))
    once = (F.col("a.component") == F.col("a.largest")) | (F.col("a.doc_id") < F.col("b.doc_id"))
    return (both.where((F.col("a.component") != F.col("b.component")) & once
                       & ((100 + least) * common >= least * (F.col("a.size") + F.col("b.size"))))
            .select(F.least("a.doc_id", "b.doc_id").alias("one"), F.greatest("a.doc_id", "b.doc_id").alias("other")))


def near_duplicates(docs: DataFrame, width: int = 5, least: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every document.

    Documents are linked if their sets of ``width``-word shingles share at least ``least``
    percent of their union; a component is named by its smallest ``doc_id``, whose row is
    the one ``kept``.  Texts without words (and null) have no shingles and no links.
    """
    described = describe(docs, width)
    kinds = stored(described.where("n_shingles > 0").groupBy("n_shingles", "low", "high")
                   .agg(F.min(F.struct("doc_id", "signature")).alias("first"))
                   .select("n_shingles", "low", "high", "first.*"), "distinct_sets")
    start = F.col("tree") * (4 * DEPTH) + 1
    bucket = F.xxhash64("tree", F.substring("signature", start, F.lit(4 * DEPTH)))
    placed = kinds.select("doc_id", "signature", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
    placed = placed.select("doc_id", "tree", bucket.alias("bucket"))
    crowds = placed.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    shared = stored(placed.join(crowds, "bucket"), "shared_regions")
    # one row per document, so that its signature is joined once and not for every tree
    places = stored(shared.groupBy("doc_id").agg(F.collect_list(F.struct("tree", "size")).alias("regions")), "places")
    rotated = F.concat(F.unhex(F.lpad(F.hex("tree"), 2, "0")), F.substring("signature", start, F.lit(4 * VALUES)),
                       F.substring("signature", F.lit(1), start - 1))
    share = least / 100
    alike, close = (int(VALUES * (share - errors * np.sqrt(share * (1 - share) / VALUES))) for errors in (4.5, 1))
    crowd = F.col("size") > NEIGHBOURS + 1

    def near(rows: DataFrame, reach: int) -> DataFrame:
        # pairs of a crowded region that look less alike are left to the exact join
        keys = places.join(rows, "doc_id").select("doc_id", "component", "signature", F.inline("regions")).select(
            rotated.alias("key"), "doc_id", "component", F.when(crowd, close).otherwise(alike).alias("alike"))
        return candidates(keys, reach)

    signatures = kinds.select("doc_id", "signature")
    tried = stored(near(signatures.withColumn("component", F.col("doc_id")), 1).distinct(), "candidates")
    links = confirmed(tried, docs, width, least)
    groups = components(links)
    crowded = shared.where(crowd).select("bucket", "doc_id")
    further = near(with_component(signatures, groups), NEIGHBOURS).unionByName(
        towards_centres(crowded, links, groups, signatures, alike)).distinct().join(tried, ["one", "other"], "left_anti")
    links = confirmed(stored(further, "candidates"), docs, width, least)
    groups = joined(links, groups)
    rarest = rarest_shingles(rows_of(docs.select("doc_id", "text"), undecided(crowded, groups)), width, least)
    across = stored(across_components(rarest, least).distinct(), "candidates")
    groups = joined(confirmed(across, docs, width, least), groups)

    belongs = groups.withColumnRenamed("node", "first_id")
    named = (kinds.select("n_shingles", "low", "high", F.col("doc_id").alias("first_id")).join(belongs, "first_id", "left")
             .select("n_shingles", "low", "high", F.coalesce("component", "first_id").alias("component")))
    component = F.coalesce("component", "doc_id")
    return (described.join(named, ["n_shingles", "low", "high"], "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    (F.col("doc_id") == component).alias("kept")))
