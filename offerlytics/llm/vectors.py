"""Links between near-equal embedding vectors, found exactly with cover trees.

Equal vectors are joined into one first.  The vectors of a label are dealt to the
nearest of a sample of centres, the top level of the tree, and only pairs of cells
that can hold a linked pair by their covering radii meet in a task.  There each
side becomes a tree of nested levels with halving radii, and both are walked
together: a pair of nodes further apart than their radii and the threshold allow is
dropped whole, and leaves are compared in double precision.

Tasks return link counts and one link to a connected vector for each vector,
never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlytics.llm.components import components, roots
from offerlytics.llm.tables import stored

ROWS_PER_CELL = 4000
LEAF = 256


@dataclass
class Node:
    """Points of a tree node, its centre and how far its furthest point lies from it."""

    points: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, safely for very large and very small numbers."""
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows ** 2).sum(1, keepdims=True))


def cover_tree(x: np.ndarray, points: np.ndarray, scale: float = 2.0) -> Node:
    """A node over ``points``, whose children cover balls of half its scale.

    A node that half-size balls do not gather into groups stays a leaf.
    """
    centre = x[points[0]]
    away = np.sqrt(((x[points] - centre) ** 2).sum(1))
    node = Node(points, centre, float(away.max()))
    if len(points) <= LEAF or node.radius == 0:
        return node
    left, groups = points, []
    while len(left):
        near = ((x[left] - x[left[0]]) ** 2).sum(1) <= (scale / 2) ** 2
        near[0] = True
        groups.append(left[near])
        left = left[~near]
        if len(groups) > 16 and len(groups) * 16 > len(points) - len(left):
            return node
    node.children = [cover_tree(x, group, scale / 2) for group in groups]
    return node


def near_pairs(x: np.ndarray, one: Node, other: Node, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All (i, j), each pair once, of two trees' points with a cosine of at least ``least``."""
    reach = np.sqrt(2 - 2 * least) + 1e-9
    stack = [(one, other)]
    while stack:
        a, b = stack.pop()
        if a is not b and np.sqrt(((a.centre - b.centre) ** 2).sum()) > a.radius + b.radius + reach:
            continue
        if a is b and a.children:
            stack += [(c, d) for k, c in enumerate(a.children) for d in a.children[k:]]
        elif a is not b and a.children and (a.radius >= b.radius or not b.children):
            stack += [(child, b) for child in a.children]
        elif a is not b and b.children:
            stack += [(a, child) for child in b.children]
        else:
            for at in range(0, len(a.points), LEAF * 4):
                part = a.points[at:at + LEAF * 4]
                i, j = np.nonzero(x[part] @ x[b.points].T >= least)
                i += at
                keep = i < j if a is b else slice(None)
                yield a.points[i[keep]], b.points[j[keep]]


def linked_vectors(vectors: DataFrame, least: float = 0.93, rows_per_cell: int = ROWS_PER_CELL) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` of every row of ``vec_id``, ``embedding``, ``label``.

    Two vectors are linked if their labels and dimensions are equal and their cosine is
    at least ``least``; copies of a vector are linked.  Rows without a label, and null or
    zero vectors or such with null or non-finite components, have no links.  One centre
    in ``rows_per_cell`` distinct vectors is sent to all tasks.
    """
    sound = (F.col("label").isNotNull() & F.coalesce(
        F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        & F.exists("embedding", lambda v: v != 0), F.lit(False)))
    rows = vectors.select("vec_id", "label", F.transform("embedding", lambda v: v.cast("double") + 0.0).alias("v"),
                          sound.alias("sound"))
    group = F.concat_ws(":", F.col("label").cast("string"), F.size("v").cast("string"))
    found = stored(rows.where("sound").select("vec_id", group.alias("part"), F.xxhash64("v").alias("key"), "v"), "vectors")
    kinds = stored(found.groupBy("part", "v").agg(F.min("vec_id").alias("vector"), F.count("*").alias("copies")), "kinds")
    first = kinds.groupBy("part").agg(F.min("vector").alias("vector"))
    drawn = kinds.where(F.pmod(F.xxhash64("vector"), F.lit(rows_per_cell)) == 0).select("part", "vector")
    chosen = kinds.join(first.unionByName(drawn).distinct(), ["part", "vector"]).select("part", "vector", "v").toPandas()
    centres = {part: unit(np.stack(own.sort_values("vector")["v"].to_numpy())) for part, own in chosen.groupby("part")}
    reach = float(np.sqrt(2 - 2 * least)) + 1e-9

    def away(part: str, own: pd.Series) -> np.ndarray:
        return np.sqrt(np.maximum(0, 2 - 2 * unit(np.stack(own.to_numpy())) @ centres[part].T))

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, own in batch.groupby("part"):
                gaps = away(part, own["v"])
                yield own.assign(cell=gaps.argmin(1), gap=gaps.min(1))

    celled = stored(kinds.mapInPandas(nearest, "part string, v array<double>, vector long, copies long, "
                                               "cell int, gap double"), "cells")
    radii = {(row["part"], row["cell"]): row["radius"] for row in
             celled.groupBy("part", "cell").agg(F.max("gap").alias("radius")).collect()}

    def meetings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, own in batch.groupby("part"):
                limit = np.array([radii.get((part, k), -9.0) for k in range(len(centres[part]))]) + reach + 1e-6
                row, cell = np.nonzero(away(part, own["v"]) <= limit)
                home = own["cell"].to_numpy()[row]
                met = own.iloc[row].drop(columns="gap")
                yield met.assign(low=np.minimum(home, cell), high=np.maximum(home, cell))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vector").reset_index(drop=True)
        x, copies, home = unit(np.stack(rows["v"].to_numpy())), rows["copies"].to_numpy(), rows["cell"].to_numpy()
        low, high = rows["low"][0], rows["high"][0]
        sides = [np.flatnonzero(home == cell) for cell in dict.fromkeys((low, high))]
        links, parents = np.zeros(len(x), np.int64), list(range(len(x)))
        if all(map(len, sides)):
            trees = [cover_tree(x, side) for side in sides]
            for i, j in near_pairs(x, trees[0], trees[-1], least):
                np.add.at(links, i, copies[j])
                np.add.at(links, j, copies[i])
                for a, b in zip(i.tolist(), j.tolist()):
                    while parents[a] != a:
                        parents[a] = a = parents[parents[a]]
                    while parents[b] != b:
                        parents[b] = b = parents[parents[b]]
                    parents[max(a, b)] = min(a, b)
        return pd.DataFrame({"vector": rows["vector"], "links": links,
                             "root": rows["vector"].to_numpy()[roots(parents)]})

    met = celled.mapInPandas(meetings, "part string, v array<double>, vector long, copies long, cell int, "
                                       "low int, high int")
    linked = stored(met.groupBy("part", "low", "high").applyInPandas(compare, "vector long, links long, root long"),
                    "linked_vectors")
    belongs = components(linked.select(F.col("vector").alias("one"), F.col("root").alias("other")))
    per_kind = (kinds.join(linked.groupBy("vector").agg(F.sum("links").alias("links")), "vector")
                .join(belongs, F.col("vector") == F.col("node"), "left")
                .select("part", "v", (F.col("links") + F.col("copies") - 1).alias("links"),
                        F.coalesce("component", "vector").alias("component")))
    members = found.join(per_kind, ["part", "v"]).select("vec_id", "links", "component")
    return (vectors.select("vec_id").join(members, "vec_id", "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id")))
