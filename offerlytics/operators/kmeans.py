"""k-means over a distributed table, with many starts at little cost.

The search for good centres runs on a summary: rows whose features agree within a
small step share a cell, and each start works on the cells' means, weighted by
their rows.  The number of cells depends on the range of the features, not on the rows.
Only the best start's centres are then moved on over all rows until they stay in place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlytics.session import materialize


def _step(rows: DataFrame, centres: dict[int, np.ndarray]) -> dict[int, tuple[np.ndarray, float]]:
    """For every start: the means of the rows nearest to each of its centres, and the sum of squared distances.

    ``rows`` has a column ``weight``; its other columns are the features.  A centre without rows
    goes.  Tasks add up their own rows for all starts, so only the sums are shuffled.
    """
    features = [name for name in rows.columns if name != "weight"]

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {start: np.zeros((len(c), len(features) + 2)) for start, c in centres.items()}
        for batch in batches:
            x, weight = batch[features].to_numpy(), batch["weight"].to_numpy()
            for start, own in centres.items():
                distance = ((x[:, None] - own) ** 2).sum(2)
                at = distance.argmin(1)
                parts = np.column_stack([weight, weight * distance[np.arange(len(x)), at], x * weight[:, None]])
                np.add.at(sums[start], at, parts)
        yield pd.DataFrame([(start, at, *row) for start, found in sums.items() for at, row in enumerate(found)])

    columns = ["rows", "cost", *features]
    found = rows.mapInPandas(add_up, "start int, at int, " + ", ".join(f"{name} double" for name in columns))
    found = found.groupBy("start", "at").agg(*[F.sum(name).alias(name) for name in columns]).orderBy("start", "at").toPandas()
    out = {}
    for start in centres:
        own = found[(found["start"] == start) & (found["rows"] > 0)]
        out[start] = own[features].to_numpy() / own[["rows"]].to_numpy(), own["cost"].sum()
    return out


def _settle(rows: DataFrame, centres: dict[int, np.ndarray], tolerance: float, most: int) -> dict[int, tuple[np.ndarray, float]]:
    """Moves all centres to the means of their rows until none moves further than ``tolerance``."""
    settled, moving = {}, centres
    for _ in range(most):
        after = _step(rows, moving)
        settled |= after
        moving = {k: c for k, (c, _) in after.items() if c.shape != moving[k].shape or np.abs(c - moving[k]).max() > tolerance}
        if not moving:
            break
    return settled


def kmeans_centres(rows: DataFrame, features: list[str], k: int, starts: int = 20, cell: float = 1 / 16, seed: int = 5,
                   tolerance: float = 1e-3, most_steps: int = 100) -> np.ndarray:
    """At most ``k`` centres of the rows' numeric ``features``, which should have similar spreads.

    There are fewer centres only if there are fewer distinct rows.  ``cell`` is the width of a summary's cell.
    """
    table = materialize(rows.select(*[F.col(f).cast("double") for f in features], F.lit(1.0).alias("weight")))
    places = [F.round(F.col(f) / F.lit(cell)).alias(f"_at{n}") for n, f in enumerate(features)]
    cells = materialize(table.groupBy(*places).agg(*[F.avg(f).alias(f) for f in features], F.sum("weight").alias("weight"))
                        .select(table.columns))
    # a cell is drawn with a chance in proportion to its rows
    chance = (F.pmod(F.xxhash64("start", F.lit(seed), *features), F.lit(1 << 40)) + F.lit(1)) / F.lit(float(1 << 40))
    order = Window.partitionBy("start").orderBy("draw", *features)
    drawn = (cells.withColumn("start", F.explode(F.sequence(F.lit(0), F.lit(starts - 1))))
             .withColumn("draw", -F.log(chance) / F.col("weight")).withColumn("place", F.row_number().over(order))
             .where(F.col("place") <= k).orderBy("start", "place").toPandas())
    if drawn.empty:
        return np.zeros((0, len(features)))
    found = _settle(cells, {int(n): own[features].to_numpy() for n, own in drawn.groupby("start")}, 10 * tolerance, most_steps)
    centres = min(found.values(), key=lambda one: (-len(one[0]), one[1]))[0]
    while True:
        centres = _settle(table, {0: centres}, tolerance, most_steps)[0][0]
        if len(centres) == k:
            return centres
        far = table.orderBy(F.desc(_to_nearest(features, centres)["distance"]), *features).first()
        far = np.array([far[f] for f in features])
        if ((centres - far) ** 2).sum(1).min() <= 1e-12:
            return centres
        centres = np.vstack([centres, far])


def _to_nearest(features: list[str], centres: np.ndarray) -> Column:
    distances = [sum(((F.col(f) - F.lit(float(value))) ** 2 for f, value in zip(features, centre)), F.lit(0.0)) for centre in centres]
    return F.array_min(F.array(*[F.struct(d.alias("distance"), F.lit(k).alias("at")) for k, d in enumerate(distances)]))


def nearest_centre(features: list[str], centres: np.ndarray) -> Column:
    """Number of the centre nearest to a row's ``features``."""
    return _to_nearest(features, centres)["at"]
