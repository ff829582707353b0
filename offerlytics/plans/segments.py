"""Customer segments: groups of customers alike in spending and in their response to offers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlytics.operators.kmeans import kmeans_centres, nearest_centre
from offerlytics.plans.event_view import Campaign
from offerlytics.session import materialize

COUNTS = {"transactions": "transaction", "received": "offer_received", "viewed": "offer_viewed", "completed": "offer_completed"}


def customer_segments(campaign: Campaign, segments: int = 4, starts: int = 20) -> DataFrame:
    """Per account its ``segment``, total ``amount`` and number of events of each kind.

    Spend and transactions enter as logarithms, all five figures with mean 0 and standard
    deviation 1.  Segment 0 spends most, on average.
    """
    figures = campaign.events.groupBy("account_id").agg(
        F.round(F.sum("amount"), 6).alias("amount"),
        *[F.count(F.when(F.col("event") == event, 1)).alias(name) for name, event in COUNTS.items()])
    raw = [F.log1p(F.greatest("amount", F.lit(0.0))), F.log1p("transactions"),
           *[F.col(name).cast("double") for name in ("received", "viewed", "completed")]]
    features = [f"_{k}" for k in range(len(raw))]
    table = materialize(figures.select("*", *[x.alias(f) for x, f in zip(raw, features)]))
    facts = table.agg(*[F.avg(f).alias(f"{f}_mean") for f in features], *[F.stddev_pop(f).alias(f"{f}_spread") for f in features]).first()
    scaled = table.select(*figures.columns, *[
        ((F.col(f) - F.lit(facts[f"{f}_mean"])) / F.lit(facts[f"{f}_spread"]) if (facts[f"{f}_spread"] or 0.0) > 1e-9
         else F.lit(0.0)).alias(f) for f in features])
    centres = kmeans_centres(scaled, features, segments, starts)
    centres = centres[np.argsort(-centres[:, 0], kind="stable")]
    segment = nearest_centre(features, centres) if len(centres) else F.lit(0)
    return scaled.select("account_id", segment.cast("int").alias("segment"), "amount", *COUNTS)
