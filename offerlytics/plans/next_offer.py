"""Which offer to send to each customer next, and the profit to expect from it.

For every offer, the profit of a receipt is a linear function of the customer's profile,
fitted by ridge regression.  Its least-squares sums are taken per offer and fold of
accounts in a single pass over the receipts.  The model for a fold's accounts then comes
from all sums but that fold's, so no customer's own events have a part in their row.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlytics.plans.event_view import Campaign
from offerlytics.plans.receipts import receipt_outcomes

FOLDS = 5
RIDGE = 50.0  # counts like this many receipts that say nothing about the profile
MOST_PROFIT = 25.0  # a rare huge purchase counts as this much, so that it cannot decide for an offer


def profile_features() -> list[Column]:
    """The current profile as numbers of similar size; a missing value is 0 and has a flag of its own."""
    limit = F.when(F.col("credit_card_limit") > 0, F.col("credit_card_limit") / 50_000.0)
    age, tenure = F.col("age") / 50.0, F.log1p(F.greatest("tenure_days", F.lit(0))) / 7.0
    numbers = [F.coalesce(x, F.lit(0.0)) for x in (limit, limit * limit, age, tenure)]
    flags = [x.isNull() for x in (limit, age, tenure)] + [F.coalesce(F.col("gender") == g, F.lit(False)) for g in "FMO"]
    return numbers + [flag.cast("double") for flag in flags]


def ridge_weights(sums: np.ndarray, ridge: float) -> np.ndarray:
    """Intercept and weights from the matrix of summed products of (1, features, target).

    Only deviations from the mean are held down, so without telling features the mean remains.
    """
    n = sums[0, 0]
    mean = sums[0] / n
    products = sums[1:, 1:] - n * np.outer(mean[1:], mean[1:])
    size = len(products) - 1
    weights = np.linalg.solve(products[:size, :size] + ridge * np.eye(size), products[:size, size])
    return np.concatenate([[mean[-1] - weights @ mean[1:-1]], weights])


def next_best_offer(campaign: Campaign, folds: int = FOLDS, ridge: float = RIDGE,
                    most_profit: float = MOST_PROFIT) -> DataFrame:
    """Per account with a profile: the offer with the highest expected profit per receipt, and that profit.

    Offers count if the catalog lists them and somebody received them; both columns are null
    if there is none.  An offer received in one fold only is never proposed to that fold.
    The sums of every offer and fold, some hundred numbers, pass through the driver.
    """
    fold = F.pmod(F.xxhash64("account_id"), F.lit(folds)).cast("int")
    features = profile_features()
    known = campaign.profiles.select("account_id", fold.alias("fold"), F.array(F.lit(1.0), *features).alias("x"))
    receipts = receipt_outcomes(campaign).select("account_id", "offer_id", F.least("profit", F.lit(most_profit)).alias("y"))
    values = [F.col("x")[k] for k in range(len(features) + 1)] + [F.col("y")]
    pairs = list(combinations_with_replacement(range(len(values)), 2))
    sums = (receipts.join(known, "account_id").groupBy("offer_id", "fold")
            .agg(F.array(*[F.sum(values[a] * values[b]) for a, b in pairs]).alias("sums")).collect())
    size = len(values)
    by_offer: dict[str, np.ndarray] = {}
    for row in sums:
        matrix = np.zeros((size, size))
        matrix[tuple(zip(*pairs))] = row["sums"]
        by_offer.setdefault(row["offer_id"], np.zeros((folds, size, size)))[row["fold"]] = matrix + np.triu(matrix, 1).T
    models = [(k, offer, ridge_weights(rest, ridge).tolist()) for offer, parts in by_offer.items() for k in range(folds)
              if (rest := parts.sum(0) - parts[k])[0, 0] > 0.5]
    models = (campaign.profiles.sparkSession.createDataFrame(models, "fold int, offer_id string, weights array<double>")
              .groupBy("fold").agg(F.collect_list(F.struct("offer_id", "weights")).alias("models")))

    def expected(model: Column) -> Column:
        products = F.zip_with(model["weights"], "x", lambda weight, x: weight * x)
        return F.struct(F.aggregate(products, F.lit(0.0), lambda total, x: total + x).alias("profit"), model["offer_id"])

    best = F.array_max(F.transform("models", expected))
    return (known.join(models, "fold", "left").withColumn("best", best)
            .select("account_id", F.col("best.offer_id").alias("offer_id"), F.col("best.profit").alias("expected_profit")))
