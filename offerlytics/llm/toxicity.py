"""Toxicity by a factorization machine over hashed terms.

The terms of a text are its distinct words and the distinct runs of five bytes
inside its words, hashed into a fixed number of buckets.  Besides one weight per
term the machine learns a short vector per term; the products of these vectors
weigh pairs of terms that occur together, such as an insult with the mention of
a group, which single weights cannot express.

Training has two turns: first the terms that tell something alone, then, with their
weights held, the factors of all frequent terms.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlytics.llm.labels import rows_per_class
from offerlytics.llm.shingles import mix, word_hashes

BUCKETS = 1 << 17
FACTORS = 4
ROWS_PER_LABEL = 3000
RUN = 5


def terms(text: str | None) -> np.ndarray:
    """Sorted distinct buckets of a whole text's terms; none for an empty or null text."""
    raw = (text or "").lower().encode("utf-8", "replace")
    words = word_hashes([raw])[0]
    data = np.frombuffer(b" " + raw + b" " * RUN, np.uint8)
    runs = np.zeros(len(data) - RUN + 1, np.uint64)
    inside = np.ones(len(runs), bool)
    for k in range(RUN):
        part = data[k:len(runs) + k]
        runs = runs * np.uint64(257) + part
        inside &= part > 32
    keys = np.concatenate((words, mix(runs[inside] + np.uint64(1))))
    return np.unique(keys & np.uint64(BUCKETS - 1)).astype(np.int32)


@dataclass
class ToxicityModel:
    """Offset, weight per bucket and factor vector per bucket."""

    offset: float
    weights: np.ndarray
    factors: np.ndarray

    def margin(self, found: np.ndarray) -> float:
        vectors = self.factors[found]
        pairs = (vectors.sum(0) ** 2 - (vectors ** 2).sum(0)).sum() / 2
        return float(self.offset + self.weights[found].sum() + pairs)

    def score(self, text: str | None) -> float:
        """Probability of the toxic label."""
        return float(1 / (1 + np.exp(-np.clip(self.margin(terms(text)), -500, 500))))


def telling_terms(rows: list[np.ndarray], toxic: np.ndarray, least_rows: int, least_gap: float) -> np.ndarray:
    """Which buckets occur in enough rows, and in one class more often than chance explains (in deviations)."""
    def found(label: int) -> np.ndarray:
        own = [row for row, mark in zip(rows, toxic) if mark == label]
        return np.bincount(np.concatenate([*own, np.zeros(0, np.int32)]), minlength=BUCKETS)

    clean, bad, share = found(0), found(1), toxic.mean()
    total = clean + bad
    gap = np.abs(bad - share * total) / np.sqrt(np.maximum(total, 1) * share * (1 - share))
    return (total >= least_rows) & (gap >= least_gap)


def descend(model: ToxicityModel, rows: list[np.ndarray], toxic: np.ndarray, singles: bool, epochs: int, rate: float,
            penalty: float, rng: np.random.Generator) -> None:
    """Minimise the logistic loss with adaptive gradient steps, row by row in shuffled order.

    The factors of the rows' terms always change; the offset and single weights only with ``singles``.
    """
    seen, seen_factors, seen_offset = np.full(BUCKETS, 1e-2), np.full((BUCKETS, FACTORS), 1e-2), 1e-2
    for _ in range(epochs):
        for k in rng.permutation(len(rows)):
            found = rows[k]
            vectors = model.factors[found]
            total = vectors.sum(0)
            slope = 1 / (1 + np.exp(-np.clip(model.margin(found), -30, 30))) - toxic[k]
            step = slope * (total - vectors) + penalty * vectors
            seen_factors[found] += step ** 2
            model.factors[found] -= rate / 5 * step / np.sqrt(seen_factors[found])
            if singles:
                step = slope + penalty * model.weights[found]
                seen[found] += step ** 2
                model.weights[found] -= rate * step / np.sqrt(seen[found])
                seen_offset += slope ** 2
                model.offset -= rate * slope / np.sqrt(seen_offset)


def fit(rows: list[np.ndarray], toxic: np.ndarray, epochs: int = 10, rate: float = 0.05, penalty: float = 1e-4,
        least_rows: int = 5, least_gap: float = 4.0, least_pair_rows: int = 20, seed: int = 7) -> ToxicityModel:
    """Learn from the terms of each row and whether it is toxic (0 or 1).

    Terms that :func:`telling_terms` leaves out keep a weight of zero, so that a long text
    does not gather noise from its many ordinary terms.  Every term in ``least_pair_rows``
    rows has factors, so a pair is learned even if both of its terms are as common in clean texts.

    With fewer than two classes the model gives every text the share of toxic rows.
    """
    rng = np.random.default_rng(seed)
    share = (toxic.sum() + 1) / (len(toxic) + 2)
    model = ToxicityModel(float(np.log(share / (1 - share))), np.zeros(BUCKETS),
                          rng.normal(0, 0.005, (BUCKETS, FACTORS)))
    if len(set(toxic.tolist())) < 2:
        model.factors[:] = 0
        return model
    telling = telling_terms(rows, toxic, least_rows, least_gap)
    frequent = telling_terms(rows, toxic, least_pair_rows, 0.0) & ~telling
    later = model.factors[frequent]
    model.factors[~telling] = 0
    descend(model, [row[telling[row]] for row in rows], toxic, True, epochs, rate, penalty, rng)
    model.factors[frequent] = later
    paired = telling | frequent
    descend(model, [row[paired[row]] for row in rows], toxic, False, epochs, rate, penalty, rng)
    return model


def train(docs: DataFrame, labels: DataFrame, rows_per_label: int = ROWS_PER_LABEL) -> ToxicityModel:
    """Learn from ``doc_id`` and ``text`` of documents and ``doc_id`` and ``toxic`` (0 or 1) of labels.

    At most ``rows_per_label`` documents of each label are used, and only the buckets of
    their terms reach the driver.
    """
    sample = rows_per_class(labels.where(F.col("toxic").isin(0, 1)), "toxic", rows_per_label)

    @F.pandas_udf("binary")
    def found(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: terms(text).tobytes())

    rows = (docs.select("doc_id", "text").join(sample, "doc_id")
            .select("toxic", found("text").alias("terms")).toPandas().sort_values(["toxic", "terms"]))
    return fit([np.frombuffer(t, np.int32) for t in rows["terms"]], rows["toxic"].to_numpy(float))


def toxicity_of(text: Column, model: ToxicityModel) -> Column:
    """Probability that a text is toxic; an empty or null text has the model's offset only."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(text) for text in texts], dtype=float)

    return score(text)
