"""Document quality by regularised quadratic discriminant analysis.

Each text is described by transformed statistics of its characters, words and
lines.  Per class a mean and a covariance are learned from all labelled rows;
the covariances are shrunk towards the pooled one and towards its diagonal.  A
score compares the two Gaussian log-densities through cached Cholesky factors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlytics.llm.shingles import word_hashes

STATISTICS = ("words", "word length", "upper case", "digits", "stops", "other marks", "bars", "line breaks",
              "distinct words", "distinct lines", "marks per word", "byte entropy")

_UPPER = [ord(c) for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]
_LOWER = [ord(c) for c in "abcdefghijklmnopqrstuvwxyz"]
_DIGIT = [ord(c) for c in "0123456789"]
_STOP = [ord(c) for c in ".,;:?'\"()-"]
_OTHER = [ord(c) for c in "!#$%&*+/<=>@[\\]^_`{}~"]


def statistics(text: str | None) -> np.ndarray:
    """The values named in :data:`STATISTICS` of a whole text; a null text counts as empty."""
    raw = (text or "").encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    words = word_hashes([raw])[0]
    lines = [line for line in raw.split(b"\n") if line.strip()]
    size, n = max(1, len(raw)), max(1, len(words))
    marks = counts[_OTHER].sum() + counts[ord("|")]
    upper = counts[_UPPER].sum() / max(1, counts[_UPPER].sum() + counts[_LOWER].sum())
    shares = counts[counts > 0] / size
    return np.array([
        np.log1p(len(words)), np.log1p(len(raw) / n), np.sqrt(upper), np.sqrt(counts[_DIGIT].sum() / size),
        np.sqrt(counts[_STOP].sum() / size), np.sqrt(counts[_OTHER].sum() / size),
        np.sqrt(counts[ord("|")] / size), np.sqrt(counts[10] / size),
        len(np.unique(words)) / n, len(set(lines)) / max(1, len(lines)), np.log1p(marks / n),
        -(shares * np.log(shares)).sum()])


@dataclass
class QualityModel:
    """Per class (0, 1): log prior, mean, inverse Cholesky factor of the covariance, its log determinant."""

    priors: np.ndarray
    means: np.ndarray
    factors: np.ndarray
    sizes: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for rows of statistics."""
        density = [prior - size / 2 - (((rows - mean) @ factor.T) ** 2).sum(1) / 2 for prior, mean, factor, size
                   in zip(self.priors, self.means, self.factors, self.sizes)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def fit(counts: np.ndarray, sums: np.ndarray, products: np.ndarray, towards_pooled: float = 0.2,
        towards_diagonal: float = 0.05) -> QualityModel:
    """Model from each class's row count, sum and sum of outer products.

    A class without rows takes the pooled mean and covariance, so scores stay defined.
    """
    width = sums.shape[1]
    means = sums / np.maximum(counts, 1)[:, None]
    scatter = products - counts[:, None, None] * means[:, :, None] * means[:, None, :]
    pooled = scatter.sum(0) / max(1, counts.sum())
    overall = sums.sum(0) / max(1, counts.sum())
    factors, sizes = [], []
    for k in (0, 1):
        own = scatter[k] / counts[k] if counts[k] else pooled
        own = (1 - towards_pooled) * own + towards_pooled * pooled
        own = (1 - towards_diagonal) * own + towards_diagonal * np.diag(np.diag(own)) + 1e-6 * np.eye(width)
        lower = np.linalg.cholesky(own)
        factors.append(np.linalg.inv(lower))
        sizes.append(2 * np.log(np.diag(lower)).sum())
        if not counts[k]:
            means[k] = overall
    priors = np.log((counts + 1) / (counts.sum() + 2))
    return QualityModel(priors, means, np.array(factors), np.array(sizes))


def text_statistics(text: Column) -> Column:
    """Column of :func:`statistics`."""
    @F.pandas_udf("array<double>")
    def describe(texts: pd.Series) -> pd.Series:
        return texts.map(statistics, na_action=None)

    return describe(text)


def train(rows: DataFrame) -> QualityModel:
    """Learn from ``statistics`` and ``quality`` (0 or 1) of all labelled rows.

    Tasks sum up their own rows; what meets afterwards are sums whose number does not
    depend on the rows.  Rows without a label of 0 or 1 are left out.
    """
    width = len(STATISTICS)

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2, 1 + width + width * width))
        for batch in batches:
            for k in (0, 1):
                if (own := batch["statistics"][batch["quality"] == k]).size:
                    x = np.stack(own.to_numpy())
                    total[k] += np.concatenate(([len(x)], x.sum(0), (x.T @ x).ravel()))
        yield pd.DataFrame({"quality": np.repeat([0, 1], total.shape[1]), "value": total.ravel(),
                            "place": np.tile(np.arange(total.shape[1]), 2)})

    sums = (rows.where(F.col("quality").isin(0, 1)).select("statistics", "quality")
            .mapInPandas(summed, "quality int, place int, value double")
            .groupBy("quality", "place").agg(F.sum("value").alias("value")).toPandas())
    total = np.zeros((2, 1 + width + width * width))
    total[sums["quality"], sums["place"]] = sums["value"]
    return fit(total[:, 0], total[:, 1:width + 1], total[:, width + 1:].reshape(2, width, width))


def quality_of(statistics_column: Column, model: QualityModel) -> Column:
    """Probability of good quality from a column of statistics."""
    @F.pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(rows.to_numpy())) if len(rows) else [], dtype=float)

    return score(statistics_column)
