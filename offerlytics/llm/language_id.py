"""Language identification in two steps: the family first, then the language within it.

A text becomes the square roots of its hashed letter-trigram counts, scaled to
length one.  Linear support vector machines separate each language family from
the others; within the chosen family, one machine per pair of languages votes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlytics.llm.labels import rows_per_class

BUCKETS = 4096
ROWS_PER_LANGUAGE = 1000
UNDETERMINED = "und"

# Families of languages by ISO 639-1 code; a language not named here is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nl no nb nn sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "indo-aryan": "bn gu hi mr ne pa si ur",
    "turkic": "az kk ky tr tk tt uz",
    "uralic": "et fi hu",
    "semitic": "am ar he mt",
    "dravidian": "kn ml ta te",
}
_FAMILY = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

_LETTERS = np.array([b if chr(b).isalpha() or b > 127 else 32 for b in range(256)], np.uint32)


def trigrams(text: str) -> np.ndarray:
    """Hashed trigram profile of a whole text, of length one (all zero without text)."""
    codes = _LETTERS[np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8)]
    keys = (codes[:-2] * np.uint32(0x01000193) + codes[1:-1]) * np.uint32(0x01000193) + codes[2:]
    keys = keys[(codes[:-2] != 32) | (codes[1:-1] != 32)]
    profile = np.sqrt(np.bincount((keys * np.uint32(2654435761)) >> np.uint32(20), minlength=BUCKETS))
    return (profile / max(1.0, np.sqrt((profile ** 2).sum()))).astype(np.float32)


def linear_svm(rows: np.ndarray, positive: np.ndarray, penalty: float = 1e-4, steps: int = 150) -> np.ndarray:
    """Weights (the last one is the offset) that minimise the squared hinge loss, classes weighing the same."""
    x = np.hstack((rows, np.ones((len(rows), 1), np.float32)))
    y = np.where(positive, 1, -1).astype(np.float32)
    share = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())).astype(np.float32)
    weights = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - (penalty * ahead - 2 * (share * y * slack) @ x) / (4 + penalty)
        ahead = new + step / (step + 3) * (new - weights)
        weights = new
    return weights


@dataclass
class LanguageModel:
    """Machines of families (each against the rest) and of pairs of languages within a family."""

    members: dict[str, list[str]] = field(default_factory=dict)
    families: np.ndarray = field(default_factory=lambda: np.zeros((0, BUCKETS + 1)))
    pairs: dict[tuple[str, str], np.ndarray] = field(default_factory=dict)

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and confidence (0 to 1) of each text; ``und`` with 0 without any letter."""
        found = []
        for text in texts:
            if not self.members or not text or not any(map(str.isalpha, text)):
                found.append((UNDETERMINED, 0.0))
                continue
            row = np.append(trigrams(text), np.float32(1))
            margins = self.families @ row
            best = int(margins.argmax())
            rest = np.delete(margins, best).max() if len(margins) > 1 else -np.inf
            languages = list(self.members.values())[best]
            votes, sure = dict.fromkeys(languages, 0.0), dict.fromkeys(languages, certainty(margins[best] - rest))
            for one, other in combinations(languages, 2):
                margin = 2 * float(self.pairs[one, other] @ row)
                votes[one if margin >= 0 else other] += 1
                sure[one] = min(sure[one], certainty(margin))
                sure[other] = min(sure[other], certainty(-margin))
            winner = max(languages, key=lambda code: (votes[code], sure[code]))
            found.append((winner, sure[winner]))
        return found


def certainty(gap: float) -> float:
    """A number from 0 to 1 for the difference of two margins; 0.5 if they are equal."""
    return float(1 / (1 + np.exp(-min(30.0, 3 * float(gap)))))


def fit(rows: np.ndarray, languages: np.ndarray) -> LanguageModel:
    """Train on trigram profiles; with a single language, or none, nothing has to be separated."""
    members: dict[str, list[str]] = {}
    for code in sorted(set(languages)):
        members.setdefault(_FAMILY.get(code, code), []).append(code)
    if not members:
        return LanguageModel()
    family = np.array([_FAMILY.get(code, code) for code in languages])
    machines = [linear_svm(rows, family == name) for name in members]
    pairs = {}
    for codes in members.values():
        for one, other in combinations(codes, 2):
            both = np.isin(languages, (one, other))
            pairs[one, other] = linear_svm(rows[both], languages[both] == one)
    return LanguageModel(members, np.array(machines), pairs)


def train(docs: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``doc_id``, ``text`` and ``lang`` of documents.

    At most ``rows_per_language`` documents of each language are used (rows without a
    language or text are not); only their profiles reach the driver, 8 kB each.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sample = rows_per_class(labelled, "lang", rows_per_language)

    @F.pandas_udf("binary")
    def profile(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: trigrams(text or "").astype(np.float16).tobytes())

    rows = (docs.select("doc_id", "text").join(sample, "doc_id")
            .select("lang", profile("text").alias("profile")).toPandas().sort_values(["lang", "profile"]))
    profiles = np.frombuffer(b"".join(rows["profile"]), np.float16).reshape(-1, BUCKETS).astype(np.float32)
    return fit(profiles, rows["lang"].to_numpy(str))


def language_of(text: Column, model: LanguageModel) -> Column:
    """Struct column ``lang``, ``score`` of a text."""
    predict: Callable = model.predict

    @F.pandas_udf("struct<lang: string, score: double>")
    def language(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame(predict(texts.tolist()), columns=["lang", "score"])

    return language(text)
