"""Texts rearranged so that a model learns to fill in a missing middle part.

A text is cut at two line borders into prefix, middle and suffix, which are put in
another order behind markers.  Where it is cut follows from the document's id, so a
rerun gives the same rows.  An indexable skip list over the lines finds the cuts: each
link of its lanes knows how many lines and how many code points it passes over.

A null text counts as empty and a null id as an empty one.  Repeated rows give repeated
results; empty texts, and texts that already hold a marker, stay as they are.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
FAN = 16  # links that one link of the next lane passes over


class LineIndex:
    """Indexable skip list over the lines of a text; a line includes its line feed."""

    def __init__(self, text: str) -> None:
        points = [len(line) + 1 for line in text.split("\n")]
        points[-1] -= 1
        if not points[-1]:
            points.pop()
        lines = [1] * len(points)
        self.n = len(points)
        self.lanes = [(lines, points)]
        while len(lines) > FAN:
            lines, points = ([sum(widths[k:k + FAN]) for k in range(0, len(widths), FAN)] for widths in (lines, points))
            self.lanes.append((lines, points))

    def offset(self, rank: int) -> int:
        """How many code points the first ``rank`` lines have."""
        passed = node = 0
        for lines, points in reversed(self.lanes):
            node *= FAN
            while node < len(lines) and lines[node] <= rank:
                rank -= lines[node]
                passed += points[node]
                node += 1
        return passed


def rearrange(text: str, digest: str, rate: int, suffix_first: int) -> tuple[int, str, int | None, int | None, str]:
    """Number of lines, form, code points of prefix and middle (None if plain), and the new text.

    ``digest`` is a hexadecimal digest; its first four groups of eight digits draw the two
    cuts, whether to rearrange (in ``rate`` of 100 cases) and the order.
    """
    index = LineIndex(text)
    one, other, chance, order = (int(digest[k:k + 8], 16) for k in (0, 8, 16, 24))
    if not text or chance % 100 >= rate or any(marker in text for marker in (PREFIX, SUFFIX, MIDDLE)):
        return index.n, PLAIN, None, None, text
    start, end = (index.offset(rank) for rank in sorted((one % (index.n + 1), other % (index.n + 1))))
    prefix, middle, suffix = PREFIX + text[:start], MIDDLE + text[start:end], SUFFIX + text[end:]
    if order % 100 < suffix_first:
        return index.n, SUFFIX_FIRST, start, end - start, suffix + prefix + middle
    return index.n, PREFIX_FIRST, start, end - start, prefix + suffix + middle


def infilling_texts(docs: DataFrame, seed: int = 7, rate: int = 100, suffix_first: int = 50) -> DataFrame:
    """Per document ``doc_id``, lines ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and the new text ``output``.

    ``rate`` of 100 documents are rearranged, ``suffix_first`` of 100 of them with the suffix in front.
    """
    @F.pandas_udf("n long, form string, prefix_chars long, middle_chars long, output string")
    def cut(texts: pd.Series, digests: pd.Series) -> pd.DataFrame:
        rows = [rearrange(text, digest, rate, suffix_first) for text, digest in zip(texts, digests)]
        out = pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "output"], dtype=object)
        return out.astype({"n": "int64", "prefix_chars": "Int64", "middle_chars": "Int64"})

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return docs.select("doc_id", cut(F.coalesce("text", F.lit("")), digest).alias("cut")).select("doc_id", "cut.*")


def original_of(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (F.when(form == PREFIX_FIRST, F.concat(parts[1], parts[3], parts[2]))
            .when(form == SUFFIX_FIRST, F.concat(parts[2], parts[3], parts[1])).otherwise(output))
