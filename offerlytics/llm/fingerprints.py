"""Document fingerprints as Merkle trees over paragraphs and sections.

A paragraph is a line of the text.  A section ends at an empty line, or after a
paragraph whose digest is a multiple of eight, so that an edit moves no section
border but its own.  A section's digest covers its paragraphs' digests and the
root covers the sections' digests: equal roots mean equal texts, and following
the branches that differ leads to the edited paragraphs.  Below each paragraph
stand short codes of its phrases (up to three words within a sentence), which tell
how much of an edited paragraph is still the same.

A fingerprint is written as text: the root, then ``/`` and a digest for each
section, ``:`` and a digest for each paragraph of it, followed by its codes.
"""

from __future__ import annotations

import re
from base64 import urlsafe_b64encode
from collections import Counter
from hashlib import blake2b
from zlib import crc32

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

PHRASE = re.compile(rb"(?:[^\s.!?]{1,64}[ \t]*){1,3}[.!?]*[ \t]*|[\s.!?]+")
DIGEST, CODE = 16, 4


def _digest(data: bytes) -> bytes:
    return blake2b(data, digest_size=DIGEST // 2).digest()


def fingerprint(text: str | None) -> str:
    """Fingerprint of a whole text; a null text counts as empty."""
    sections, open_section = [], []
    for line in (text or "").encode("utf-8", "surrogatepass").split(b"\n"):
        own = _digest(line)
        codes = b"".join(crc32(part).to_bytes(4, "big")[:3] for part in PHRASE.findall(line))
        open_section.append((own, urlsafe_b64encode(codes).decode()))
        if not line.strip() or own[0] % 8 == 0:
            sections.append(open_section)
            open_section = []
    if open_section:
        sections.append(open_section)
    digests = [_digest(b"".join(own for own, _ in section)) for section in sections]
    root = blake2b(b"".join(digests), digest_size=16).hexdigest()
    return root + "".join(
        f"/{digest.hex()}" + "".join(f":{own.hex()}{codes}" for own, codes in section)
        for digest, section in zip(digests, sections))


def likeness(one: str, other: str) -> float:
    """Share of phrases that two fingerprints have in common, 0 to 1; exactly 1 for equal texts only.

    Branches with equal digests count as a whole; only those that differ are opened.
    """
    if one[:32] == other[:32]:
        return 1.0
    left, right = Counter(one.split("/")[1:]), Counter(other.split("/")[1:])
    same = left & right
    shared = sum(_codes(branch) * n for branch, n in same.items())
    left, right = (Counter(part for branch in side.elements() for part in branch.split(":")[1:])
                   for side in (left - same, right - same))
    same = left & right
    shared += sum((len(part) - DIGEST) // CODE * n for part, n in same.items())
    left, right = (Counter(part[at:at + CODE] for part in side.elements() for at in range(DIGEST, len(part), CODE))
                   for side in (left - same, right - same))
    shared += (left & right).total()
    total = sum(_codes(branch) for side in (one, other) for branch in side.split("/")[1:])
    return min(2 * shared / total, 1 - 1e-9) if total else 0.0


def _codes(branch: str) -> int:
    parts = branch.split(":")[1:]
    return (sum(map(len, parts)) - DIGEST * len(parts)) // CODE


def edited_paragraphs(old: str, new: str) -> list[int]:
    """Numbers (from 0) of the paragraphs of ``new`` that are not found in ``old`` section by section."""
    if old[:32] == new[:32]:
        return []
    known = Counter(part[:DIGEST] for branch in old.split("/")[1:] for part in branch.split(":")[1:])
    same = {branch[:DIGEST] for branch in old.split("/")[1:]}
    found, number = [], 0
    for branch in new.split("/")[1:]:
        for part in branch.split(":")[1:]:
            if branch[:DIGEST] not in same and not known[part[:DIGEST]]:
                found.append(number)
            number += 1
    return found


def fingerprint_of(text: Column) -> Column:
    """Column of :func:`fingerprint`."""
    @F.pandas_udf("string")
    def describe(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text) for text in texts], dtype=object)

    return describe(text)


def likeness_of(one: Column, other: Column) -> Column:
    """Column of :func:`likeness` of two fingerprints."""
    @F.pandas_udf("double")
    def compare(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([likeness(a, b) for a, b in zip(left, right)], dtype=float)

    return compare(one, other)
