"""Sets of word shingles as 64-bit hashes, computed with NumPy over many texts at once.

Words are runs of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return, with ``A-Z`` lower-cased; no other character is
folded or dropped.  A text with fewer words than the shingle width has its
whole word sequence as its only shingle; a text without words (or null) has
an empty set.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

CHUNK_BYTES = 1 << 18
_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
_BYTE[65:91] = _BYTE[97:123]  # A-Z count as a-z


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base`` to the power 0 .. n - 1, modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def chunks(texts: Iterable[str | None], limit: int = CHUNK_BYTES) -> Iterator[list[bytes]]:
    """UTF-8 texts in lists of about ``limit`` bytes; a longer text comes alone."""
    part, size = [], 0
    for text in texts:
        raw = (text or "").encode("utf-8", "surrogatepass")
        if part and size + len(raw) > limit:
            yield part
            part, size = [], 0
        part.append(raw)
        size += len(raw) + 1
    if part:
        yield part


def word_hashes(part: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``part`` in order, and where each text's words start and end."""
    sizes = np.array([len(raw) + 1 for raw in part])
    data = np.frombuffer(b" " + b" ".join(part) + b" ", np.uint8)
    space = _SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * powers(_ODD, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(data))[starts])
    return hashes, np.searchsorted(starts, np.concatenate(([0], np.cumsum(sizes))) + 1)


def shingle_sets(texts: Iterable[str | None], width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in the order of ``texts``."""
    for part in chunks(texts):
        words, bounds = word_hashes(part)
        rolled = np.zeros(max(0, len(words) - width + 1), np.uint64)
        for k in range(width):
            rolled = mix(rolled * _ODD + words[k:len(words) - width + 1 + k])
        for begin, end in zip(bounds[:-1], bounds[1:]):
            if end - begin >= width:
                yield np.unique(rolled[begin:end - width + 1])
            elif end > begin:
                short = np.zeros(1, np.uint64)
                for word in words[begin:end]:
                    short = mix(short * _ODD + word)
                yield mix(short + np.uint64(end - begin))
            else:
                yield np.zeros(0, np.uint64)
