"""SentencePiece encoding that keeps the place of every piece in the source text, and decoding.

A text is first normalised: at each position the longest prefix found in the
model's compiled character map is replaced, other characters stay, and spaces
are treated as the model's settings say.  For every byte of the normalised text
the source byte it came from is recorded, so each piece projects to a byte span
of the source.

The normalised text is then cut before each space.  No piece of such a
vocabulary reaches across a cut, so each unit is segmented on its own and its
ids are remembered for the next time it occurs; the ids equal those of the
whole text.  Texts with repeated spaces, and all texts of a model whose pieces
do reach across spaces, are segmented whole.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"
CACHED_UNITS = 100_000
TEXTS_AT_ONCE = 50
ENCODED = "struct<ids: array<int>, offsets: array<int>, decoded: string>"


def character_map(compiled: bytes) -> dict[bytes, bytes]:
    """All replacements of a compiled character map (a double-array trie and its strings)."""
    if not compiled:
        return {}
    size = struct.unpack("<I", compiled[:4])[0]
    units = np.frombuffer(compiled[4:4 + size], "<u4").astype(np.int64)
    strings = compiled[4 + size:]
    labels = np.arange(1, 256)
    found, stack = {}, [(0, b"")]
    while stack:
        node, prefix = stack.pop()
        unit = int(units[node])
        base = node ^ ((unit >> 10) << ((unit & 512) >> 6))
        if unit >> 8 & 1:
            start = int(units[base]) & 0x7FFFFFFF
            found[prefix] = strings[start:strings.index(b"\0", start)]
        places = base ^ labels
        inside = places < len(units)
        hits = labels[inside][units[places[inside]] & 0x800000FF == labels[inside]]
        stack += [(base ^ int(label), prefix + bytes([label])) for label in hits]
    return found


def unit_text(name: str) -> str:
    """A word stands for itself after a space; any other text is named with a space mark before it."""
    return name[1:] if name[:1] == SPACE else SPACE + name


class Numbered(dict):
    """Numbers texts in the order they first occur and lists the new ones."""

    def __init__(self):
        self.new: list[str] = []

    def __missing__(self, text: str) -> int:
        self.new.append(text)
        number = self[text] = len(self)
        return number


class Encoder:
    """One loaded model: normalises, encodes with source offsets, decodes."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.rules = sentencepiece_model_pb2.NormalizerSpec()
        self.rules.CopyFrom(proto.normalizer_spec)
        self.suffix = proto.trainer_spec.treat_whitespace_as_suffix
        self.map = character_map(self.rules.precompiled_charsmap)
        self.longest = max(map(len, self.map), default=0)
        starts = {key.decode("utf-8", "ignore")[:1] for key in self.map} - {""}
        self.mapped = re.compile("[" + "".join(map(re.escape, sorted(starts))) + "]") if starts else None
        self.decoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        proto.normalizer_spec.Clear()
        proto.normalizer_spec.name = "identity"
        proto.normalizer_spec.add_dummy_prefix = False
        proto.normalizer_spec.remove_extra_whitespaces = False
        proto.normalizer_spec.escape_whitespaces = False
        self.segmenter = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        words = [p.piece for p in proto.pieces if p.type != p.CONTROL]
        self.apart = not self.suffix and all(SPACE not in w.lstrip(SPACE) for w in words)
        self.lengths = np.array([1 if p.type == p.BYTE else len(p.piece.encode()) for p in proto.pieces])
        self.unknown = proto.trainer_spec.unk_id
        self._forget()

    def _forget(self) -> None:
        """Units seen so far: their number by name, and all their ids end to end."""
        self.seen = Numbered()
        self.pool, self.starts, self.counts = (np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64))

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and for each of its bytes (and its end) the source byte."""
        raw = text.encode("utf-8", "replace")
        out, origin = self._replaced(raw)
        rules = self.rules
        if rules.remove_extra_whitespaces:
            data = np.frombuffer(out, np.uint8)
            space = data == 32
            keep = ~(space & np.concatenate(([True], space[:-1])))
            end = len(out.rstrip(b" "))
            keep[end:] = False
            out, origin = data[keep].tobytes(), np.append(origin[:-1][keep], origin[end])
        if rules.escape_whitespaces:
            origin = np.repeat(origin, np.where(np.frombuffer(out + b"_", np.uint8) == 32, 3, 1))
            out = out.replace(b" ", SPACE.encode())
        if rules.add_dummy_prefix and out:
            mark = SPACE.encode() if rules.escape_whitespaces else b" "
            if self.suffix:
                out, origin = out + mark, np.concatenate((origin, np.full(len(mark), origin[-1])))
            else:
                out, origin = mark + out, np.concatenate((np.full(len(mark), origin[0]), origin))
        return out.decode("utf-8", "replace"), origin

    def _replaced(self, raw: bytes) -> tuple[bytes, np.ndarray]:
        if self.mapped is None or not self.mapped.search(raw.decode()):
            return raw, np.arange(len(raw) + 1, dtype=np.int32)
        out, origin, at = [], [], 0
        while at < len(raw):
            for size in range(min(self.longest, len(raw) - at), 0, -1):
                if (new := self.map.get(raw[at:at + size])) is not None:
                    break
            else:
                lead = raw[at]
                size = 1 if lead < 0x80 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
                new = raw[at:at + size]
            out.append(new)
            origin += [at] * len(new)
            at += size
        return b"".join(out), np.array([*origin, len(raw)], np.int32)

    def _segment(self, names: list[str]) -> np.ndarray:
        """Numbers of units; new ones are segmented together and remembered."""
        numbers = np.fromiter(map(self.seen.__getitem__, names), np.int64, len(names))
        if new := self.seen.new:
            ids = self.segmenter.encode([unit_text(name) for name in new], num_threads=1)
            new.clear()
            counts = np.fromiter(map(len, ids), np.int64)
            self.starts = np.concatenate((self.starts, len(self.pool) + np.cumsum(counts) - counts))
            self.counts = np.concatenate((self.counts, counts))
            self.pool = np.concatenate((self.pool, np.fromiter(chain.from_iterable(ids), np.int32)))
        return numbers

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """For each text its piece ids, and the source bytes where the pieces start and the last one ends."""
        if len(self.seen) > CACHED_UNITS:
            self._forget()
        names, bounds, origins = [], [0], []
        for text in texts:
            normal, origin = self.normalise(text)
            if self.apart and normal[:1] == SPACE and SPACE * 2 not in normal:
                names += normal[1:].split(SPACE)
            elif normal:
                names.append(SPACE + normal)
            bounds.append(len(names))
            origins.append(origin)
        numbers = self._segment(names)
        counts = self.counts[numbers]
        ends = np.concatenate(([0], np.cumsum(counts)))
        ids = self.pool[np.repeat(self.starts[numbers] - ends[:-1], counts) + np.arange(ends[-1])]
        sizes = self.lengths[ids]
        if (strange := ids == self.unknown).any():
            surfaces = chain.from_iterable(self.segmenter.encode(list(map(unit_text, names)), out_type=str, num_threads=1))
            sizes = np.where(strange, [len(s.encode()) for s in surfaces], sizes)
        pieces, offsets = [], []
        for origin, begin, end in zip(origins, ends[bounds[:-1]], ends[bounds[1:]]):
            pieces.append(ids[begin:end])
            offsets.append(origin[np.concatenate(([0], np.cumsum(sizes[begin:end])))].astype(np.int32))
        return pieces, offsets

    def decode(self, ids: list[list[int]]) -> list[str]:
        return self.decoder.decode(ids, num_threads=1) if ids else []


def read_model(path: str) -> bytes:
    """A model file's content; it is a fixed vocabulary of at most a few megabytes."""
    with open(path, "rb") as file:
        return file.read()


def _lists(parts: list[np.ndarray], sizes: np.ndarray) -> pa.Array:
    """Arrow lists of the given arrays."""
    return pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32), np.concatenate(parts))


def encoded(text: Column, model: bytes) -> Column:
    """Struct column of a text: piece ``ids``, ``offsets`` and the ``decoded`` text.

    ``offsets`` has one more entry than ``ids``: piece k covers the source bytes
    ``offsets[k]`` up to ``offsets[k + 1]``.  A null text counts as empty: no ids.
    """
    @F.arrow_udf(ENCODED)
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(model)
        for texts in batches:
            for at in range(0, len(texts), TEXTS_AT_ONCE):
                ids, offsets = encoder.encode([text or "" for text in texts.slice(at, TEXTS_AT_ONCE).to_pylist()])
                counts = np.array([len(row) for row in ids], np.int64)
                yield pa.StructArray.from_arrays(
                    [_lists(ids, counts), _lists(offsets, counts + 1),
                     pa.array(encoder.decode([row.tolist() for row in ids]), pa.string())],
                    names=["ids", "offsets", "decoded"])

    return encode(text)


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id``, ``ids``, ``offsets`` and ``decoded`` of every document; see :func:`encoded`.

    Repeated documents give repeated rows; columns other than ``doc_id`` and
    ``text`` are not read.
    """
    result = docs.select("doc_id", encoded(F.col("text"), read_model(model_path)).alias("piece"))
    return result.select("doc_id", "piece.ids", "piece.offsets", "piece.decoded")
