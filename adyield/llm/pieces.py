"""SentencePiece encoding that keeps every piece's place in the original text.

The model's compiled character map is a double-array trie from byte strings to
replacements. Normalisation takes the longest prefix it knows at each place,
else one character unchanged, and records for every byte it writes where in
the source that byte came from. Pieces cut the normalised text; the recorded
alignment projects each cut back to a byte offset of the original.
"""

from __future__ import annotations

import functools
import struct

import numpy as np
import sentencepiece as spm
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from adyield.llm.frames import add_columns, texts_of

SPACE = "▁".encode()


class CharacterMap:
    """The compiled map of a model: ``longest(data, at)`` gives (bytes taken, replacement)."""

    def __init__(self, blob: bytes):
        size = struct.unpack("<I", blob[:4])[0] if blob else 0
        self.units = np.frombuffer(blob, np.uint32, size // 4, 4).tolist() if blob else []
        self.strings = blob[4 + size :]
        self._begins: dict[bytes, bool] = {}

    def longest(self, data: bytes, at: int) -> tuple[int, bytes] | None:
        units, found = self.units, None
        place = _offset(units[0])
        for i in range(at, len(data)):
            place ^= data[i]
            if place >= len(units) or units[place] & 0x800000FF != data[i]:
                break
            unit = units[place]
            place ^= _offset(unit)
            if unit >> 8 & 1:
                found = (i + 1 - at, units[place] & 0x7FFFFFFF)
        if found is None:
            return None
        return found[0], self.strings[found[1] : self.strings.index(b"\0", found[1])]


def _offset(unit: int) -> int:
    return (unit >> 10) << ((unit & 1 << 9) >> 6)


class PieceEncoder:
    """Normalises, encodes and decodes with one model."""

    def __init__(self, model: bytes):
        proto = model_pb2.ModelProto()
        proto.ParseFromString(model)
        kinds = model_pb2.ModelProto.SentencePiece
        if proto.trainer_spec.treat_whitespace_as_suffix or any(p.type == kinds.USER_DEFINED for p in proto.pieces):
            raise ValueError("models with user-defined symbols or suffix spaces are not supported")
        self.rules = model_pb2.NormalizerSpec()
        self.rules.CopyFrom(proto.normalizer_spec)
        self.map = CharacterMap(self.rules.precompiled_charsmap)
        self.widths = np.array([1 if p.type == kinds.BYTE else len(p.piece.encode()) for p in proto.pieces], np.int64)
        self.decoder = spm.SentencePieceProcessor(model_proto=model)
        # Texts reach this processor normalised, so its own normaliser is switched off.
        proto.normalizer_spec.Clear()
        proto.normalizer_spec.name = "identity"
        proto.normalizer_spec.add_dummy_prefix = False
        proto.normalizer_spec.remove_extra_whitespaces = False
        self.encoder = spm.SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.unknown, self.begin, self.end = self.decoder.unk_id(), self.decoder.bos_id(), self.decoder.eos_id()

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text and, for each of its byte offsets (end included), the source byte offset."""
        data = text.encode()
        if self.map.units:
            data, source = self._mapped(data)
        else:
            source = np.arange(len(data) + 1, dtype=np.int32)
        codes = np.frombuffer(data, np.uint8)
        if self.rules.remove_extra_whitespaces and len(codes):
            blank = codes == 32
            keep = ~(blank & np.concatenate(([True], blank[:-1])))
            if keep.any() and blank[np.flatnonzero(keep)[-1]]:
                keep[np.flatnonzero(keep)[-1]] = False
            last = int(source[np.flatnonzero(keep)[-1] + 1]) if keep.any() else 0
            codes, source = codes[keep], np.append(source[:-1][keep], last).astype(np.int32)
        if not len(codes):
            return "", np.zeros(1, np.int32)
        data = codes.tobytes()
        if self.rules.escape_whitespaces:
            source = np.append(np.repeat(source[:-1], np.where(codes == 32, 3, 1)), source[-1])
            data = data.replace(b" ", SPACE)
        if self.rules.add_dummy_prefix:
            mark = SPACE if self.rules.escape_whitespaces else b" "
            source = np.concatenate((np.full(len(mark), source[0], source.dtype), source))
            data = mark + data
        return data.decode(), source

    def _mapped(self, data: bytes) -> tuple[bytes, np.ndarray]:
        out, source, at = bytearray(), [], 0
        while at < len(data):
            hit = self.map.longest(data, at)
            if hit is None:
                lead = data[at]
                width = 1 if lead < 0xC0 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
                hit = (width, data[at : at + width])
            out += hit[1]
            source += [at] * len(hit[1])
            at += hit[0]
        return bytes(out), np.array([*source, len(data)], np.int32)

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[np.ndarray]]:
        """Piece ids per text and the source byte offsets that bound them (one more than ids)."""
        normal = [self.normalise(t) for t in texts]
        ids = self.encoder.encode([n for n, _ in normal], num_threads=1)
        bounds = []
        for (text, source), found in zip(normal, ids):
            widths = self.widths[found] if found else np.zeros(0, np.int64)
            if self.unknown in found:  # an unknown piece covers whatever the vocabulary lacks
                pieces = self.encoder.encode(text, return_type="proto").pieces
                widths = np.array([len(p.surface.encode()) for p in pieces], np.int64)
            bounds.append(source[np.concatenate(([0], np.cumsum(widths)))])
        return ids, bounds


@functools.lru_cache(maxsize=2)
def encoder_for(model: bytes) -> PieceEncoder:
    """One encoder per worker process and model."""
    return PieceEncoder(model)


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode every whole ``text`` with begin and end ids, then decode the ids.

    Adds ``piece_ids`` (ids as little-endian unsigned 32-bit integers),
    ``n_pieces``, ``piece_bounds`` (UTF-8 byte offsets in the original text;
    piece i, begin and end ids aside, covers bounds[i] to bounds[i+1]) and
    ``decoded`` (the text the ids decode to). A NULL or empty text has only
    the begin and end ids, one bound and an empty decoded text. Repeated rows
    are encoded alike; other columns pass through.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def compute(batch):
        encoder = encoder_for(shipped.value)
        ids, bounds = encoder.encode(texts_of(batch))
        ids = [[encoder.begin, *found, encoder.end] for found in ids]
        return [
            [np.array(found, "<u4").tobytes() for found in ids],
            [len(found) for found in ids],
            bounds,
            encoder.decoder.decode(ids, num_threads=1),
        ]

    return add_columns(docs, "piece_ids binary, n_pieces long, piece_bounds array<int>, decoded string", compute)
