"""Document fingerprints from prefix polynomial hashes.

A text's prefix array S has S[i] = sum of c[j] * B**j over j < i, modulo a
Mersenne prime. The hash of any span follows from two entries of it, so spans
of any length compare in constant time and the longest common extension of two
places is found by binary search. A document's fingerprint is the smallest
span hash in each of ``BINS`` bins over all spans of ``SPAN`` characters, so
equal texts have equal fingerprints and the share of equal bins estimates how
many spans two texts have in common.
"""

from __future__ import annotations

import functools
import hashlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adyield.llm.frames import byte_slices, texts_of, written

PRIME = np.uint64((1 << 31) - 1)
BASE = 1_000_003
SPAN = 12
BINS = 64
EMPTY = 0xFFFF


def _mod(x: np.ndarray) -> np.ndarray:
    """x modulo the prime, for x below 2**62."""
    x = (x & PRIME) + (x >> np.uint64(31))
    x = (x & PRIME) + (x >> np.uint64(31))
    return np.where(x >= PRIME, x - PRIME, x)


@functools.lru_cache(maxsize=8)
def _powers(bits: int, base: int) -> np.ndarray:
    """base**0 .. base**(2**bits - 1) modulo the prime."""
    out = np.ones(1, np.uint64)
    for k in range(bits):
        out = np.concatenate((out, _mod(out * np.uint64(pow(base, 1 << k, int(PRIME))))))
    return out


class PrefixHashes:
    """Constant-time equality of any two spans of texts hashed this way."""

    def __init__(self, text: str):
        self.codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
        self.length = len(self.codes)
        bits = max(10, self.length.bit_length())
        self.down = _powers(bits, pow(BASE, -1, int(PRIME)))
        terms = _mod(self.codes * _powers(bits, BASE)[: self.length])
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(terms)))

    def span(self, start, length):
        """Hash of ``length`` characters from ``start``; either may be an array."""
        start = np.asarray(start)
        return _mod(_mod(self.sums[start + length] - self.sums[start]) * self.down[start])

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """How many characters from the two places on are equal."""
        low, high = 0, min(self.length - start, other.length - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.span(start, middle) == other.span(other_start, middle):
                low = middle
            else:
                high = middle - 1
        return low

    def fingerprint(self) -> str:
        """``BINS`` 16-bit values in hexadecimal; a text shorter than a span counts as one span."""
        if not self.length:
            return f"{EMPTY:04x}" * BINS
        width = min(SPAN, self.length)
        hashes = self.span(np.arange(self.length - width + 1), width)
        mixed = (hashes + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
        mixed *= np.uint64(0xBF58476D1CE4E5B9)
        least = np.full(BINS, ~np.uint64(0))
        np.minimum.at(least, (mixed >> np.uint64(58)).astype(np.int64), mixed << np.uint64(6))
        values = (least >> np.uint64(8)).astype(np.uint16)  # the smallest hash itself, shortened
        values[least == ~np.uint64(0)] = EMPTY
        return values.astype(">u2").tobytes().hex()


def likeness(one: str, other: str) -> float:
    """Share of equal bins among those that either fingerprint fills; two empty texts are alike."""
    a, b = (np.frombuffer(bytes.fromhex(x), ">u2") for x in (one, other))
    filled = (a != EMPTY) | (b != EMPTY)
    return float((a == b)[filled].mean()) if filled.any() else 1.0


def _edited(text: str, following: str) -> str:
    cut = len(text) // 3
    return text[: len(text) - cut] + following[:cut]


def _result(doc_id, text: str, hashes: PrefixHashes, print_: str, following: str, next_print: str) -> tuple:
    edited = _edited(text, following)
    edited_hashes = PrefixHashes(edited)
    edited_print = edited_hashes.fingerprint()
    digest = hashlib.sha256(edited.encode()).hexdigest()
    same = hashes.common_extension(0, edited_hashes, 0)
    return doc_id, len(text), digest, print_, edited_print, likeness(print_, edited_print), likeness(print_, next_print), same


RESULT = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double, n_unchanged long"
)


def _batch(rows: list[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def fingerprint_edits(docs: DataFrame, pieces: int) -> DataFrame:
    """Fingerprint every whole text and an edited version of it.

    The edited text swaps the last third of the characters for as many from
    the start of the next document in descending ``doc_id`` order (all of it,
    if shorter); after the last document comes the first. ``near_edited`` and
    ``near_next`` compare a text's fingerprint with those of its edited text
    and of the next document; ``n_unchanged`` is how many characters from the
    start the text shares with its edited text. NULL texts count as empty, NULL ids come last,
    rows that share an id are ordered by text, and an empty table gives no
    rows.

    The order is dealt into ``pieces`` ranges. A range completes all its rows
    but the last, whose neighbour opens the next range; these few rows meet
    in a second, small step.
    """
    spark = docs.sparkSession
    schema = f"{RESULT}, part int, head string, tail string, tail_id long"
    names = [f.name for f in T.StructType.fromDDL(schema)]
    kinds = [pa.int64(), pa.int64(), *[pa.string()] * 3, pa.float64(), pa.float64(), pa.int64(), pa.int32(), pa.string(), pa.string(), pa.int64()]

    def run(batches):
        part, held, head = TaskContext.get().partitionId(), None, None
        for batch in batches:
            for rows in byte_slices(batch, "text"):
                out = []
                for doc_id, text in zip(rows.column("doc_id").to_pylist(), texts_of(rows)):
                    hashes = PrefixHashes(text)
                    print_ = hashes.fingerprint()
                    if held is None:
                        head = text
                    else:
                        out.append((*_result(*held, text, print_), None, None, None, None))
                    held = doc_id, text, hashes, print_
                yield _batch(out, names, kinds)
        if held is not None:
            yield _batch([(*[None] * 8, part, head, held[1], held[0])], names, kinds)

    def close(batches):
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("tail_id", "tail", "head"))
            out = []
            for doc_id, text, following in zip(*columns):
                hashes = PrefixHashes(text)
                out.append(_result(doc_id, text, hashes, hashes.fingerprint(), following, PrefixHashes(following).fingerprint()))
            yield _batch(out, names[:8], kinds[:8])

    order = F.col("doc_id").desc_nulls_last()
    ranges = docs.select("doc_id", "text").repartitionByRange(pieces, order).sortWithinPartitions(order, F.coalesce("text", F.lit("")))
    done = written(ranges.mapInArrow(run, schema), "fingerprints")
    edges = done.where("part IS NOT NULL")
    parts = sorted(r.part for r in edges.select("part").collect())  # one small number per range
    following = spark.createDataFrame(list(zip(parts, parts[1:] + parts[:1])), "part int, following int")
    heads = edges.select(F.col("part").alias("following"), "head")
    open_rows = edges.select("part", "tail", "tail_id").join(following, "part").join(heads, "following")
    closed = open_rows.select("tail_id", "tail", "head").mapInArrow(close, RESULT)
    return done.where("part IS NULL").select(*names[:8]).unionByName(closed)
