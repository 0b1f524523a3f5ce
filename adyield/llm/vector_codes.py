"""Vector compression: parts of every vector become one-byte indexes into learned codebooks.

All arithmetic is exact. Inner products of integers run as float64 matrix
products: integers are split into limbs so short that no sum of products
reaches 2^53, and the limbs' products are put together again in int64.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adyield.llm.frames import written

ENTRIES = 256
# Integers below this size keep squared distances of up to 256 components within int64.
LARGEST = 1 << 26


def limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """Split integers into float64 limbs of ``bits`` bits, lowest first; the last one carries the sign."""
    out = []
    while np.any((values < -(1 << bits)) | (values >= 1 << bits)):
        out.append((values & (1 << bits) - 1).astype(np.float64))
        values = values >> bits
    return [*out, values.astype(np.float64)]


def exact_products(rows: np.ndarray, entries: np.ndarray, bits: int | None = None) -> np.ndarray:
    """All inner products of two integer matrices' rows, exact in int64."""
    if bits is None:  # width * 2^(2 * bits) stays below 2^53
        bits = (52 - int(rows.shape[1]).bit_length()) // 2
    total = np.zeros((len(rows), len(entries)), np.int64)
    right = limbs(entries, bits)
    for i, a in enumerate(limbs(rows, bits)):
        for j, b in enumerate(right):
            total += (a @ b.T).astype(np.int64) << bits * (i + j)
    return total


def nearest_entries(rows: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every row and its squared distance; ties go to the lower index."""
    distance = (rows * rows).sum(1)[:, None] + (entries * entries).sum(1) - 2 * exact_products(rows, entries)
    best = distance.argmin(1)
    return best, distance[np.arange(len(rows)), best]


def _rows(batch: pa.RecordBatch, parts: int) -> np.ndarray:
    """Packed integer vectors as an array of row, part and position."""
    packed = b"".join(batch.column("packed").to_pylist())
    return np.frombuffer(packed, "<i4").astype(np.int64).reshape(batch.num_rows, parts, -1)


def _packed(vectors: DataFrame, scale: int) -> DataFrame:
    """Vectors that take part, as packed 32-bit integers."""
    fine = F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    )
    schema = vectors.select("vec_id", "label").schema

    def pack(batches):
        for batch in batches:
            column = batch.column("embedding")
            lengths = np.diff(column.offsets.to_numpy())
            whole = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
            if np.any(np.abs(whole) >= LARGEST):
                raise ValueError(f"vector components beyond {LARGEST // scale} cannot be coded exactly")
            blob, ends = whole.astype("<i4").tobytes(), np.cumsum(lengths) * 4
            packed = [blob[end - 4 * n : end] for end, n in zip(ends.tolist(), lengths.tolist())]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(packed, pa.binary())], names=["vec_id", "label", "packed"])

    kept = vectors.where(fine).select("vec_id", "label", "embedding")
    return kept.mapInArrow(pack, schema.add("packed", "binary"))


def _improved(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """One round of learning: every entry becomes the floored mean of the parts nearest to it."""
    parts, entries, width = books.shape

    def add_up(batches):
        sums, counts = np.zeros(books.shape, np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            values = _rows(batch, parts)
            for part in range(parts):
                best, _ = nearest_entries(values[:, part], books[part])
                np.add.at(sums[part], best, values[:, part])
                counts[part] += np.bincount(best, minlength=entries)
        part, entry = np.nonzero(counts)
        table = {"part": part, "entry": entry, "members": counts[part, entry], "sums": sums[part, entry].tolist()}
        yield pa.RecordBatch.from_arrays(
            [pa.array(table["part"], pa.int32()), pa.array(table["entry"], pa.int32()), pa.array(table["members"], pa.int64()), pa.array(table["sums"], pa.list_(pa.int64()))],
            names=list(table),
        )

    sums = rows.mapInArrow(add_up, "part int, entry int, members long, sums array<long>")
    totals = sums.groupBy("part", "entry").agg(F.sum("members").alias("members"), *[F.sum(F.col("sums")[i]).alias(f"sum_{i}") for i in range(width)])
    books = books.copy()
    for part, entry, members, *values in totals.collect():  # at most one row an entry
        books[part, entry] = [value // members for value in values]
    return books


def compress_vectors(vectors: DataFrame, parts: int = 4, rounds: int = 4, scale: int = 1024) -> tuple[DataFrame, np.ndarray]:
    """Code every vector of ``vec_id``, ``embedding`` and ``label``; returns the codes and the codebooks.

    Components become floor(scale * x), and vectors are cut into ``parts``
    equal parts. A part's codebook starts as the parts of the 256 vectors
    with the smallest ids (equal ids in order of their components) and
    improves over ``rounds`` rounds; entries that no part is nearest to stay.
    The codes have ``vec_id``, ``label``, ``code`` (two hex digits a part) and
    ``error``, the squared distance to the entries. The codebooks are an
    array of part, entry and position.

    Vectors that are NULL, empty or hold NULL or non-finite components take
    no part; repeated rows each count. All vectors must have one length that
    ``parts`` divides. An empty table gives no rows and no entries.
    """
    rows = written(_packed(vectors.where(F.size("embedding") > 0), scale), "packed-vectors")
    first = rows.orderBy(F.asc_nulls_last("vec_id"), "packed").limit(ENTRIES).select("packed").collect()
    if first:
        books = np.stack([np.frombuffer(r.packed, "<i4").astype(np.int64).reshape(parts, -1) for r in first], axis=1)
    else:
        books = np.zeros((parts, 0, 0), np.int64)
    for _ in range(rounds if first else 0):
        books = _improved(rows, books)

    def code(batches):
        for batch in batches:
            if batch.num_rows:
                values = _rows(batch, parts)
                best, distance = zip(*[nearest_entries(values[:, part], books[part]) for part in range(parts)])
                codes = np.stack(best, axis=1).astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), batch.column("label"), pa.array([c.tobytes().hex() for c in codes]), pa.array(np.sum(distance, axis=0))],
                    names=["vec_id", "label", "code", "error"],
                )

    schema = rows.select("vec_id", "label").schema.add("code", "string").add("error", "long")
    return rows.mapInArrow(code, schema), books


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all entries' components in order of part, entry and position."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def with_label_error(codes: DataFrame) -> DataFrame:
    """Append ``label_error``, the summed error of all vectors with the same label; NULL is a label too."""
    sums = codes.groupBy(F.col("label").alias("summed")).agg(F.sum("error").alias("label_error"))
    return codes.join(sums, F.col("label").eqNullSafe(F.col("summed"))).drop("summed")
