"""Exact top-k search over quantised vectors with a bit-sliced index.

A block of rows stores each attribute as bitmaps, one per binary digit. A
query's scores for the whole block are added up digit by digit with bitmap
arithmetic, which gives the scores as bitmaps too. The best rows are then
found from the most significant digit downward; only where rows tie at the
boundary are their ids compared.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adyield.llm.frames import create_file, new_folder, open_file, written

BLOCK_ROWS = 1 << 16
BLOCK_QUERIES = 256
# Packs of queries that one task takes to a block of rows.
PACKS_A_TASK = 4


class SlicedBlock:
    """Bit-sliced attributes of up to ``BLOCK_ROWS`` rows, ordered by id."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, values = ids[order], values[order]
        self.low = values.min(0)
        offsets = (values - self.low).astype(np.uint64)  # from 0 up, so no slice holds a sign
        self.digits = max(1, int(offsets.max()).bit_length())
        self.words = -(-len(ids) // 64)
        self.every = self._pack(np.ones(len(ids), bool))
        self.slices = [[self._pack(column >> np.uint64(d) & np.uint64(1)) for d in range(self.digits)] for column in offsets.T]
        self.top = (1 << self.digits) - 1

    def _pack(self, bits: np.ndarray) -> np.ndarray:
        padded = np.zeros(self.words * 64, np.uint8)
        padded[: len(bits)] = bits
        return np.packbits(padded, bitorder="little").view(np.uint64)

    def scores(self, query: list[int]) -> tuple[list[np.ndarray], int]:
        """Inner products as slices, least significant first, and a constant to add to them."""
        columns: list[list[np.ndarray]] = []
        constant = 0
        for factor, slices, low in zip(query, self.slices, self.low.tolist()):
            constant += factor * low
            if factor < 0:  # -f * x = f * (top - x) - f * top, and top - x is x with every digit turned
                slices, constant = [~s for s in slices], constant + factor * self.top
            for shift in range(abs(factor).bit_length()):
                if abs(factor) >> shift & 1:
                    columns.extend([] for _ in range(shift + len(slices) + 1 - len(columns)))
                    for place, bits in enumerate(slices, shift):
                        columns[place].append(bits)
        out, place = [], 0
        while place < len(columns):
            waiting = columns[place]
            while len(waiting) > 1:  # a full adder turns three bitmaps into a sum and a carry
                a, b = waiting.pop(), waiting.pop()
                either = a ^ b
                if waiting:
                    c = waiting.pop()
                    total, carry = either ^ c, a & b | either & c
                else:
                    total, carry = either, a & b
                waiting.append(total)
                if place + 1 == len(columns):
                    columns.append([])
                columns[place + 1].append(carry)
            out.append(waiting[0] & self.every if waiting else np.zeros(self.words, np.uint64))
            place += 1
        return out, constant

    def search(self, query: list[int], own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best rows other than ``own``; ties go to smaller ids."""
        slices, constant = self.scores(query)
        open_rows = self.every
        begin, end = np.searchsorted(self.ids, [own, own + 1])
        if end > begin:
            mask = np.ones(len(self.ids), bool)
            mask[begin:end] = False
            open_rows = self._pack(mask)
        chosen = np.zeros(self.words, np.uint64)
        for bits in reversed(slices):
            both = chosen | open_rows & bits
            n = int(np.bitwise_count(both).sum())
            if n > k:
                open_rows = open_rows & bits
            else:
                chosen, open_rows = both, open_rows & ~bits
                if n == k:
                    break
        rows = self._rows(chosen)
        if len(rows) < k:  # the rows still open tie with one another and stand in order of id
            rows = np.concatenate((rows, self._rows(open_rows)[: k - len(rows)]))
        score = np.full(len(rows), constant, np.int64)
        for place, bits in enumerate(slices):
            score += (bits[rows >> 6] >> (rows & 63).astype(np.uint64) & np.uint64(1)).astype(np.int64) << place
        return self.ids[rows], score

    def _rows(self, bits: np.ndarray) -> np.ndarray:
        held = np.flatnonzero(bits)
        found = np.unpackbits(bits[held].view(np.uint8), bitorder="little").reshape(-1, 64)
        at, digit = np.nonzero(found)
        return held[at] * 64 + digit


def _matrix(batches) -> np.ndarray | None:
    """All rows of the batches as whole numbers, each row's id before its values."""
    tables = [b for b in batches if b.num_rows]
    if not tables:
        return None
    parts = [np.column_stack((b.column("vec_id").to_numpy(), b.column("values").flatten().to_numpy().reshape(b.num_rows, -1))) for b in tables]
    return np.concatenate(parts).astype("<i8", copy=False)


def _store_blocks(rows: DataFrame, blocks: int, folder: str) -> DataFrame:
    """Write the rows into about ``blocks`` files; returns the files' names."""

    def store(batches):
        matrix = _matrix(batches)
        if matrix is not None:
            name = uuid.uuid4().hex  # a repeated task writes a new file
            with create_file(f"{folder}/{name}") as f:
                f.write(matrix.tobytes())
            yield pa.RecordBatch.from_pydict({"block": [name]})

    return rows.repartition(blocks).mapInArrow(store, "block string")


def _packs(asked: DataFrame, packs: int) -> DataFrame:
    """Queries dealt into about ``packs`` packs, each one row with the number of columns."""

    def pack(batches):
        matrix = _matrix(batches)
        if matrix is not None:
            yield pa.RecordBatch.from_pydict({"queries": [matrix.tobytes()], "width": [matrix.shape[1]]})

    return asked.repartition(packs).mapInArrow(pack, "queries binary, width long").withColumn("pack", F.spark_partition_id())


def top_neighbours(vectors: DataFrame, queries, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` rows with the highest integer inner product for every query row.

    Components become floor(scale * x). ``queries`` is a condition that picks
    the query rows; a query never finds rows with its own id. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; fewer rows where
    there are fewer candidates. Vectors that are NULL or hold NULL or
    non-finite components, and rows without an id, take no part; repeated rows
    each count. All vectors must have one length. An empty table gives no rows.

    Packs of queries travel to the blocks of rows, which stay in files of the
    shared folder: each block keeps ``k`` rows a query, and these are ranked
    per query.
    """
    fine = F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    )
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    rows = vectors.where(fine).select("vec_id", whole.alias("values"))
    asked = vectors.where(fine & queries).select("vec_id", whole.alias("values"))
    counts = vectors.where(fine).agg(F.count("*").alias("rows"), F.count_if(queries).alias("asked")).first()
    n_blocks, n_asked = -(-counts.rows // BLOCK_ROWS) or 1, -(-counts.asked // BLOCK_QUERIES) or 1
    folder = new_folder(vectors.sparkSession, "vector-blocks")
    blocks = written(_store_blocks(rows, n_blocks, folder), "vector-block-list")
    packs = written(_packs(asked, n_asked), "packed-queries")

    def search(batches):
        name, block = None, None
        for batch in batches:
            for row in range(batch.num_rows):
                wanted, packed, width = (batch.column(c)[row].as_py() for c in ("block", "queries", "width"))
                if wanted != name:
                    with open_file(f"{folder}/{wanted}") as f:
                        matrix = np.frombuffer(f.read(), "<i8").reshape(-1, width)
                    name, block = wanted, SlicedBlock(matrix[:, 0], matrix[:, 1:])
                out = []
                for own, *query in np.frombuffer(packed, "<i8").reshape(-1, width).tolist():
                    found, score = block.search(query, own, k)
                    out.append((np.full(len(found), own), found, score))
                columns = [np.concatenate(c) for c in zip(*out)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])

    share = F.floor(F.col("pack") / PACKS_A_TASK).alias("share")
    tasks = n_blocks * -(-n_asked // PACKS_A_TASK)
    pairs = packs.select("*", share).crossJoin(F.broadcast(blocks)).repartition(tasks, "block", "share").sortWithinPartitions("block")
    found = pairs.select("block", "queries", "width").mapInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
