"""Removal of long strings that an earlier document holds too, byte for byte.

Every string of ``LENGTH`` bytes picks one of its grams, the one with the
smallest hash, so equal strings pick equal grams. Neighbouring strings that
pick the same gram form a piece of text. Pieces that occur in several
documents are judged by their first occurrence; different pieces around one
gram go through a suffix array, in which equal strings become neighbours.

Texts lie in blocks of a few MB in the shared folder. Only hashes, places and
the text around shared grams are shuffled.
"""

from __future__ import annotations

import uuid
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adyield.llm.frames import byte_slices, create_file, new_folder, open_file, written
from adyield.llm.suffix_arrays import suffix_array

LENGTH = 50
GRAM = 24
# Every string has at least so many bytes on one side of its gram.
SIDE = (LENGTH - GRAM + 1) // 2
BLOCK_BYTES = 2 << 20
STEP = 1 << 20
# A string with its gram as one symbol.
SHORT = LENGTH - GRAM + 1
# Texts around one gram that a suffix array takes at most; more of them are compared by a shuffle.
CROWD = 2000
PACK_SYMBOLS = 1 << 16
# Grams are dealt out in so many buckets for each shuffle partition, which fills the partitions evenly.
BUCKETS_A_PARTITION = 16
LAST = (1 << 63) - 1

_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(50).integers(1, 1 << 63, 256, dtype=np.uint64)


class Pieces(NamedTuple):
    """Pieces of a block's text: hashes of gram and content, first and last string, place of the gram, document."""

    gram: np.ndarray
    content: np.ndarray
    first: np.ndarray
    last: np.ndarray
    at: np.ndarray
    doc: np.ndarray


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ x >> np.uint64(29)


def cut_pieces(text: np.ndarray, ends: np.ndarray, ids: np.ndarray) -> Pieces:
    """Cut the joined texts of a block, of which each ends at ``ends``, into pieces."""
    found = []
    power = np.cumprod(np.full(min(STEP, len(text)) + LENGTH, _BASE, np.uint64))
    inverse = np.cumprod(np.full(len(power), pow(_BASE, -1, 1 << 64), np.uint64))
    for begin in range(0, max(0, len(text) - LENGTH + 1), STEP):
        part = text[begin : begin + STEP + LENGTH - 1]
        total = np.concatenate(([np.uint64(0)], np.cumsum(_BYTES[part] * power[: len(part)])))
        grams = _mixed((total[GRAM:] - total[:-GRAM]) * inverse[: len(total) - GRAM])
        least = grams >> np.uint64(31) << np.uint64(31) | np.arange(len(grams), dtype=np.uint64)
        span = 1
        while span < SHORT:  # least[i] covers the grams i to i + span - 1
            more = min(span, SHORT - span)
            least, span = np.minimum(least[:-more], least[more:]), span + more
        at = (least & np.uint64((1 << 31) - 1)).astype(np.int64)
        start = np.arange(begin, begin + len(at))
        owner = np.searchsorted(ends, start, side="right")
        inside = np.flatnonzero(start + LENGTH <= ends[owner])  # strings never cross documents
        if not len(inside):
            continue
        at, start, owner = at[inside], start[inside] - begin, owner[inside]
        new = np.flatnonzero(np.concatenate(([True], (at[1:] != at[:-1]) | (owner[1:] != owner[:-1]))))
        first, last = start[new], start[np.append(new[1:], len(start)) - 1]
        content = _mixed((total[last + LENGTH] - total[first]) * inverse[first])
        found.append(Pieces(grams[at[new]].view(np.int64), content.view(np.int64), first + begin, last + begin, at[new] + begin, ids[owner[new]]))
    return Pieces(*map(np.concatenate, zip(*found))) if found else Pieces(*[np.zeros(0, np.int64)] * 6)


def _alike(pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """The first piece of each set of equal ones (smallest document), and every piece's set."""
    order = np.lexsort((pieces.first, pieces.doc, pieces.content, pieces.gram))
    gram, content = pieces.gram[order], pieces.content[order]
    new = np.concatenate(([True], (gram[1:] != gram[:-1]) | (content[1:] != content[:-1])))[: len(order)]
    sets = np.empty(len(order), np.int64)
    sets[order] = np.cumsum(new) - 1
    return order[new], sets


def _in_copies(pieces: Pieces, sets: np.ndarray, left: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The strings at ``places``, each in its piece and in all equal ones of ``left``: a document can hold a piece again."""
    left = left[np.argsort(sets[left], kind="stable")]
    piece = np.searchsorted(pieces.first, places, side="right") - 1
    begin, end = (np.searchsorted(sets[left], sets[piece], side=side) for side in ("left", "right"))
    copies = end - begin
    number = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
    return pieces.first[left[np.repeat(begin, copies) + number]] + np.repeat(places - pieces.first[piece], copies)


def _packed(pieces: Pieces, chosen: np.ndarray, block: int, buckets: int) -> pa.RecordBatch:
    """The chosen pieces of a block as one row of lists for each bucket of grams, which take half the room of single rows."""
    # A piece's gram has the smallest upper bits around, so only the lower ones are evenly spread.
    bucket = (pieces.gram[chosen] & ((1 << 31) - 1)) % buckets
    order = np.lexsort((chosen, bucket))
    chosen, bucket = chosen[order], bucket[order]
    starts = np.flatnonzero(np.diff(bucket, prepend=-1))
    offsets = pa.array(np.append(starts, len(bucket)), pa.int32())
    columns = {"gram": pieces.gram, "content": pieces.content, "doc": pieces.doc, "first": pieces.first.astype(np.int32)}
    lists = {name: pa.ListArray.from_arrays(offsets, pa.array(values[chosen])) for name, values in columns.items()}
    return pa.RecordBatch.from_pydict({"bucket": pa.array(bucket[starts]), "block": pa.array(np.full(len(starts), block)), **lists})


def _load(folder: str, block: int) -> tuple[pa.Table, np.ndarray, np.ndarray, Pieces]:
    """A block's rows, its joined text, where each text ends, and the pieces."""
    with open_file(f"{folder}/{block:016x}") as f:
        rows = pa.ipc.open_file(f).read_all()
    text = np.frombuffer(b"".join(rows.column("text").to_pylist()), np.uint8)
    ends = np.cumsum(rows.column("size").to_numpy())
    ids = rows.column("doc_id").fill_null(LAST).to_numpy()
    return rows, text, ends, cut_pieces(text, ends, ids)


def _store_blocks(docs: DataFrame, folder: str) -> DataFrame:
    """Write the texts in blocks; returns the blocks' numbers."""

    def store(batches):
        for batch in batches:
            for part in byte_slices(batch, "text", BLOCK_BYTES):
                texts = [(t or "").encode() for t in part.column("text").to_pylist()]
                rows = pa.table({"doc_id": part.column("doc_id").cast(pa.int64()), "text": pa.array(texts, pa.binary()), "size": pa.array(list(map(len, texts)), pa.int64())})
                block = uuid.uuid4().int >> 65  # a repeated task writes new blocks and never touches others
                with create_file(f"{folder}/{block:016x}") as f, pa.ipc.new_file(f, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                    out.write_table(rows)
                yield pa.RecordBatch.from_pydict({"block": [block]})

    return docs.select("doc_id", "text").mapInArrow(store, "block long")


def _repeats_in_pack(around: list[tuple[int, bytes, int]], docs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Strings in a pack of texts around grams that a smaller document holds too: text and string number of each.

    ``around`` has the number of the gram, the text without it and its place;
    ``counts`` the strings of each text.
    """
    # A byte in the gram's place makes room for its symbol.
    data = np.frombuffer(b"".join(text[:left] + b"\0" + text[left:] for _, text, left in around), np.uint8).astype(np.int32)
    grams, sizes, lefts = (np.array(x) for x in zip(*[(gram, len(text) + 1, left) for gram, text, left in around]))
    starts = np.cumsum(sizes) - sizes
    data[starts + lefts] = 256 + grams
    owner = np.repeat(np.arange(len(around)), counts)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    string_at = np.full(len(data), -1)
    string_at[starts[owner] + number] = np.arange(len(owner))
    ordered = np.array(suffix_array(data))
    ordered = ordered[string_at[ordered] >= 0]
    strings = np.lib.stride_tricks.sliding_window_view(data, SHORT)[ordered]
    new = np.flatnonzero(np.concatenate(([True], (strings[1:] != strings[:-1]).any(1))))
    ranked = string_at[ordered]
    doc = docs[owner[ranked]]
    earliest = np.repeat(np.minimum.reduceat(doc, new), np.diff(np.append(new, len(doc))))
    repeated = np.sort(ranked[doc > earliest])
    return owner[repeated], number[repeated]


def _sides(row: dict) -> list[tuple]:
    """The bytes next to the gram on each side that has enough of them."""
    text, left = row["around"], row["left"]
    return [(row["gram"], side, part) for side, part in enumerate((text[max(0, left - SIDE) : left], text[left : left + SIDE])) if len(part) == SIDE]


def _repeats(batches):
    """Strings that repeat within the texts around each gram; rows come in order of the gram."""
    waiting: list[dict] = []

    def judge(rows: list[dict]):
        # Texts that share neither side with another one have no string in common with it.
        seen = Counter(side for row in rows for side in _sides(row))
        rows = [row for row in rows if any(seen[side] > 1 for side in _sides(row))]
        if not rows:
            return pa.RecordBatch.from_pydict({"block": pa.array([], pa.int64()), "first": pa.array([], pa.int64())})
        grams = {g: i for i, g in enumerate(dict.fromkeys(r["gram"] for r in rows))}
        counts = np.array([r["strings"] for r in rows])
        owner, number = _repeats_in_pack([(grams[r["gram"]], r["around"], r["left"]) for r in rows], np.array([r["doc"] for r in rows]), counts)
        block, first = np.array([r["block"] for r in rows]), np.array([r["first"] for r in rows])
        return pa.RecordBatch.from_pydict({"block": block[owner], "first": first[owner] + number})

    symbols = 0
    for batch in batches:
        for row in batch.to_pylist():
            if symbols > PACK_SYMBOLS and row["gram"] != waiting[-1]["gram"]:
                yield judge(waiting)
                waiting, symbols = [], 0
            waiting.append(row)
            symbols += len(row["around"])
    if waiting:
        yield judge(waiting)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte that lies in a string of 50 bytes which starts in a document with a smaller id too.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    removed runs) and ``kept``, the remaining bytes. Strings are judged on the
    input, overlap freely and never cross documents. NULL and shorter texts
    stay as they are. Rows without an id come last and never affect one
    another, nor do rows that share an id. An empty table gives no rows.
    """
    folder = new_folder(docs.sparkSession, "text-blocks")
    blocks = written(_store_blocks(docs, folder), "text-block-list")
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = BUCKETS_A_PARTITION * partitions
    # Rows that name blocks are few bytes but much work; a fixed number keeps Spark from joining them in one task.
    blocks = blocks.repartition(partitions, "block")

    def ask(batches):
        for batch in batches:
            for block in batch.column("block").to_pylist():
                *_, pieces = _load(folder, block)
                yield _packed(pieces, _alike(pieces)[0], block, buckets)

    lists = "gram array<long>, content array<long>, doc array<long>, first array<int>"
    asked = blocks.mapInArrow(ask, f"bucket long, block long, {lists}").repartition("bucket")
    asked = asked.select("bucket", "block", F.inline(F.arrays_zip("gram", "content", "doc", "first")))
    # A gram is in one bucket only; naming both lets Spark keep the buckets where they are.
    gram, equal = Window.partitionBy("bucket", "gram"), Window.partitionBy("bucket", "gram", "content")
    shared = asked.withColumn("first", F.col("first").cast("long")).select(
        "*", F.min("doc").over(gram).alias("lowest"), F.max("doc").over(gram).alias("highest"),
        (F.min("content").over(gram) != F.max("content").over(gram)).alias("varied"),
    ).where("lowest < highest")
    shared = shared.withColumn("earliest", F.min("doc").over(equal)).where("earliest < doc OR varied")
    new = F.col("earliest") == F.col("doc")
    shared = shared.select("gram", "doc", "block", "first", new.alias("new"), (F.count_if(new).over(gram) > CROWD).alias("crowded"))
    shared = written(shared, "shared-pieces")

    def surround(key, table):
        block = key[0].as_py()
        _, text, _, pieces = _load(folder, block)
        rows = np.searchsorted(pieces.first, np.sort(table.column("first").to_numpy()))
        crowded = dict(zip(table.column("first").to_pylist(), table.column("crowded").to_pylist()))
        raw = text.tobytes()
        first, at, last = (x[rows].tolist() for x in (pieces.first, pieces.at, pieces.last))
        return pa.table({
            "gram": pieces.gram[rows], "doc": pieces.doc[rows], "block": np.full(len(rows), block), "first": pieces.first[rows],
            "strings": pieces.last[rows] - pieces.first[rows] + 1, "left": pieces.at[rows] - pieces.first[rows],
            "around": pa.array([raw[a:g] + raw[g + GRAM : z + LENGTH] for a, g, z in zip(first, at, last)], pa.binary()),
            "crowded": [crowded[a] for a in first],
        })

    around = written(shared.where("new").repartition(partitions, "block").groupBy("block").applyInArrow(
        surround, "gram long, doc long, block long, first long, strings long, left long, around binary, crowded boolean"
    ), "texts-around-grams")
    found = around.where("NOT crowded").repartition("gram").sortWithinPartitions("gram").mapInArrow(_repeats, "block long, first long")
    strings = around.where("crowded").select("gram", "doc", "block", "first", "left", "around", F.explode(F.expr("sequence(0L, strings - 1)")).alias("number"))
    strings = strings.select(
        "doc", "block", (F.col("first") + F.col("number")).alias("first"), "gram", (F.col("left") - F.col("number")).alias("place"),
        F.expr(f"substring(around, CAST(number AS int) + 1, {SHORT - 1})").alias("string"),
    )
    key = ["gram", "place", "string"]
    earliest = strings.groupBy(*key).agg(F.min("doc").alias("earliest"), F.max("doc").alias("latest")).where("earliest < latest").drop("latest")
    found = found.unionByName(strings.join(earliest, key).where("earliest < doc").select("block", "first"))
    replies = shared.where("NOT new").select("block", "first", F.lit(True).alias("whole")).unionByName(found.withColumn("whole", F.lit(False)))

    def apply(key, block_rows, table):
        rows, text, ends, pieces = _load(folder, key[0].as_py())
        first, sets = _alike(pieces)
        whole = table.column("whole").to_numpy()
        places = table.column("first").to_numpy()
        gone = np.isin(pieces.first[first], places[whole])[sets] | (pieces.doc > pieces.doc[first][sets])
        places = _in_copies(pieces, sets, np.flatnonzero(~gone), places[~whole])
        edges = np.zeros(len(text) + 1, np.int32)
        np.add.at(edges, pieces.first[gone], 1)
        np.add.at(edges, pieces.last[gone] + LENGTH, -1)
        np.add.at(edges, places, 1)
        np.add.at(edges, places + LENGTH, -1)
        removed = np.cumsum(edges[:-1]) > 0
        kept, counts, spans = [], [], []
        for start, end in zip((ends - rows.column("size").to_numpy()).tolist(), ends.tolist()):
            mask = removed[start:end]
            kept.append(text[start:end][~mask].tobytes())
            counts.append(int(mask.sum()))
            spans.append(int((mask[1:] & ~mask[:-1]).sum() + mask[:1].sum()))
        return pa.table({"doc_id": rows.column("doc_id"), "n_bytes": rows.column("size"), "n_removed": pa.array(counts, pa.int64()), "n_spans": pa.array(spans, pa.int64()), "kept": pa.array(kept, pa.binary())})

    return blocks.groupBy("block").cogroup(replies.repartition(partitions, "block").groupBy("block")).applyInArrow(
        apply, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
