"""Near-duplicate documents by MinHash, with every link verified.

A document is the set of its word shingles. Sets are sketched by rounds of
hashed bin placement: in each round every shingle falls into a random bin and
the bin keeps the smallest; the first round that reaches a bin decides its
value, and closing rounds that put all shingles into one bin each fill what is
still empty. So a sketch has no gaps, even for a single shingle, and the share
of equal coordinates is concentrated around the Jaccard similarity. Sketches
are cut into bands; documents that share a band are candidates, and candidates
are linked only if their full sets are similar enough.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adyield.llm.frames import byte_slices, returning_memory, texts_of, written

BANDS, ROWS = 40, 6
COORDINATES = BANDS * ROWS
FINE = 2048  # coordinates of the sketches, one bit each, that rule out pairs before their sets are compared
SLICE = 2 << 20

U = np.uint64
_random = np.random.default_rng(20_240_229)
BYTE_VALUES = _random.integers(1, 1 << 63, 256, np.uint64)
BYTE_VALUES[65:91] = BYTE_VALUES[97:123]  # A-Z count as a-z
BLANKS = [32, *range(9, 14)]
IN_WORD = np.ones(256, bool)
IN_WORD[BLANKS] = False
BASE = int(_random.integers(1 << 62, 1 << 63)) * 2 + 1
ROUNDS = _random.integers(1, 1 << 63, 2 * FINE, np.uint64) * U(2) + U(1)
ORDER = _random.integers(1, 1 << 63, 16, np.uint64) * U(2) + U(1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


class _Powers:
    """Powers of the base and of its inverse modulo 2**64, as far as texts of usual slices need them."""

    up = down = np.ones(1, U)

    @classmethod
    def get(cls, size: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) > 2 * SLICE >= size:  # left from a very long text
            cls.up = cls.down = np.ones(1, U)
        while len(cls.up) < size:
            n = len(cls.up)
            cls.up = np.concatenate((cls.up, cls.up * U(pow(BASE, n, 1 << 64))))
            cls.down = np.concatenate((cls.down, cls.down * U(pow(BASE, -n, 1 << 64))))
        return cls.up, cls.down


def shingle_sets(texts: list[str], width: int) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's ``width``-word shingles.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A
    text with fewer words is one shingle; one without words has none.
    """
    raw = [t.encode() for t in texts]
    data = np.frombuffer(b"\n".join(raw) + b"\n", np.uint8)
    up, down = _Powers.get(len(data) + 1)
    inside = IN_WORD[data]
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside))))
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, U)
    np.cumsum(BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    words = _mix((sums[ends] - sums[starts]) * down[starts])
    count = max(0, len(words) - width + 1)
    shingles = np.zeros(count, U)
    for k in range(width):
        shingles += words[k : k + count] * ORDER[k]
    shingles = _mix(shingles)
    last = np.cumsum([len(r) + 1 for r in raw])
    bounds = np.concatenate(([0], np.searchsorted(starts, last)))
    out = []
    for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - begin >= width:
            out.append(np.unique(shingles[begin : end - width + 1]))
        elif end > begin:
            out.append(_mix((words[begin:end] * ORDER[: end - begin]).sum(keepdims=True) + U(end - begin)))
        else:
            out.append(np.zeros(0, U))
    return out


def sketch(shingles: np.ndarray, size: int = COORDINATES) -> np.ndarray:
    """``size`` values; two sets agree in each with a chance equal to their Jaccard similarity."""
    least, done = np.full(size, ~U(0)), 0
    while done < size:
        # Small sets take several rounds at a time; later rounds never displace earlier ones.
        rounds = min(size - done, max(1, 4096 // len(shingles)))
        placed = _mix(shingles[None, :] * ROUNDS[done : done + rounds, None])
        value = placed >> U(12) | (np.arange(done, done + rounds, dtype=U) << U(52))[:, None]
        np.minimum.at(least, ((placed & U(0xFFFFFFFF)) * U(size) >> U(32)).astype(np.int64).ravel(), value.ravel())
        done += rounds
        if least.max() != ~U(0):
            return least
    for i in np.flatnonzero(least == ~U(0)):
        least[i] = _mix(shingles * ROUNDS[size + i]).min() >> U(12) | U(size - 1) << U(52)
    return least


def fine_sketches(texts: DataFrame, width: int) -> DataFrame:
    """One bit for each of ``FINE`` coordinates of every ``node``'s set; the text must have words."""

    def run(batches):
        for batch in batches:
            for rows in byte_slices(batch, "text", SLICE):
                values = [_mix(sketch(found, FINE)) & U(1) for found in shingle_sets(texts_of(rows), width)]
                bits = [np.packbits(v.astype(np.uint8)).view(np.int64) for v in values]
                yield pa.RecordBatch.from_arrays([rows.column("node"), pa.array(bits, pa.list_(pa.int64()))], names=["node", "bits"])

    return texts.select("node", "text").mapInArrow(returning_memory(run), "node long, bits array<long>")


def sketch_documents(docs: DataFrame, width: int) -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles``, a two-part key of the whole set and its band keys."""
    names = ["doc_id", "n_shingles", "key1", "key2", "bands"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())]

    def run(batches):
        for batch in batches:
            for rows in byte_slices(batch, "text", SLICE):
                out = []
                for doc_id, found in zip(rows.column("doc_id").to_pylist(), shingle_sets(texts_of(rows), width)):
                    if not len(found):
                        out.append((doc_id, 0, None, None, None))
                        continue
                    values = sketch(found)
                    bands = _mix((values.reshape(BANDS, ROWS) * ORDER[:ROWS]).sum(1) + np.arange(BANDS, dtype=U))
                    key1, key2 = _mix(found).sum(), np.bitwise_xor.reduce(_mix(found + U(1)))
                    out.append((doc_id, len(found), key1.astype(np.int64), key2.astype(np.int64), bands.view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=names)

    schema = "doc_id long, n_shingles long, key1 long, key2 long, bands array<long>"
    return docs.select("doc_id", "text").mapInArrow(returning_memory(run), schema)


def roots(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of the links (``a``, ``b``) reaches, as ``node`` and ``root``.

    Every node hooks onto its smallest smaller neighbour, chains are shortened
    by doubling, and links between different roots go through the same again.
    """
    ordered = edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b")
    found = None
    while True:
        parents = written(ordered.groupBy("b").agg(F.min("a").alias("root")).select(F.col("b").alias("node"), "root"), "parents")
        if parents.isEmpty():
            return found if found is not None else parents
        while True:
            above = parents.select(F.col("node").alias("root"), F.col("root").alias("upper"))
            doubled = parents.join(above, "root", "left").select("node", F.coalesce("upper", "root").alias("root"), F.col("upper").isNotNull().alias("moved"))
            doubled = written(doubled, "parents")
            parents = doubled.select("node", "root")
            if doubled.where("moved").isEmpty():
                break
        if found is None:
            found = parents
        else:
            # Nodes of earlier turns follow their old root; that root itself is among the new nodes.
            follow = parents.select(F.col("node").alias("root"), F.col("root").alias("upper"))
            moved = found.join(follow, "root", "left").select("node", F.coalesce("upper", "root").alias("root"))
            found = written(moved.unionByName(parents.join(found, "node", "left_anti")), "roots")
        ordered = _relabel(ordered, parents)


def _relabel(edges: DataFrame, parents: DataFrame) -> DataFrame:
    for end in ("a", "b"):
        up = parents.select(F.col("node").alias(end), F.col("root").alias("upper"))
        edges = edges.join(up, end, "left").withColumn(end, F.coalesce("upper", end)).drop("upper")
    return edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()


def _linked(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full shingle sets are at least ``percent`` per cent similar."""

    def run(batches):
        key, kept = None, None
        for batch in batches:
            for rows in byte_slices(batch, "text_b", SLICE):
                firsts = rows.column("a").to_pylist()
                sets = shingle_sets(texts_of(rows, "text_b"), width)
                near = []
                for i, (first, other) in enumerate(zip(firsts, sets)):
                    if first != key:
                        key, kept = first, shingle_sets([rows.column("text_a")[i].as_py() or ""], width)[0]
                    both = len(np.intersect1d(kept, other, assume_unique=True))
                    near.append(100 * both >= percent * (len(kept) + len(other) - both) > 0)
                yield rows.select(["a", "b"]).filter(pa.array(near))

    with_b = pairs.join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
    with_both = with_b.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
    return with_both.select("a", "b", "text_a", "text_b").mapInArrow(returning_memory(run), "a long, b long")


def group_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Give every document the smallest id it is linked with, directly or through others.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id``
    and ``kept`` (whether it is the one that stays). Documents are linked when
    their sets of ``width``-word shingles have a Jaccard similarity of at least
    ``percent`` per cent. NULL and empty texts are linked with nothing; rows that share an id
    count as one document; rows without an id are never kept if they have a copy with one.

    Equal sets are one node from the start. Each node is first compared with the
    smallest leader of its buckets, then with a random leader of each bucket
    that still holds several components. What these links connect, such as a
    large group of copies, needs no more comparisons. The pairs that remain
    are compared, each once, unless their sizes or finer sketches rule a link out.
    """
    sketches = written(sketch_documents(docs, width), "sketches")
    sets = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("key1", "key2", "n_shingles")
    sets = written(sets.agg(F.min("doc_id").alias("node"), F.min("bands").alias("bands")), "distinct-sets")

    placed = sets.select("node", F.explode("bands").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.min("node").alias("leader"), F.max("node").alias("last")).where("leader < last")
    members = written(placed.join(written(shared.drop("last"), "buckets"), "bucket"), "bucket-members")
    first = members.groupBy("node").agg(F.min("leader").alias("leader"))
    texts = docs.select(F.col("doc_id").alias("node"), "text").join(first.select("node"), "node", "left_semi")
    texts = written(texts, "candidate-texts")
    pairs = first.where("leader < node").select(F.col("leader").alias("a"), F.col("node").alias("b"))
    links = written(_linked(pairs, texts, width, percent), "links")

    def labelled(rows: DataFrame, labels: DataFrame) -> DataFrame:
        return rows.join(labels, "node", "left").withColumn("root", F.coalesce("root", "node"))

    def still_mixed(rows: DataFrame) -> DataFrame:
        """Members, with their roots, of the buckets that hold several components; one member of each leads."""
        known = labelled(rows.select("bucket", "node"), roots(links))
        leader = F.min(F.struct(F.xxhash64("node", "bucket"), "node", "root")).alias("leader")
        mixed = known.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high"), leader)
        mixed = written(mixed.where("low < high").select("bucket", F.col("leader.node").alias("leader"), F.col("leader.root").alias("leader_root")), "mixed-buckets")
        return written(known.join(mixed, "bucket"), "open-members")

    rest = still_mixed(members)
    pairs = rest.where("root != leader_root").select(F.least("leader", "node").alias("a"), F.greatest("leader", "node").alias("b")).distinct()
    links = written(links.unionByName(_linked(pairs, texts, width, percent)), "links")
    rest = still_mixed(rest).drop("leader", "leader_root")
    fine = fine_sketches(texts.join(rest.select("node").distinct(), "node", "left_semi").dropDuplicates(["node"]), width)
    details = fine.join(sets.select("node", F.col("n_shingles").alias("n"), "bands"), "node")
    rest = rest.join(written(details, "fine-sketches"), "node")
    one, other = (rest.select("bucket", *(F.col(c).alias(f"{c}_{x}") for c in ("node", "root", "n", "bits", "bands"))) for x in "ab")
    chance = (1 - percent / 100) / 2
    most = math.ceil(FINE * chance + 5 * math.sqrt(FINE * chance * (1 - chance)))
    apart = sum((F.bit_count(F.col("bits_a")[i].bitwiseXOR(F.col("bits_b")[i])) for i in range(FINE // 64)), F.lit(0))
    first_shared = F.array_position(F.zip_with("bands_a", "bands_b", lambda a, b: a == b), True)
    open_pairs = one.join(other, "bucket").where(
        (F.col("node_a") < F.col("node_b")) & (F.col("root_a") != F.col("root_b"))
        & (100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")) & (apart <= most)
        & (first_shared == F.array_position("bands_a", F.col("bucket")))
    )
    open_pairs = written(open_pairs.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")), "open-pairs")
    more = _linked(open_pairs, texts, width, percent)
    labels = roots(written(links.unionByName(more), "links"))

    final = labelled(sets.select("key1", "key2", "node"), labels).select("key1", "key2", F.col("root").alias("component_id"))
    final = written(final, "components")
    out = sketches.drop("bands").join(final, ["key1", "key2"], "left")
    component = F.coalesce("component_id", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))
