"""Vector codes and Merkle manifests against plain Python versions on small tables with odd rows."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np

from adyield.llm import jobs, merkle, vector_codes

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_manifest(rows: list[tuple]) -> dict:
    """Leaf, language root, root and proof digest of every document, built level by level."""
    def leaf(row):
        doc_id, text, lang, source, n_chars = row
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))

    def climb(nodes):  # a node is its digest and the leaves under it
        while len(nodes) > 1:
            above = []
            for at in range(0, len(nodes), 8):
                run = nodes[at:at + 8]
                for k, (_, below) in enumerate(run):
                    for doc in below:
                        proofs[doc].append(("".join(d for d, _ in run[:k]), "".join(d for d, _ in run[k + 1:])))
                above.append((sha("".join(d for d, _ in run)), [doc for _, below in run for doc in below]))
            nodes = above
        return nodes[0]

    proofs = {r[0]: [] for r in rows}
    tops = []
    for lang in sorted({r[2] for r in rows}, key=lambda v: (v is not None, (v or "").encode())):
        tops.append(climb([(leaf(r), [r[0]]) for r in sorted(rows) if r[2] == lang]))
    subroot = {doc: digest for digest, below in tops for doc in below}
    root = climb(tops)[0]
    found = {}
    for row in rows:
        text = row[1]
        if text is not None and zlib.crc32(str(row[0]).encode()) % 3 == 0:
            text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
        node = leaf((row[0], text, *row[2:]))
        for left, right in proofs[row[0]]:
            node = sha(left + node + right)
        proof = sha("".join(a + b for a, b in proofs[row[0]]))
        found[row[0]] = (leaf(row), subroot[row[0]], root, proof, node, node == root)
    return found


def test_manifest_equals_a_plain_tree(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(merkle, "PORTION_LEAVES", 16)  # so that ancestors are looked up in portions here too
    rng = random.Random(5)
    langs = ["en"] * 150 + ["de"] * 65 + ["fr"] * 8 + [None] * 9 + ["", "é"]
    texts = ["", None, "ABC Ä z", "plain words", "x" * 300_000]
    rows = [(i * 3 - 40, rng.choice(texts), lang, rng.choice([None, "web"]), rng.choice([None, 5])) for i, lang in enumerate(langs)]
    cases = {"many": rows, "one": rows[:1], "one_language": rows[:9], "lone_languages": rows[-2:], "none": []}
    for name, case in cases.items():
        folder = f"{scratch_dir}/{name}"
        spark.createDataFrame(case, DOCS).write.parquet(f"{folder}/documents.parquet")
        result = {r[0]: tuple(r[1:]) for r in jobs.document_manifest(spark, folder).collect()}
        assert result == (plain_manifest(case) if case else {}), name


def test_repeated_rows_and_missing_ids_have_valid_proofs(spark):
    rows = [(1, "en", sha("a"), 7)] * 10 + [(None, "en", sha("b"), 8), (2, None, sha("c"), None)]
    leaves = spark.createDataFrame(rows, "doc_id long, lang string, leaf string, note long")
    proofs = merkle.prove_leaves(leaves).withColumn("folded", merkle.fold(merkle.F.col("leaf"), merkle.F.col("path"))).collect()
    assert len(proofs) == 12 and all(p.folded == p.root for p in proofs)
    assert sorted(p.note or 0 for p in proofs) == [0] + [7] * 10 + [8]


def test_limb_products_are_exact():
    rng = np.random.default_rng(3)
    a, b = rng.integers(-(1 << 26), 1 << 26, (40, 16)), rng.integers(-(1 << 26), 1 << 26, (30, 16))
    wanted = np.array([[sum(int(x) * int(y) for x, y in zip(r, e)) for e in b] for r in a])
    for bits in (None, 5, 13):
        assert (vector_codes.exact_products(a, b, bits) == wanted).all()


def plain_codes(rows: list[tuple]) -> tuple[dict, str]:
    """Codes, errors and the codebook digest by plain integer arithmetic."""
    kept = {i: [int(np.floor(1024 * float(np.float32(x)))) for x in v] for i, v, _ in rows if v and all(x is not None and np.isfinite(x) for x in v)}
    width = len(next(iter(kept.values()))) // 4
    cut = {i: [v[p * width:(p + 1) * width] for p in range(4)] for i, v in kept.items()}
    books = [[cut[i][p] for i in sorted(cut)[:256]] for p in range(4)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(book))

    for _ in range(4):
        for p in range(4):
            members: dict[int, list] = {}
            for v in cut.values():
                members.setdefault(nearest(v[p], books[p])[1], []).append(v[p])
            for k, parts in members.items():
                books[p][k] = [sum(c) // len(parts) for c in zip(*parts)]
    found = {}
    for i, v in cut.items():
        best = [nearest(v[p], books[p]) for p in range(4)]
        found[i] = ("".join(f"{k:02x}" for _, k in best), sum(d for d, _ in best))
    return found, hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()


def test_vector_codes_equal_plain_arithmetic(spark, scratch_dir):
    rng = random.Random(8)
    rows = [(i, [rng.choice([rng.gauss(0, 0.2), 0.25]) for _ in range(8)], rng.choice([None, 1, 2])) for i in range(400)]
    rows += [(1000 + i, rows[i][1], 1) for i in range(20)]  # equal vectors
    rows += [(900, None, 1), (901, [None] * 8, 1), (902, [float("nan")] * 8, None), (903, [float("inf")] * 8, 2)]
    schema = "vec_id long, embedding array<float>, label int, code string"
    spark.createDataFrame([(*r, "x") for r in rows], schema).repartition(5).write.parquet(f"{scratch_dir}/embeddings.parquet")
    wanted, digest = plain_codes(rows)
    labels = {r[0]: r[2] for r in rows}
    result = jobs.vector_compression(spark, scratch_dir).collect()
    assert {r.vec_id: (r.code, r.error) for r in result} == wanted and {r.codebooks_sha256 for r in result} == {digest}
    for row in result:
        assert row.label_error == sum(e for i, (_, e) in wanted.items() if labels[i] == labels[row.vec_id])


def test_no_vectors(spark):
    codes, books = vector_codes.compress_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"))
    assert codes.count() == 0 and books.size == 0
