"""Suffix arrays and the removal of repeated text against plain Python versions."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest

from adyield.llm import repeated_text
from adyield.llm.suffix_arrays import suffix_array

DOCS = "doc_id long, text string, kept string"


def test_suffix_arrays_equal_plain_sorting():
    for seed in range(2000):
        rng = random.Random(seed)
        data = bytes(rng.choice(b"abcd"[: rng.randint(1, 4)]) for _ in range(rng.randint(0, 60)))
        assert suffix_array(data) == sorted(range(len(data)), key=lambda i: data[i:])


def test_suffix_arrays_take_little_time_for_a_long_text():
    data = np.random.default_rng(7).integers(0, 60, 400_000)
    data[200_000:300_000] = data[:100_000]
    start = time.process_time()
    order = np.array(suffix_array(data))
    assert time.process_time() - start < 1.5
    rank = np.empty(len(data) + 1, np.int64)
    rank[order], rank[-1] = np.arange(len(data)), -1
    first, second = order[:-1], order[1:]
    assert ((data[first] < data[second]) | (data[first] == data[second]) & (rank[first + 1] < rank[second + 1])).all()


def plain_removal(rows: list[tuple]) -> list[tuple]:
    """Every string of 50 bytes with the smallest id that holds it, looked up for each text."""
    texts = [(i, (t or "").encode()) for i, t in rows]
    first: dict[bytes, int] = {}
    for i, text in texts:
        for at in range(len(text) - 49):
            string = text[at:at + 50]
            first[string] = min(first.get(string, i), i)
    out = []
    for i, text in texts:
        gone = bytearray(len(text))
        for at in range(len(text) - 49):
            if first[text[at:at + 50]] < i:
                gone[at:at + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(text, gone) if not g)
        out.append((i, len(text), sum(gone), bytes(gone).replace(b"\0\1", b"\0\2").count(2) + (gone[:1] == b"\1"), kept))
    return sorted(out)


def sample() -> list[tuple]:
    """Made-up texts: copies with changed characters, a passage all share, runs of one letter, odd rows."""
    rng = random.Random(4)

    def prose(n):
        return " ".join("".join(rng.choice("aeionst") for _ in range(rng.randint(1, 7))) for _ in range(n))

    passage, base = prose(14), prose(200)
    rows = [(i, f"{prose(20)} {passage} {prose(20)}") for i in range(100, 160)]
    for i in range(30):
        text = list(base)
        for _ in range(i % 6):
            text[rng.randrange(len(text))] = rng.choice("xé")
        rows.append((300 - i, "".join(text)))
    exact = "0123456789" * 4 + "abcdefghij"  # a string of just 50 bytes
    rows += [(1, f"<{exact}>"), (2, f"[{exact}]"), (3, exact[:-1]), (4, None), (5, ""), (6, "a" * 120), (7, "a" * 49 + "b"), (8, "a" * 60)]
    rows += [(9, prose(30)), (9, base[:90]), (9, base[:90]), (10, "é" * 40), (11, "x" + "é" * 40)]
    return rows


def test_long_texts_are_cut_without_gaps(monkeypatch):
    monkeypatch.setattr(repeated_text, "STEP", 700)
    texts = [(t or "").encode() for _, t in sample()]
    ends = np.cumsum([len(t) for t in texts])
    pieces = repeated_text.cut_pieces(np.frombuffer(b"".join(texts), np.uint8), ends, np.arange(len(texts)))
    strings = [at for a, z in zip(pieces.first.tolist(), pieces.last.tolist()) for at in range(a, z + 1)]
    assert strings == [at for end, text in zip(ends.tolist(), texts) for at in range(end - len(text), end - 49)]
    assert (pieces.last <= pieces.at).all() and (pieces.at + repeated_text.GRAM <= pieces.first + repeated_text.LENGTH).all()


@pytest.mark.parametrize("crowd,block", [(2000, 1 << 21), (3, 3000)])
def test_removal_equals_plain_search(spark, monkeypatch, crowd, block):
    monkeypatch.setattr(repeated_text, "CROWD", crowd)
    monkeypatch.setattr(repeated_text, "BLOCK_BYTES", block)
    rows = sample()
    docs = spark.createDataFrame([(*r, "x") for r in rows], DOCS).repartition(4)
    result = sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeated_text.remove_repeats(docs).collect())
    assert result == plain_removal(rows)


def test_passage_that_a_document_holds_twice(spark):
    rng = random.Random(8)

    def prose(n):
        return "".join(rng.choice("aeionst ") for _ in range(n))

    # Made-up texts: each later one repeats a passage of its own, of which an earlier one holds a part.
    rows = []
    for i in range(40):
        passage = prose(90)
        rows += [(i, prose(30) + passage[:rng.randint(50, 80)] + prose(30)), (100 + i, f"{prose(40)}{passage}{prose(40)}{passage}{prose(9)}")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], DOCS)
    result = sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeated_text.remove_repeats(docs).collect())
    assert result == plain_removal(rows)


def test_nothing_to_remove(spark):
    assert repeated_text.remove_repeats(spark.createDataFrame([], DOCS)).count() == 0
    lone = repeated_text.remove_repeats(spark.createDataFrame([(None, "y" * 80, ""), (None, "y" * 80, "")], DOCS)).collect()
    assert [(r.doc_id, r.n_removed) for r in lone] == [(None, 0)] * 2
