"""All stages of the corpus pipeline on odd rows, and very long texts through the text operators."""

from __future__ import annotations

import os
import random
import time

import numpy as np
import pytest
import sentencepiece as spm
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Tokenizer

import corpus_pipeline
from adyield.llm import pieces, surrogates, token_files, toxicity

TOKENIZERS = os.environ["TOKENIZER_DIR"]


def prose(seed: int, n: int) -> str:
    """Made-up words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeioubcdlmnrst") for _ in range(rng.randint(2, 8))) for _ in range(n))


def test_stages_keep_what_they_should(spark, scratch_dir):
    # Made up for the test: insults and an address that belongs to nobody.
    near = prose(1, 80).split()
    near[40] = "changed"
    rows = [(1, prose(1, 80)), (2, " ".join(near)), (3, prose(2, 50)), (3, prose(3, 50)), (3, prose(3, 50)), (4, None), (5, ""), (None, prose(4, 50))]
    rows += [(6, f"{prose(5, 30)} write to jane.roe@example.org"), (7, f"{prose(6, 20)} you scoundrel"), (8, prose(7, 30_000))]
    rows += [(100 + i, prose(100 + i, 20) + (" you scoundrel" if i % 4 == 0 else "")) for i in range(120)]
    docs = [(i, t, "en", f"s{(i or 0) % 3}", len(t or ""), "kept") for i, t in rows]
    schema = "doc_id long, text string, lang string, source string, n_chars long, row_key string"
    spark.createDataFrame(docs, schema).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(100 + i, 1, int(i % 4 == 0)) for i in range(120)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    read = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        read = corpus_pipeline.written(stage(spark, read, scratch_dir), f"test-{name}")
        results[name] = read.collect()
        if name != corpus_pipeline.STAGES[-1][0]:
            assert read.columns == [c.split()[0] for c in schema.split(", ")]
            assert {r.row_key for r in results[name]} == {"kept"}
    clean = results["toxicity"]
    assert not any("scoundrel" in (r.text or "") for r in clean) and len(clean) == len(rows) - 31
    single = results["near_duplicates"]
    assert len([r for r in single if r.doc_id in (1, 2)]) == 1
    assert sorted(r.text for r in single if r.doc_id == 3) == sorted([prose(2, 50), prose(3, 50)])
    assert {None, 4, 5, 6, 8} <= {r.doc_id for r in single}
    assert not any("jane.roe" in (r.text or "") for r in results["personal_data"])
    assert len(results["personal_data"]) == len(single)
    assert results["piece_encoding"] and all(r.n_pieces >= 2 for r in results["piece_encoding"])


LONG = {
    "labels of a host": "x@" + "a." * 50_000 + "a",
    "symbols": "+-" * 50_000 + "ab",
    "letters apart": "a b " * 25_000 + "ab",
    "one word": "q7" * 50_000,
    "blanks": " " * 100_000,
}


@pytest.mark.parametrize("kind", LONG)
def test_a_very_long_text_takes_seconds(spark, kind):
    text = LONG[kind]
    start = time.monotonic()
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert surrogates.replace_personal_data(docs, "k").count() == 1
    model = toxicity.ToxicityModel(toxicity.letter_model(np.zeros((toxicity.N,) * 3)), {}, -2.0, np.zeros(4))
    assert toxicity.score_toxicity(docs, model).first().toxicity == 0.5
    assert time.monotonic() - start < 90


def test_special_strings_in_texts_get_the_librarys_ids():
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    with open(path, "rb") as f:
        encoder = token_files.IdEncoder(f.read())
    texts = ["x <|endoftext|> y", "<|endoftext|>", "a  b\n\nc", "", "<|endoftext|>" * 3 + " end", "plain <| text |>"]
    for _ in range(2):  # the second time from memory
        ids, counts = encoder.encode(texts)
        wanted = [library.encode(t, add_special_tokens=False).ids for t in texts]
        assert ids.tolist() == sum(wanted, []) and counts.tolist() == list(map(len, wanted))


def test_unknown_pieces_have_places_in_the_text():
    model = sentencepiece_model_pb2.ModelProto()
    with open(os.path.join(TOKENIZERS, "piece_bpe_32k.model"), "rb") as f:
        model.ParseFromString(f.read())
    model.trainer_spec.byte_fallback = False
    for piece in model.pieces:
        if piece.type == piece.BYTE:
            piece.type = piece.UNUSED
    blob = model.SerializeToString()
    text = "a 𐍈𐍈 b"
    ids, bounds = pieces.PieceEncoder(blob).encode([text])
    assert ids == [spm.SentencePieceProcessor(model_proto=blob).encode(text)]
    assert bounds[0].tolist()[-1] == len(text.encode()) and len(bounds[0]) == len(ids[0]) + 1
