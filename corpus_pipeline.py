"""A training corpus from raw documents, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; its result
is written as Parquet and read again as the next stage's ``docs``. ``folder``
holds the input tables, of which ``labels`` is read besides ``documents``.
All but the last stage return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adyield.llm.frames import read_bytes, written
from adyield.llm.jobs import TOXIC_SCORE, surrogate_key
from adyield.llm.mixing import apply_mix, mix_sources
from adyield.llm.near_duplicate_groups import group_near_duplicates
from adyield.llm.pieces import encode_pieces
from adyield.llm.surrogates import replace_personal_data
from adyield.llm.toxicity import fit_toxicity, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score as toxic go; all others stay, NULL and empty texts included."""
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    scored = score_toxicity(docs, fit_toxicity(docs, labels))
    return scored.where(F.col("toxicity") < TOXIC_SCORE).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies stays.

    A document is known by its id and text together, so different texts under
    one id, or without an id, are different documents. Documents without
    words have no copies but those that share their id.
    """
    key = F.xxhash64("doc_id", "text")
    name = "_".join(["key", *docs.columns])  # longer than any column's name
    grouped = group_near_duplicates(docs.select(key.alias("doc_id"), "text"))
    kept = grouped.where("kept").select(F.col("doc_id").alias(name)).distinct()
    return docs.withColumn(name, key).join(kept, name, "left_semi").dropDuplicates([name]).select(*docs.columns)


def replace_private(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Personal data gives way to surrogates; ``n_chars`` follows the new text."""
    replaced = replace_personal_data(docs, surrogate_key())
    return replaced.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sources at 5:2:1 weights; a document enters as often as the mix takes it."""
    return apply_mix(docs, mix_sources(docs))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of every document with their places in its text."""
    model = read_bytes(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = encode_pieces(docs.select("doc_id", "source", "lang", "text"), model)
    return encoded.select("doc_id", "source", "lang", "n_pieces", "piece_ids", "piece_bounds")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", replace_private),
    ("source_mix", mix_to_weights),
    ("piece_encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), f"corpus-{name}")
    return docs
