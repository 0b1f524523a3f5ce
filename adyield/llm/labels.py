"""Labelled documents for fitting: a fixed hold-out fold, all others or a bounded sample of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_TRAINING_ROWS = 20_000


def held_out() -> Column:
    """True for the fifth of the document ids that no model may learn from (a NULL id counts as empty text)."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0


def _known(labels: DataFrame, label: str) -> DataFrame:
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
    return known.groupBy("doc_id").agg(F.max(label).alias("label"))


def known_labels(labels: DataFrame, label: str) -> DataFrame:
    """``doc_id`` and ``label`` (0 or 1) of all labelled documents outside the hold-out fold.

    NULL labels are left out; a document with several labels takes the highest.
    """
    return _known(labels, label).select(F.col("doc_id").cast("long"), F.col("label").cast("int"))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of about ``max_rows`` labelled documents outside the hold-out fold.

    The sample is taken by a hash of the id, so it is the same in every run.
    NULL labels are left out; a document with several labels takes the highest.
    """
    known = _known(labels, label)
    share = min(1.0, max_rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
