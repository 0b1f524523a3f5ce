"""Document quality by pairwise ranking (Bradley-Terry).

A document's strength is a weighted sum of measures of its text. The weights
are learned from preference pairs (a good document beats a bad one) with the
logistic loss on the difference of the two documents' measures. Groups of
documents are fitted apart and their weights averaged, so that all labelled
documents count. The threshold is the quantile of all their strengths that
matches the share of bad ones.
"""

from __future__ import annotations

import math
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adyield.llm.frames import add_columns, byte_slices, texts_of, written
from adyield.llm.labels import held_out, known_labels

PAIRS = 200_000
GROUP_ROWS = 20_000  # documents fitted together
PENALTY = 1e-3
CUT_SCORE = 0.3  # the score of a document right at the threshold

CLASSES = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n", ".,;:", "!?", "|", "#$%&*~^=+_<>/\\@", "'\"()[]{}-"]
CLASS_OF = np.zeros((256, len(CLASSES) + 1))
for _k, _members in enumerate(CLASSES):
    CLASS_OF[[ord(_c) for _c in _members], _k] = 1
CLASS_OF[CLASS_OF.sum(1) == 0, len(CLASSES)] = 1
MEASURES = len(CLASSES) + 1 + 6


def measures(texts: list[str]) -> np.ndarray:
    """One row per text: shares of character classes and of repeated words, word and text lengths."""
    bytes_seen, words_seen = np.zeros((len(texts), 256)), np.zeros((len(texts), 6))
    for i, text in enumerate(texts):
        codes = np.frombuffer(text.encode(), np.uint8)
        bytes_seen[i] = np.bincount(codes, minlength=256)
        words = text.split()
        n = len(words)
        if n:
            lines = text.split("\n")
            words_seen[i] = (
                math.sqrt(sum(map(eq, words, words[1:])) / n), len(set(words)) / n, len(set(words)) / math.sqrt(n) / 10,
                min(len(codes) / n / 10, 3), math.log1p(n) / 10, len(set(lines)) / len(lines),
            )
    shares = bytes_seen @ CLASS_OF / np.maximum(1, bytes_seen.sum(1, keepdims=True))
    return np.hstack((np.sqrt(shares), words_seen))


class QualityModel(NamedTuple):
    """Weights of the measures and the strength at which a document counts as good."""

    weights: np.ndarray
    threshold: float

    def scores(self, texts: list[str]) -> np.ndarray:
        shift = math.log(CUT_SCORE / (1 - CUT_SCORE))
        return 1 / (1 + np.exp(-np.clip(measures(texts) @ self.weights - self.threshold + shift, -30, 30)))


def fit_pairs(rows: np.ndarray, good: np.ndarray, seed: int = 7) -> np.ndarray | None:
    """Fit the weights on (good, bad) pairs in which every row takes part; None with one kind only."""
    better, worse = np.flatnonzero(good), np.flatnonzero(~good)
    if not len(better) or not len(worse):
        return None
    random = np.random.default_rng(seed)
    pairs = max(PAIRS, len(rows))
    spread = rows.std(0) + 1e-6
    scaled = (rows - rows.mean(0)) / spread
    differences = scaled[random.permutation(np.resize(better, pairs))] - scaled[random.permutation(np.resize(worse, pairs))]
    weights = np.zeros(MEASURES)
    for _ in range(25):  # Newton steps on the penalised loss
        lose = 1 / (1 + np.exp(np.clip(differences @ weights, -30, 30)))
        slope = PENALTY * weights - differences.T @ lose / pairs
        curve = (differences * (lose * (1 - lose))[:, None]).T @ differences / pairs + PENALTY * np.eye(MEASURES)
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights / spread


def labelled_measures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``found`` (the measures) and ``label`` of all documents labelled outside the hold-out fold.

    Texts are measured where they lie; only ids and measures are shuffled to
    the labels. Labels grow with the documents, so they are never broadcast.
    """

    def run(batches):
        for batch in batches:
            for part in byte_slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(list(measures(texts_of(part))), pa.list_(pa.float64()))], names=["doc_id", "found"])

    learnable = docs.select(F.col("doc_id").cast("long"), "text").where(F.col("doc_id").isNotNull() & ~held_out())
    measured = learnable.mapInArrow(run, "doc_id long, found array<double>")
    return measured.join(known_labels(labels, "quality").hint("merge"), "doc_id")


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from all documents labelled in ``labels.quality`` outside the hold-out fold.

    With one kind of label only, every document gets the same verdict.
    """
    rows = written(labelled_measures(docs, labels), "quality-measures")
    n, bad = rows.agg(F.count("*"), F.count_if(F.col("label") == 0)).first()

    def fit(table):
        found = table.column("found").combine_chunks().flatten().to_numpy().reshape(-1, MEASURES)
        order = np.lexsort(found.T)  # the same order in every run
        weights = fit_pairs(found[order], (table.column("label").to_numpy() == 1)[order])
        return pa.table({"weights": pa.array([] if weights is None else [weights], pa.list_(pa.float64()))})

    group = F.pmod(F.xxhash64("doc_id"), F.lit(-(-n // GROUP_ROWS) or 1)).alias("part")
    fitted = rows.select(group, "label", "found").groupBy("part").applyInArrow(fit, "weights array<double>")
    means = fitted.select(F.posexplode("weights")).groupBy("pos").agg(F.avg(F.round("col", 9)).alias("mean")).orderBy("pos").collect()
    if not means:
        return QualityModel(np.zeros(MEASURES), 5.0 if bad else -5.0)
    weights = np.array([r["mean"] for r in means])
    products = F.zip_with("found", F.array(*map(F.lit, weights.tolist())), lambda x, w: x * w)
    strength = F.aggregate(products, F.lit(0.0), lambda total, x: total + x)
    # Rounding bounds the number of different strengths, which are counted.
    return QualityModel(weights, rows.agg(F.percentile(F.round(strength, 4), bad / n)).first()[0])


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``quality_score`` (0 to 1, higher is better; at least ``CUT_SCORE`` counts as good) to every document.

    NULL and empty texts are scored like any other text, by measures that are
    all zero. Repeated rows get equal scores and an empty table stays empty.
    """
    return add_columns(docs, "quality_score double", lambda batch: [model.scores(texts_of(batch))])
