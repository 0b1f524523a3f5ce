"""Toxicity scores that see through disguised words.

Disguises (digits for letters, stretched letters, letters set apart) are read
as the output of a noisy channel: every word is a lattice of what each
character may stand for, and the Viterbi path under a character model of the
corpus restores it; between letters set apart it finds the word breaks. The restored words are then weighed by how often labelled
toxic documents use them or words that begin alike.
"""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adyield.llm.frames import add_columns, byte_slices, returning_memory, texts_of
from adyield.llm.labels import MAX_TRAINING_ROWS, training_rows

# What a character may stand for besides itself.
STANDS_FOR = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "£": "l"}
SPACED = re.compile(r"(?<!\S)(?:[\w@$!|+€£][ .*_-]){3,}[\w@$!|+€£](?=[^\w\s]{0,20}(?:\s|$))")
DOUBLED = re.compile(r"(.)\1")
STRETCHED = re.compile(r"(.)\1\1")
DECORATION = re.compile(r"([^\w\s])\1+")
EDGES = re.compile(r"^[^\w@$!|+€£]+|(?<![^\w@$])[^\w@$]+$")

# Letters of the character model: 0 is any other character, the rest are lower-case Latin letters.
LETTERS = np.zeros(256, np.int64)
LETTERS[[*range(97, 123), *range(0xDF, 0xF7), *range(0xF8, 0x100)]] = np.arange(1, 59)
N = 59

PRIOR_DOCS = 20.0  # a word's rate starts as if it had been seen in so many average documents
TOP = 3


def _codes(text: str) -> np.ndarray:
    return LETTERS[np.frombuffer(text.encode("latin-1", "replace"), np.uint8)]


def letter_counts(docs: DataFrame) -> np.ndarray:
    """How often each three letters follow one another in all texts, as an N x N x N array."""

    def run(batches):
        total = np.zeros(N**3, np.int64)
        for batch in batches:
            for rows in byte_slices(batch, "text"):
                codes = _codes("  ".join(texts_of(rows)).lower())
                if len(codes) > 2:
                    total += np.bincount((codes[:-2] * N + codes[1:-1]) * N + codes[2:], minlength=N**3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["code", "n"])

    found = docs.select("text").mapInArrow(returning_memory(run), "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(N**3)
    counts[found.column("code").to_numpy()] = found.column("n").to_numpy()
    return counts.reshape(N, N, N)


def letter_model(counts: np.ndarray) -> np.ndarray:
    """Log-probability of a letter after two others, backed off to one."""
    pairs = counts.sum(0)
    after_one = (pairs + 0.5) / (pairs.sum(1, keepdims=True) + 0.5 * N)
    return np.log((counts + 5 * after_one) / (counts.sum(2, keepdims=True) + 5)).astype(np.float32)


def _readings(character: str, length: int) -> list[tuple[str, float]]:
    """What a run of one character may stand for, with the channel's log-probabilities."""
    if character.isalpha():
        if length < 3:
            return [(character * length, 0.0), (character, -4.0)][:length]
        return [(character, -1.0), (character * 2, -1.5)]
    letters = [(letter, -2.0) for letter in STANDS_FOR.get(character, "")]
    return [*letters, ("", -5.0 if letters else -1.0)]


def _with_likely_doubles(word: str, model: list) -> str:
    """A word of letters, each at most doubled, where every double letter is kept or read as single.

    Each choice changes the letter triples around its own double letter only,
    so the best choices one by one are the likeliest path of the whole word.
    """
    codes = [0, *_codes(word).tolist(), 0]
    kept, done = [], 0
    for double in DOUBLED.finditer(word):
        at = double.start()
        before, letter, after = codes[at], codes[at + 1], codes[at + 3]
        if model[before][letter][after] - 4.0 > model[before][letter][letter] + model[letter][letter][after]:
            kept.append(word[done : at + 1])
            done = at + 2
    return "".join(kept) + word[done:]


def restore(word: str, model: list) -> str:
    """The likeliest plain spelling of a lower-case word; letters only, none doubled, stay as they are.

    In a run of characters set apart by blanks, each gap is a word break or
    nothing. ``model`` is the character model as nested lists.
    """
    spaced = " " in word
    if not spaced and word.isalpha():
        if not DOUBLED.search(word):
            return word
        if not STRETCHED.search(word):
            return _with_likely_doubles(word, model)
    if not any(c.isalpha() for c in word):
        return ""
    paths = {(0, 0): (0.0, None)}  # score and the letters so far, last ones first
    for character, run in groupby(word.replace(" ", "")):
        reached: dict[tuple[int, int], tuple[float, tuple | None]] = {}
        length = len(list(run))
        readings = _readings(character, length)
        if spaced:
            if character.isalpha() and length == 2:
                readings.append((f"{character} {character}", 0.0))
            readings += [(f" {letters}", cost) for letters, cost in readings if letters]
        for letters, cost in readings:
            codes = _codes(letters).tolist()
            for (a, b), (score, text) in paths.items():
                score += cost
                for c in codes:
                    score += model[a][b][c]
                    a, b = b, c
                if (a, b) not in reached or score > reached[a, b][0]:
                    reached[a, b] = score, (text, letters)
        paths = reached
    text = max(((score + model[a][b][0], text) for (a, b), (score, text) in paths.items()), key=lambda path: path[0])[1]
    found = []
    while text:
        text, letters = text
        found.append(letters)
    return "".join(reversed(found)).strip()


def words_of(text: str) -> set[str]:
    """The distinct words of a text, lower-cased and without decoration, and its runs of characters set apart."""
    text = text.lower()
    words = {" ".join(m[::2]) for m in SPACED.findall(text)}
    if DECORATION.search(text):
        text = DECORATION.sub("", text)
    words.update(text.split())
    return words


def features(plain: str) -> list[str]:
    """Each restored word itself and its first 4, 5 and 6 letters."""
    return [x for word in plain.split() for x in (word, *(f"{k}{word[:k]}" for k in (4, 5, 6) if len(word) >= k))]


class ToxicityModel(NamedTuple):
    """The character model, the log-odds of features above the base and the weights of a document's strongest words."""

    letters: np.ndarray
    odds: dict[str, float]
    base: float
    weights: np.ndarray


class _Words(dict):
    """Evidence of each word, worked out once as long as the word keeps occurring.

    A full store is set aside and a new one begun, which takes over what is
    looked up again; what is not goes with the next change.
    """

    MOST = 100_000

    def __init__(self, letters: np.ndarray, evidence):
        super().__init__()
        self.letters, self.evidence, self.older = letters.tolist(), evidence, {}

    def __missing__(self, word: str):
        if len(self) >= self.MOST:
            self.older = dict(self)
            self.clear()
        found = self.older.get(word)
        if found is None:
            found = self.evidence(restore(EDGES.sub("", word), self.letters))
        self[word] = found
        return found


def _strongest(values, base: float) -> list[float]:
    top = heapq.nlargest(TOP, values)
    return [max(v, base) for v in top] + [base] * (TOP - len(top))


def _log_odds(rate):
    return np.log(rate / (1 - rate))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Learn the character model from all texts, and the word weights from about ``max_rows`` labelled ones.

    ``labels.toxic`` outside the hold-out fold is used. Without any labelled
    document, or with one kind only, every document scores about that share.
    """
    spark = docs.sparkSession
    letters = letter_model(letter_counts(docs))
    shipped = spark.sparkContext.broadcast(letters)
    sample = training_rows(docs, labels, "toxic", max_rows)

    def count(batches):
        words, total = _Words(shipped.value, features), (Counter(), Counter())
        for batch in batches:
            for text, label in zip(texts_of(batch), batch.column("label").to_pylist()):
                total[label].update(set().union(*map(words.__getitem__, words_of(text))))
                total[label][None] += 1  # all documents
        for label in (0, 1):
            n = pa.array(total[label].values(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(total[label], pa.string()), pa.array([label] * len(n), pa.int64()), n], names=["feature", "label", "n"])

    both = [F.sum(F.when(F.col("label") == label, F.col("n")).otherwise(0)).alias(name) for label, name in enumerate(("clean", "toxic"))]
    # What no toxic document holds never rises above the base.
    counted = sample.mapInArrow(returning_memory(count), "feature string, label long, n long").groupBy("feature").agg(*both).where("toxic > 0 OR feature IS NULL").toArrow()
    names = counted.column("feature").to_pylist()
    seen = np.array([counted.column(c).to_numpy() for c in ("clean", "toxic")], float)
    clean, toxic = seen[:, names.index(None)] if None in names else (0, 0)
    share = (toxic + 0.5) / (clean + toxic + 1)
    base = float(_log_odds(share))

    def odds_without(own_clean: int, own_toxic: int) -> list[float]:
        own = np.maximum(seen - [[own_clean], [own_toxic]], 0)
        return _log_odds((own[1] + PRIOR_DOCS * share) / (own.sum(0) + PRIOR_DOCS)).tolist()

    others = spark.sparkContext.broadcast(dict(zip(names, zip(odds_without(1, 0), odds_without(0, 1)))))

    def weigh(batches):
        """Each sample document's strongest words, judged by the other documents."""
        words, odds, unseen = _Words(shipped.value, features), others.value, (base, base)
        for batch in batches:
            rows = []
            labels_here = batch.column("label").to_pylist()
            for text, label in zip(texts_of(batch), labels_here):
                each = (max((odds.get(x, unseen)[label] for x in words[w]), default=base) for w in words_of(text))
                rows.append(_strongest(each, base))
            yield pa.RecordBatch.from_arrays([pa.array(labels_here, pa.int64()), pa.array(rows, pa.list_(pa.float64()))], names=["label", "top"])

    weighed = sample.mapInArrow(returning_memory(weigh), "label long, top array<double>").toArrow()
    tops = np.array(weighed.column("top").to_pylist(), float).reshape(-1, TOP)
    weights = _fit_logistic(np.hstack((np.ones((len(tops), 1)), tops - base)), weighed.column("label").to_numpy(), base)
    odds = {x: v for x, v in zip(names, odds_without(0, 0)) if x is not None and v > base}
    return ToxicityModel(letters, odds, base, weights)


def _fit_logistic(rows: np.ndarray, labels: np.ndarray, base: float) -> np.ndarray:
    """Penalised logistic regression by Newton steps; starts from the share of label 1.

    A step is halved until it improves the fit enough. Whole steps, or steps cut
    to a fixed length, can go to and fro for ever where words part the labels well.
    """
    weights = np.zeros(rows.shape[1])
    weights[0] = base
    if len(set(labels.tolist())) < 2:
        return weights
    penalty = np.diag([0.0, *[0.1] * (rows.shape[1] - 1)])

    def loss(w: np.ndarray) -> float:
        total = rows @ w
        return float((np.logaddexp(0, total) - labels * total).sum() + w @ penalty @ w / 2)

    for _ in range(100):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (chance - labels) + penalty @ weights
        curve = (rows * (chance * (1 - chance))[:, None]).T @ rows + penalty + 1e-6 * np.eye(len(weights))
        step, now = np.linalg.solve(curve, slope), loss(weights)
        while loss(weights - step) > now - 1e-4 * (slope @ step) and np.abs(step).max() >= 1e-6:
            step = step / 2
        if np.abs(step).max() < 1e-6:
            break
        weights -= step
    return weights


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity`` (0 to 1) to every document, from its whole text.

    NULL and empty texts get the score of a text without any telling word.
    Repeated rows get equal scores and an empty table stays empty.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)
    stores: list[_Words] = []  # every task has a copy of its own, which goes with the task

    def compute(batch):
        fitted = shipped.value
        if not stores:
            stores.append(_Words(fitted.letters, lambda w: max((fitted.odds.get(x, fitted.base) for x in features(w)), default=fitted.base)))
        words = stores[0]
        scores = []
        for text in texts_of(batch):
            top = _strongest(map(words.__getitem__, words_of(text)), fitted.base)
            total = fitted.weights[0] + sum(w * (v - fitted.base) for w, v in zip(fitted.weights[1:], top))
            scores.append(1 / (1 + math.exp(-max(-30.0, min(30.0, total)))))
        return [scores]

    return add_columns(docs, "toxicity double", compute)
