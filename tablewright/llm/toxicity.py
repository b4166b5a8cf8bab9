"""Toxicity scores from a sparse logistic regression over hashed word n-grams.

Features of a text are the hashed words, neighbouring pairs and pairs with one word
between them that occur in it.  FTRL-proximal learning gives each feature its own
learning rate and, by its L1 term, leaves most weights at exactly zero, so the model
that is sent to every task is a short list.

The model is fitted on a bounded sample of labelled rows, about ``sample_rows`` of
either class, in one task.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.texts import map_texts

WORD = re.compile(r"\w+")
#: Features are hashed to this many bits; slot 0 is the intercept.
BITS = 20
REMEMBERED, LONGEST = 300_000, 64
#: Odd multipliers that keep words, pairs and skipping pairs apart.
FIRST, SECOND, SKIP = (np.uint64(x) for x in (
    0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))


class WordHashes(dict):
    """64-bit hashes of words, remembered."""

    def __missing__(self, word: str) -> int:
        value = xxhash.xxh64_intdigest(word)
        if len(word) <= LONGEST:
            if len(self) > REMEMBERED:
                self.clear()
            self[word] = value
        return value


def features(text: str, hashes: WordHashes) -> np.ndarray:
    """The feature slots of a text (with repeats): words, pairs and skipping pairs."""
    words = WORD.findall(text.lower())
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    joined = np.concatenate([h * FIRST, h[:-1] * FIRST + h[1:] * SECOND,
                             h[:-2] * FIRST + h[2:] * SKIP])
    # the highest bits of a product depend on all bits of its factors
    return (joined * FIRST >> np.uint64(64 - BITS)).astype(np.int64)


def fit_ftrl(texts: list[str], labels: list[int], epochs: int, alpha: float, beta: float,
             l1: float, l2: float) -> tuple[np.ndarray, np.ndarray]:
    """FTRL-proximal logistic regression: slots and values of the nonzero weights."""
    hashes = WordHashes()
    rows = [np.append(np.unique(features(t, hashes)), 0) for t in texts]
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)

    def weights(at):
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    for _ in range(epochs):
        for at, label in zip(rows, labels):
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            sigma = (np.sqrt(n[at] + gradient ** 2) - np.sqrt(n[at])) / alpha
            z[at] += gradient - sigma * w
            n[at] += gradient ** 2
    every = weights(slice(None))
    slots = np.flatnonzero(every)
    return slots, every[slots]


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                   text_col: str = "text", label_col: str = "toxic", sample_rows: int = 3000,
                   epochs: int = 5, alpha: float = 1.0, beta: float = 1.0,
                   l1: float = 10.0, l2: float = 0.0, seed: int = 7) -> DataFrame:
    """The nonzero weights (``slot``, ``weight``) learned from labelled documents.

    ``labels`` says 0 or 1 for some ids; NULL labels, ids without a document and NULL
    texts teach nothing.  Without any labelled row the result is empty.
    """
    marked = labels.select(F.col(id_col), F.col(label_col).cast("int").alias("label")) \
        .filter(F.col("label").isin(0, 1)).dropna()
    rows = {r["label"]: r["count"] for r in marked.groupBy("label").count().collect()}
    sample = marked.sampleBy("label", {k: min(1.0, sample_rows / n) for k, n in rows.items()}, seed)
    # the sample has at most about 2 * sample_rows ids, so it may go to every task
    chosen = docs.select(F.col(id_col), F.col(text_col).alias("text")).dropna() \
        .join(F.broadcast(sample), id_col) \
        .select("text", "label", F.xxhash64(F.lit(seed), F.col(id_col)).alias("order"))

    def learn(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["order", "text"])
        slots, values = fit_ftrl(part["text"].tolist(), part["label"].tolist(),
                                 epochs, alpha, beta, l1, l2)
        return pd.DataFrame({"slot": slots, "weight": values})

    return chosen.withColumn("task", F.lit(1)).groupBy("task").applyInPandas(learn, "slot long, weight double")


def score_toxicity(docs: DataFrame, model: DataFrame, id_cols: list[str],
                   text_col: str = "text") -> DataFrame:
    """``id_cols`` and ``score``: the probability that a text is toxic.

    NULL and empty texts get the score of the intercept alone; every text gets 0 where
    nothing was learned.  The model has at most 2**BITS weights.
    """
    learned = [(r["slot"], r["weight"]) for r in model.collect()]
    shared = docs.sparkSession.sparkContext.broadcast(learned)

    def make():
        weights = np.zeros(1 << BITS)
        for slot, weight in shared.value:
            weights[slot] = weight
        hashes = WordHashes()

        def score(text: str | None) -> float:
            if not shared.value:
                return 0.0
            at = features(text or "", hashes)
            at = np.unique(at[weights[at] != 0])
            total = weights[at[at > 0]].sum() + weights[0]
            return float(1 / (1 + np.exp(-np.clip(total, -35, 35))))

        return lambda texts: [pa.array([score(t) for t in texts], pa.float64())]

    return map_texts(docs, text_col, id_cols, "score double", make)
