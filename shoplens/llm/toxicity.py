"""Toxicity by logistic regression, trained with FTRL-proximal on hashed word n-grams.

Features are single words, pairs of neighbours and pairs with one word between them, each
present or not. Every coordinate has its own learning rate, and the L1 penalty leaves most
weights at zero, so the model that tasks receive is a small table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm import text as tx
from shoplens.llm.samples import labelled_sample

HASH_BITS = 20
# Labelled rows of each class that the model is fitted on, at most about this many.
SAMPLE_PER_CLASS = 3000
EPOCHS = 4
ALPHA, BETA, L1, L2 = 3.0, 1.0, 6.0, 0.1


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all texts, and the text that each belongs to."""
    found = tx.words(*tx.utf8(texts), folding=tx.LETTERS_AND_DIGITS)
    h, of = found.hashes, found.text_of()
    parts, owners = [h], [of]
    for gap in (1, 2):
        same = of[gap:] == of[:-gap]
        parts.append(tx.mix(h[:-gap] * np.uint64(2 * gap + 1) + h[gap:])[same])
        owners.append(of[gap:][same])
    return (np.concatenate(parts) >> np.uint64(64 - HASH_BITS)).astype(np.int32), np.concatenate(owners)


def _feature_lists(texts: pa.Array) -> pa.Array:
    out = []
    for part in tx.chunks(texts):
        own, of = features(part)
        out += [np.unique(own[of == i]) for i in range(len(part))]
    return pa.array(out, pa.list_(pa.int32()))


def fit(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """FTRL-proximal weights; the last one is the intercept."""
    size = (1 << HASH_BITS) + 1
    z, n, w = (np.zeros(size) for _ in range(3))
    for _ in range(EPOCHS):
        for x, y in zip(rows, labels):
            x = np.append(x, size - 1)
            own, seen = z[x], n[x]
            penalty = np.full(len(x), L1)
            penalty[-1] = 0
            weight = -np.sign(own) * np.maximum(np.abs(own) - penalty, 0) / ((BETA + np.sqrt(seen)) / ALPHA + L2)
            error = 1 / (1 + np.exp(-np.clip(weight.sum(), -30, 30))) - y
            step = (np.sqrt(seen + error * error) - np.sqrt(seen)) / ALPHA
            z[x] = own + error - step * weight
            n[x] = seen + error * error
    penalty = np.full(size, L1)
    penalty[-1] = 0
    return (-np.sign(z) * np.maximum(np.abs(z) - penalty, 0) / ((BETA + np.sqrt(n)) / ALPHA + L2)).astype(np.float32)


def train(
    docs: DataFrame, labels: DataFrame, label: str = "toxic", id_col: str = "doc_id", text_col: str = "text",
    per_class: int = SAMPLE_PER_CLASS,
) -> np.ndarray:
    """Fit the weights on a bounded sample of the labelled rows.

    Labels other than 0 and 1 and labels of unknown documents are ignored. Without any
    labelled row all weights are zero and every score is 1/2.
    """
    sample = labelled_sample(docs, labels, label, id_col, text_col, per_class)
    rows = sample.select(F.xxhash64("id").alias("order"), "label", F.arrow_udf(_feature_lists, "array<int>")("body").alias("x")).toArrow()
    order = np.argsort(rows["order"].to_numpy(), kind="stable")
    lists = [np.asarray(x.values) for x in rows["x"]]
    return fit([lists[i] for i in order], rows["label"].to_numpy()[order])


def toxicity(docs: DataFrame, weights: np.ndarray, text: str = "text") -> Column:
    """Probability (0 to 1) that each whole text is toxic; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(texts: pa.Array) -> pa.Array:
        w, out = shared.value, [np.zeros(0)]
        for part in tx.chunks(texts):
            own, of = features(part)
            hit = w[own] != 0
            pairs = np.unique(of[hit] * np.int64(1 << HASH_BITS) + own[hit])
            sums = np.bincount(pairs >> HASH_BITS, w[pairs & ((1 << HASH_BITS) - 1)], minlength=len(part))
            out.append(1 / (1 + np.exp(-np.clip(sums + w[-1], -30, 30))))
        return pa.array(np.concatenate(out))

    return F.arrow_udf(score, "double")(F.col(text).cast("string"))
