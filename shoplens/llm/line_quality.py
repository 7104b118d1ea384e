"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. A line's evidence is its own shape and that of the lines before and
after it; a transition weight ties neighbours together. Forward and backward passes give each
line's probability of being good, and the mean over lines, weighted by length, is the
document's quality.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm import text as tx
from shoplens.llm.samples import labelled_sample

# Labelled documents of each class that the model is fitted on, at most about this many.
SAMPLE_PER_CLASS = 1500
STEPS, RATE, PENALTY = 150, 0.1, 1e-3
# Upper limits of the bins into which each measure of a line falls.
BINS = {
    "bytes": [20, 60, 150, 400], "symbols": [0.001, 0.02, 0.06, 0.15], "capitals": [0.001, 0.1, 0.3, 0.6],
    "digits": [0.001, 0.05, 0.2, 0.5], "repeated words": [0.001, 0.1, 0.3, 0.6], "word length": [3, 4.5, 6, 9], "repeats a line": [0.5],
}
WIDTH = 5
_KINDS = np.zeros(256, np.uint8)
_KINDS[list(b"#*$%&|<>!{}[]~^=_\\")] = 1
_KINDS[ord("A") : ord("Z") + 1] = 2
_KINDS[ord("0") : ord("9") + 1] = 3
_KINDS = _KINDS.tobytes()


def _repeats(group: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Whether each value occurred before within its group."""
    _, first = np.unique(tx.mix(value + group.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)
    out = np.ones(len(value), bool)
    out[first] = False
    return out


def line_bins(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bin of every measure of every line, each line's length, and each text's first line."""
    data, offsets = tx.utf8(texts)
    breaks = np.flatnonzero(data == 0x0A) + 1
    starts = np.sort(np.concatenate([offsets[:-1], breaks]), kind="stable")
    first = np.arange(len(offsets)) + np.searchsorted(breaks, offsets, "right")
    first[0] = 0
    ends = np.append(starts[1:], len(data))
    sizes = ends - starts
    kinds = np.frombuffer(data.tobytes().translate(_KINDS), np.uint8)
    share = []
    for kind in (1, 2, 3):
        total = np.concatenate([[0], np.cumsum(kinds == kind)])
        share.append((total[ends] - total[starts]) / np.maximum(sizes, 1))
    found = tx.words(data, offsets)
    line = np.searchsorted(starts, found.starts, "right") - 1
    count = np.bincount(line, minlength=len(starts))
    again = np.bincount(line[_repeats(line, found.hashes)], minlength=len(starts)) / np.maximum(count, 1)
    length = np.bincount(line, found.ends - found.starts, minlength=len(starts)) / np.maximum(count, 1)
    document = np.repeat(np.arange(len(texts)), np.diff(first))
    same = _repeats(document, tx.span_hashes(data, starts, ends)) & (count > 0)
    measures = [sizes, *share, again, length, same]
    bins = [np.searchsorted(limits, m, "right") for limits, m in zip(BINS.values(), measures)]
    return np.stack(bins, axis=1).astype(np.int8), sizes, first


def _columns(bins: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Indices of the weights that apply to each line: its own bins, those before, those after."""
    own = bins + WIDTH * np.arange(bins.shape[1])
    n = WIDTH * bins.shape[1]
    before, after = np.full_like(own, 3 * n, dtype=np.int64), np.full_like(own, 3 * n, dtype=np.int64)
    before[1:], after[:-1] = own[:-1] + n, own[1:] + 2 * n
    before[first[:-1]], after[first[1:] - 1] = 3 * n, 3 * n
    return np.concatenate([own, before, after], axis=1)


def marginals(evidence: np.ndarray, first: np.ndarray, transition: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability of being good, and the summed probabilities of neighbouring pairs.

    `evidence` is the log-odds of good by the line itself, `transition` the 2 x 2 log weights.
    """
    emit = np.stack([1 / (1 + np.exp(np.clip(evidence, -40, 40))), 1 / (1 + np.exp(-np.clip(evidence, -40, 40)))], axis=1)
    move, sizes = np.exp(transition), np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    active = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), "left")
    forward, backward = emit / emit.sum(axis=1, keepdims=True), np.ones_like(emit)
    for t in range(1, len(active)):
        at = first[order[: active[t]]] + t
        step = (forward[at - 1] @ move) * emit[at]
        forward[at] = step / step.sum(axis=1, keepdims=True)
    for t in range(len(active) - 1, 0, -1):
        at = first[order[: active[t]]] + t
        step = (emit[at] * backward[at]) @ move.T
        backward[at - 1] = step / step.sum(axis=1, keepdims=True)
    both = forward * backward
    good = both[:, 1] / both.sum(axis=1)
    inner = np.ones(len(evidence), bool)
    inner[first[:-1]] = False
    at = np.flatnonzero(inner)
    pairs = forward[at - 1][:, :, None] * move * (emit[at] * backward[at])[:, None, :]
    return good, (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)


def fit(bins: np.ndarray, first: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximum-likelihood weights by gradient steps; every line carries its document's label."""
    columns = _columns(bins, first)
    size = 3 * WIDTH * bins.shape[1] + 1
    weights = np.zeros(size + 4)
    wanted = np.repeat(labels, np.diff(first)).astype(float)
    seen = np.zeros((2, 2))
    for label, lines in zip(labels, np.diff(first)):
        seen[label, label] += lines - 1
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        good, pairs = marginals(weights[columns].sum(axis=1), first, weights[size:].reshape(2, 2))
        error = np.repeat(wanted - good, columns.shape[1])
        gradient = np.append(np.bincount(columns.ravel(), error, minlength=size), (seen - pairs).ravel()) / len(wanted)
        gradient[size - 1] = 0
        gradient -= PENALTY * weights
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        weights += RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights[:size], weights[size:].reshape(2, 2)


def train(
    docs: DataFrame, labels: DataFrame, label: str = "quality", id_col: str = "doc_id", text_col: str = "text",
    per_class: int = SAMPLE_PER_CLASS,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the field on a bounded sample of labelled rows; without any, every score is 1/2."""
    def shapes(texts: pa.Array) -> pa.Array:
        out = []
        for part in tx.chunks(texts):
            bins, _, first = line_bins(part)
            out += [bins[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]
        return pa.array(out, pa.binary())

    sample = labelled_sample(docs, labels, label, id_col, text_col, per_class)
    rows = sample.select(F.xxhash64("id").alias("order"), "label", F.arrow_udf(shapes, "binary")("body").alias("x")).toArrow().sort_by("order")
    if not len(rows):
        return np.zeros(3 * WIDTH * len(BINS) + 1), np.zeros((2, 2))
    tables = [np.frombuffer(x.as_py(), np.int8).reshape(-1, len(BINS)) for x in rows["x"]]
    first = np.cumsum([0, *map(len, tables)])
    return fit(np.concatenate(tables), first, rows["label"].to_numpy())


def line_quality(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], text: str = "text") -> Column:
    """Struct of `score` (0 to 1, the document) and `lines` (probability of good for each line).

    A null text counts as empty, which is one empty line.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(texts: pa.Array) -> pa.Array:
        weights, transition = shared.value
        scores, lines, counts = [np.zeros(0)], [np.zeros(0, np.float32)], [np.zeros(1, np.int64)]
        for part in tx.chunks(texts, 1 << 21):
            bins, sizes, first = line_bins(part)
            good, _ = marginals(weights[_columns(bins, first)].sum(axis=1), first, transition)
            share = sizes + 1.0
            scores.append(np.add.reduceat(good * share, first[:-1]) / np.add.reduceat(share, first[:-1]))
            lines.append(good.astype(np.float32))
            counts.append(np.diff(first))
        offsets = np.cumsum(np.concatenate(counts)).astype(np.int32)
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(scores)), pa.ListArray.from_arrays(offsets, np.concatenate(lines))], ["score", "lines"]
        )

    return F.arrow_udf(run, "score double, lines array<float>")(F.col(text).cast("string"))
