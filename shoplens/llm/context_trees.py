"""Language-model scores by context-tree weighting over bytes, beside a word-frequency score.

Every byte is eight binary decisions. Each decision has one context tree, whose nodes are the
last 0 to DEPTH bytes of the text. A node's Krichevsky-Trofimov estimate and the product of its
children are weighted half and half, which fixes how much each depth counts in a prediction.
The counts come from the whole training corpus by aggregation, one tree level after the other.
Going down again, each node gets the prediction of its whole path; where training texts have no
deeper node, the deepest estimate takes the remaining weight. That scores every byte context of
the corpus once. Tasks receive the scores of the most frequent ones; a join adds the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm import text as tx
from shoplens.llm.storage import saved

DEPTH = 5
SLOT_BITS = 22  # tasks receive the scores of at most 2 ** SLOT_BITS byte contexts
END = 0xFF  # never occurs in UTF-8: ends a text and fills the context before it
SCAN_BYTES = 1 << 19
HELD, EMITTED = 1 << 21, 1 << 18  # counts that a task keeps, and passes on at once

# Words that tasks receive as a table; the others are looked up by a join.
FREQUENT_WORDS = 1 << 18
END_WORD = 1
SMOOTHING = 0.1


def contexts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each byte and each end of text: DEPTH bytes before it and itself in one integer.

    The second result is the number of entries of each text. A-Z count as a-z and any white
    space as a space.
    """
    data, offsets = tx.utf8(texts)
    sizes = np.diff(offsets)
    places = np.arange(len(data)) + np.repeat(DEPTH * np.arange(1, len(sizes) + 1), sizes)
    padded = np.full(len(data) + DEPTH * (len(sizes) + 1), END, np.uint8)
    padded[places] = np.frombuffer(data.tobytes().translate(tx.LOWER), np.uint8)
    codes = np.zeros(len(padded) - DEPTH, np.uint64)
    for k in range(DEPTH + 1):
        codes = codes << np.uint64(8) | padded[k : len(padded) - DEPTH + k]
    kept = tx.gather_spans(np.arange(len(codes)), offsets[:-1] + DEPTH * np.arange(len(sizes)), sizes + 1)
    return codes[kept], sizes + 1


def _merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    return keys[first], np.add.reduceat(counts, first, axis=0) if len(first) else counts


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of byte contexts (kind 0) and words (kind 1), added up over the texts of a task.

    Batches have the text and whether it is learnt from. `n` counts in the texts to learn from,
    `times` in all; words of the other texts are left out. About HELD counts of each kind are
    kept at a time; a fuller table is passed on.
    """
    held: tuple[list, list] = ([], [])

    def added_up(kind: int, least: int) -> Iterator[pa.RecordBatch]:
        keys, counts = _merged(*(np.concatenate(x) for x in zip(*held[kind])))
        held[kind][:] = [(keys, counts)]
        if len(keys) > least:
            held[kind].clear()
            for i in range(0, len(keys), EMITTED):
                own, n = keys[i : i + EMITTED], counts[i : i + EMITTED]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(own), kind, np.int32)), pa.array(own.view(np.int64)), pa.array(n[:, 0]), pa.array(n[:, 1])],
                    ["kind", "code", "n", "times"],
                )

    def hold(kind: int, keys: np.ndarray, times: np.ndarray, learns: bool) -> None:
        held[kind].append((keys, np.stack([times * learns, times], axis=1)))

    for batch in batches:
        for learns in (True, False):
            for part in tx.chunks(batch.column(0).filter(pc.equal(batch.column(1), learns)), SCAN_BYTES):
                hold(0, *np.unique(contexts(part)[0], return_counts=True), learns)
                if learns:
                    hold(1, *np.unique(tx.words(*tx.utf8(part)).hashes, return_counts=True), learns)
                    hold(1, np.array([END_WORD], np.uint64), np.array([len(part)]), learns)
                for kind in (0, 1):
                    if sum(len(keys) for keys, _ in held[kind]) > HELD:
                        yield from added_up(kind, HELD // 2)
    for kind in (0, 1):
        if held[kind]:
            yield from added_up(kind, 0)


def _log_gamma(x: Column) -> Column:
    """Stirling's series for ln gamma(x), x > 0, after a shift by five."""
    y = x + 5
    series = (y - 0.5) * F.log(y) - y + 0.5 * float(np.log(2 * np.pi)) + 1 / (12 * y) - 1 / (360 * y * y * y)
    return series - F.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4))


def _levels(counts: DataFrame) -> list[DataFrame]:
    """The tree nodes of each depth, deepest first: context, node (the decided bits after a
    leading 1), counts n0 and n1, and weight. The deepest also have times0 and times1.

    Nodes that only other texts reach have no counts and leave the rest of the tree unchanged.
    """
    byte = F.col("code").bitwiseAND(255)
    decisions = F.array(*(
        F.struct(
            F.shiftright(byte.bitwiseOR(256), 8 - k).cast("int").alias("node"),
            F.shiftright(byte, 7 - k).bitwiseAND(1).alias("bit"),
        )
        for k in range(8)
    ))
    rows = counts.select(F.shiftright("code", 8).alias("context"), "n", "times", F.explode(decisions).alias("d"))
    split = lambda c: ((1 - F.col("d.bit")) * F.col(c), F.col("d.bit") * F.col(c))
    (n0, n1), (times0, times1) = split("n"), split("times")
    rows = rows.select(
        "context", "d.node", n0.alias("n0"), n1.alias("n1"), times0.alias("times0"), times1.alias("times1"), F.lit(0.0).alias("log_weighted")
    )
    levels, half = [], float(np.log(2))
    for depth in range(DEPTH, -1, -1):
        n0, n1 = F.col("n0").cast("double"), F.col("n1").cast("double")
        estimate = _log_gamma(n0 + 0.5) + _log_gamma(n1 + 0.5) - _log_gamma(n0 + n1 + 1) - float(np.log(np.pi))
        times = ["times0", "times1"] if depth == DEPTH else []
        level = rows.groupBy("context", "node").agg(
            F.sum("n0").alias("n0"), F.sum("n1").alias("n1"), F.sum("log_weighted").alias("children"), *(F.sum(c).alias(c) for c in times)
        ).withColumn("kt", F.when(n0 + n1 > 0, estimate).otherwise(0.0))
        high = F.greatest("kt", "children")
        both = high + F.log(F.exp(F.col("kt") - high) + F.exp(F.col("children") - high)) - half
        level = level.withColumn("log_weighted", F.col("kt") if depth == DEPTH else both)
        level = saved(level.select(
            "context", "node", "n0", "n1", "log_weighted",
            (F.lit(1.0) if depth == DEPTH else F.exp(F.col("kt") - half - F.col("log_weighted"))).alias("weight"), *times,
        ), f"context-level-{depth}")
        levels.append(level)
        if depth:
            rows = level.withColumn("context", F.col("context").bitwiseAND((1 << 8 * (depth - 1)) - 1))
    return levels


def _predictions(levels: list[DataFrame]) -> DataFrame:
    """The deepest nodes with `one`, the probability that the next bit is 1 by their whole path.

    Every node adds its estimate to the sum of the shorter contexts, by its share of the weight
    that they left. A node without counts predicts what the context before it does.
    """
    nodes = levels[-1].withColumns({"sum": F.lit(0.0), "rest": F.lit(1.0), "shorter_one": F.lit(0.5)})
    for depth in range(DEPTH + 1):
        if depth:
            shorter = nodes.select(F.col("context").alias("shorter"), "node", "sum", "rest", F.col("one").alias("shorter_one"))
            level = levels[DEPTH - depth].withColumn("shorter", F.col("context").bitwiseAND((1 << 8 * (depth - 1)) - 1))
            nodes = level.join(shorter, ["shorter", "node"])
        n, own = F.col("n0") + F.col("n1"), (F.col("n1") + 0.5) / (F.col("n0") + F.col("n1") + 1)
        share = F.col("rest") * F.col("weight")
        nodes = nodes.withColumns({
            "sum": F.col("sum") + share * own, "rest": F.col("rest") - share,
            "one": F.when(n > 0, F.col("sum") + F.col("rest") * own).otherwise(F.col("shorter_one")),
        })
    return nodes.select("context", "node", "one", "times0", "times1")


def _scored_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From contexts with all their nodes: each code that occurs, how often, and the log10
    probability of its last byte, which is the sum over its eight decisions."""
    for batch in batches:
        flat = batch.column(1).flatten()
        node, one, *times = (flat.field(i).to_numpy() for i in range(4))
        row = np.repeat(np.arange(len(batch)), batch.column(1).value_lengths().to_numpy())
        path = np.zeros((len(batch), 512))
        for k in range(8):
            own = node >> k == 1
            at, below = row[own], 2 * node[own]
            path[at, below] = path[at, node[own]] + np.log10(1 - one[own])
            path[at, below + 1] = path[at, node[own]] + np.log10(one[own])
        context = batch.column(0).to_numpy()
        for bit in (0, 1):
            own = (node >= 128) & (times[bit] > 0)
            leaf = 2 * node[own] + bit
            yield pa.RecordBatch.from_arrays(
                [pa.array(context[row[own]] << 8 | leaf & 255), pa.array(times[bit][own]), pa.array(path[row[own], leaf])],
                ["code", "times", "score"],
            )


def _code_scores(counts: DataFrame) -> DataFrame:
    """Every code that occurs: code, times, and score (log10 probability of its last byte)."""
    nodes = _predictions(_levels(counts)).groupBy("context").agg(F.collect_list(F.struct("node", "one", "times0", "times1")).alias("nodes"))
    return saved(nodes.mapInArrow(_scored_codes, "code long, times long, score double"), "context-scores")


class Scores:
    """Codes and their scores, in order of the codes' hashes and with an index on the first bits."""

    def __init__(self, codes: np.ndarray, scores: np.ndarray, bits: int):
        hashes = tx.mix(codes)
        order = np.argsort(hashes)
        self.hashes, self.scores = np.append(hashes[order], ~np.uint64(0)), np.append(scores[order], 0.0)
        self.shift = np.uint64(64 - bits)
        self.first = np.searchsorted(hashes[order], np.arange(1 << bits, dtype=np.uint64) << self.shift).astype(np.int32)

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The score of each code, 0 for an unknown one, and whether it is known."""
        hashes = tx.mix(codes)
        at = self.first[(hashes >> self.shift).astype(np.int64)]
        going = np.flatnonzero(self.hashes[at] < hashes)
        while len(going):
            at[going] += 1
            going = going[self.hashes[at[going]] < hashes[going]]
        known = (self.hashes[at] == hashes) & (at < len(self.hashes) - 1)
        return np.where(known, self.scores[at], 0.0), known


def _frequent(rows: DataFrame, times: str, value: str, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes above the lowest power of two that at most `most` reach, sorted, with their values."""
    size = F.floor(F.log2(times)).cast("int")
    least, room = 64, most
    for power, n in sorted(rows.groupBy(size.alias("p")).count().collect(), reverse=True):
        room -= n
        if room < 0:
            break
        least = power
    found = rows.where(F.col(times) >= F.lit(2.0**least)).select("code", value).toArrow()
    codes, values = found.column(0).to_numpy().view(np.uint64), found.column(1).to_numpy()
    order = np.argsort(codes)
    return codes[order], values[order]


def _lists(values: np.ndarray, text_of: np.ndarray, texts: int) -> pa.Array:
    """The values of each text as a list."""
    offsets = np.concatenate([[0], np.cumsum(np.bincount(text_of, minlength=texts))])
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values.view(np.int64))


def language_model_scores(
    docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Score every text with a model learnt from the rows where `training` holds.

    Returns per row: the id, n_tokens (words and one end), n_known (tokens that training
    texts have), train_tokens, base_score (log10 probability by smoothed token frequencies)
    and score (log10 probability by the context trees, of the text's bytes and its end).
    A-Z count as a-z. A null text is empty and scored for its end alone; with no training
    texts every binary decision has probability 1/2. Other columns are not read. Rows with
    the same id are scored each for itself.
    """
    spark = docs.sparkSession
    own = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("body"), F.coalesce(training, F.lit(False)).alias("learns")
    )
    counts = saved(
        own.select("body", "learns").mapInArrow(_count, "kind int, code long, n long, times long")
        .groupBy("kind", "code").agg(F.sum("n").alias("n"), F.sum("times").alias("times")), "corpus-counts",
    )
    words = counts.where("kind = 1").select("code", "n")
    n, distinct = (x or 0 for x in words.agg(F.sum("n"), F.count("*")).first())
    floor = SMOOTHING / (n + SMOOTHING * (distinct + 1)) if n else 1.0
    code_scores = _code_scores(counts.where("kind = 0"))
    model = spark.sparkContext.broadcast((
        Scores(*_frequent(code_scores, "times", "score", 1 << SLOT_BITS), SLOT_BITS), _frequent(words, "n", "n", FREQUENT_WORDS)
    ))

    def score(texts: pa.Array) -> pa.Array:
        known_codes, (frequent, times) = model.value
        out = []
        for part in tx.chunks(texts, SCAN_BYTES):
            codes, sizes = contexts(part)
            scores, known = known_codes.find(codes)
            found = tx.words(*tx.utf8(part))
            hashes = np.insert(found.hashes, found.first[1:], np.uint64(END_WORD))
            text_of = np.insert(found.text_of(), found.first[1:], np.arange(len(part)))
            at = np.minimum(np.searchsorted(frequent, hashes), max(len(frequent) - 1, 0))
            hit = frequent[at] == hashes if len(frequent) else np.zeros(len(hashes), bool)
            chance = np.log10((times[at[hit]] + SMOOTHING) * (floor / SMOOTHING))
            out.append(pa.StructArray.from_arrays([
                pa.array(np.diff(found.first) + 1),
                pa.array(np.bincount(text_of[hit], minlength=len(part)).astype(np.int64)),
                pa.array(np.bincount(text_of[hit], chance, minlength=len(part))),
                pa.array(np.add.reduceat(scores, np.cumsum(sizes) - sizes)),
                _lists(hashes[~hit], text_of[~hit], len(part)),
                _lists(codes[~known], np.repeat(np.arange(len(part)), sizes)[~known], len(part)),
            ], ["n_tokens", "n_known", "base_score", "score", "rare", "rare_codes"]))
        kind = pa.struct([("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64()), ("rare", pa.list_(pa.int64())), ("rare_codes", pa.list_(pa.int64()))])
        return pa.chunked_array(out, kind).combine_chunks() if out else pa.array([], kind)

    kinds = "n_tokens long, n_known long, base_score double, score double, rare array<long>, rare_codes array<long>"
    scored = saved(own.select(
        F.monotonically_increasing_id().alias("row"), "id", F.arrow_udf(score, kinds)("body").alias("s")
    ).select("row", "id", "s.*"), "text-scores")
    rare = (
        scored.select("row", F.explode("rare").alias("code")).join(words, "code", "left").groupBy("row").agg(
            F.count("n").alias("more_known"),
            F.sum(F.log10((F.coalesce("n", F.lit(0)) + SMOOTHING) * (floor / SMOOTHING))).alias("more"),
        )
    )
    rare_codes = (
        scored.select("row", F.explode("rare_codes").alias("code")).join(code_scores, "code")
        .groupBy("row").agg(F.sum(code_scores["score"]).alias("more_score"))
    )
    return scored.join(rare, "row", "left").join(rare_codes, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"), F.lit(n).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("more", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"),
    )
