"""Document fingerprints by consistent weighted sampling.

A text's terms are its pairs of neighbouring words, the first and last word also paired with
the text's edge, weighted by how often they occur. For each of SAMPLES samples every term
draws two gamma variates and a uniform one, each from a hash of its own; the term with the smallest derived
value is the sample. Two texts agree on a sample with a probability equal to the generalised
Jaccard similarity of their weights.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm import text as tx

SAMPLES = 64
# Multipliers and offsets of the three draws of each sample.
_SEEDS = np.random.default_rng(5).integers(0, 1 << 32, (3, 2, SAMPLES, 1), dtype=np.uint32) | np.uint32(1)
# Cells of a draw: 33 powers of two in 128 parts each, so that rare small draws are told apart as well.
_FIRST_CELL, _CELLS = 127 << 7, 33 << 7


def _gamma_quantiles() -> tuple[np.ndarray, np.ndarray]:
    """For each cell the gamma variate (shape 2, scale 1) that is exceeded, and that is undercut, with
    the probability of a draw as small."""
    middle = ((np.arange(_FIRST_CELL, _FIRST_CELL + _CELLS, dtype=np.int32) << 16) + (1 << 15)).view(np.float32)
    chance = np.minimum(middle.astype(np.float64) / 2**32, 1 - 1e-9)
    grid = np.geomspace(1e-7, 60, 400_000)
    above = (1 + grid) * np.exp(-grid)
    below = np.where(grid < 1e-3, grid**2 / 2 - grid**3 / 3, 1 - above)
    return np.interp(-chance, -above, grid).astype(np.float32), np.interp(chance, below, grid).astype(np.float32)


_LARGE, _SMALL = _gamma_quantiles()
_LOG_SMALL = np.log(_SMALL)


def _draw(terms: np.ndarray, number: int) -> np.ndarray:
    out = terms * _SEEDS[number, 0] + _SEEDS[number, 1]
    out ^= out >> np.uint32(16)
    out *= np.uint32(0x7FEB352D)
    out ^= out >> np.uint32(15)
    return out


def _cell(draw: np.ndarray) -> np.ndarray:
    return (np.maximum(draw, np.uint32(1)).astype(np.float32).view(np.int32) >> 16) - _FIRST_CELL


def sample(terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The signature (SAMPLES 16-bit values) of distinct term hashes with their weights."""
    short = (terms ^ terms >> np.uint64(32)).astype(np.uint32)
    log_weight = np.log(counts).astype(np.float32)
    best, out = np.full(SAMPLES, np.inf, np.float32), np.zeros(SAMPLES, np.uint16)
    row = np.arange(SAMPLES)
    for at in range(0, len(terms), 2048):
        part = short[at : at + 2048]
        rate = _LARGE[_cell(_draw(part, 0))]
        shift = (_draw(part, 2) >> np.uint32(8)).astype(np.float32) * np.float32(2**-24)
        steps = np.floor(log_weight[at : at + 2048] / rate + shift)
        value = _LOG_SMALL[_cell(_draw(part, 1))] - rate * (steps + 1 - shift)
        first = value.argmin(axis=1)
        chosen = (part[first] * np.uint32(31) + steps[row, first].astype(np.int32).view(np.uint32)) * np.uint32(0x9E3779B1)
        lower = value[row, first] < best
        best = np.where(lower, value[row, first], best)
        out = np.where(lower, (chosen >> np.uint32(16)).astype(np.uint16), out)
    return out


def _fingerprints(texts: pa.Array) -> pa.Array:
    out = []
    for part in tx.chunks(texts):
        found = tx.words(*tx.utf8(part), folding=tx.SAME)
        edged = np.insert(found.hashes, np.repeat(found.first[:-1], 1), np.uint64(1))
        first = found.first + np.arange(len(found.first))
        edged = np.append(edged, np.uint64(1))  # a text's last pair ends at the next text's edge
        pairs = tx.mix(edged[:-1] * np.uint64(3) + edged[1:])
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            out.append(sample(*np.unique(pairs[a:b], return_counts=True)).tobytes().hex())
    return pa.array(out, pa.string())


def _likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    def table(x: pa.Array) -> np.ndarray:
        return np.frombuffer(bytes.fromhex("".join(x.to_pylist())), np.uint16).reshape(-1, SAMPLES)

    return pa.array((table(a) == table(b)).mean(axis=1) if len(a) else [], pa.float64())


def fingerprint(text: Column) -> Column:
    """Hexadecimal fingerprint of each whole text; null counts as empty, equal texts get equal ones."""
    return F.arrow_udf(_fingerprints, "string")(text)


def likeness(a: Column, b: Column) -> Column:
    """Share of samples (0 to 1) on which two fingerprints agree."""
    return F.arrow_udf(_likeness, "double")(a, b)


def with_next(docs: DataFrame, id_col: str, columns: dict[str, str]) -> DataFrame:
    """Add columns of the next row in ascending `id_col`; the first row follows the last.

    `columns` maps new names to existing ones. Rows are dealt into ranges of ids of even
    size, and each range also gets the first row of the range after it. Null ids come first;
    the order of rows with the same id is that of their columns' hash.
    """
    spark = docs.sparkSession
    count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx(id_col, [i / count for i in range(1, count)] or [0.5], 100 * count)).first()[0]
    bounds = np.unique(np.array(cuts or [], np.int64))

    def locate(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, ids.to_numpy(zero_copy_only=False), "left").astype(np.int32))

    lowest = F.coalesce(id_col, F.lit(-(1 << 63)).cast("long"))
    ranged = docs.withColumn("_key", lowest).withColumn("_range", F.arrow_udf(locate, "int")("_key"))
    firsts = sorted(ranged.groupBy("_range").agg(F.min("_key").alias("k")).collect())
    before = [(k, firsts[i - 1][0]) for i, (_, k) in enumerate(firsts)]
    heads = spark.createDataFrame(before, "_key long, _before int")
    placed = ranged.join(F.broadcast(heads), "_key", "left").withColumn("_place", F.explode(F.array_compact(F.array(
        F.struct(F.col("_range").alias("at"), F.lit(False).alias("guest")),
        F.when(F.col("_before").isNotNull(), F.struct(F.col("_before").alias("at"), F.lit(True).alias("guest"))),
    ))))
    dealt = placed.repartitionById(max(len(bounds) + 1, 1), F.col("_place.at"))
    order = Window.partitionBy("_place.at").orderBy("_place.guest", "_key", F.xxhash64(*columns.values()))
    dealt = dealt.withColumns({new: F.lead(old).over(order) for new, old in columns.items()})
    return dealt.where(~F.col("_place.guest")).drop("_key", "_range", "_before", "_place")
