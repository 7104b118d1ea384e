"""Mixing sources to target weights along a curriculum.

Sources share the total number of words by weight, but none gives more than three times what
it has. A source's weight may rise or fall during training: its schedule is integrated to the
share of its words due by each moment, and inverting that gives every document its training
position. Sorting by position interleaves the sources as the schedules ask.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.storage import saved
from shoplens.llm.text import WORD
from shoplens.operators.ranking import cumulative_weights

WEIGHTS = [5.0, 2.0, 1.0]
# Relative change of a source's weight from the middle of training to its end.
SLOPES = [0.5, 0.0, -0.5]
MOST_REPEATS = 3
PARTS = 4096


def _cycled(values: list[float], number: Column) -> Column:
    return F.get(F.array(*map(F.lit, values)), F.pmod(number - 1, F.lit(len(values))).cast("int"))


def source_targets(sizes: DataFrame, weights: list[float] = WEIGHTS, slopes: list[float] = SLOPES) -> DataFrame:
    """Words that the mix takes from each source: (source, source_size, target, slope).

    `sizes` has (source, size) rows. Sources are numbered in order, null last, and get the
    weights in turn. Targets add up to all words; what a source cannot give within its limit
    goes to the others by weight. The sources are few, so they are ordered in one window.
    """
    number = Window.orderBy(F.col("source").asc_nulls_last())
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("number", F.row_number().over(number))
    sources = sources.withColumn("weight", _cycled(weights, F.col("number"))).withColumn("most", MOST_REPEATS * F.col("source_size"))
    # Sources reach their limit in the order of limit / weight. `level` is the amount per unit
    # of weight if all before are at their limit; the first that stays below sets it for the rest.
    order = Window.orderBy(F.col("most") / F.col("weight"), "number")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    every = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(before), F.lit(0))) / F.sum("weight").over(after)
    sources = sources.withColumn("level", level)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))
    sources = sources.withColumn("shared", F.first(fits, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    target = F.least(F.col("most").cast("double"), F.col("shared") * F.col("weight"))
    return sources.select("source", "source_size", target.alias("target"), _cycled(slopes, F.col("number")).alias("slope"))


def training_time(share: Column, slope: Column) -> Column:
    """When (0 to 1) a source has given a share of its words, if its weight is 1 + slope * (2t - 1)."""
    rest = 1 - slope
    return F.coalesce(F.try_divide(2 * share, rest + F.sqrt(rest * rest + 4 * slope * share)), F.lit(0.0))


def _positions(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """The plan before sorting: `copies` has (words, position) for each time the row is taken."""
    sizes = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col).cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.monotonically_increasing_id().alias("row"),
    ).withColumn("order", F.xxhash64("id")).withColumn("part", F.pmod("order", F.lit(PARTS)).cast("int"))
    sizes = saved(sizes, "document-sizes")
    parts = sizes.groupBy("source", "part").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    known = source_targets(parts.select("source", F.col("words").alias("size")))
    given = parts.select(F.col("source").alias("s"), F.col("part").alias("p"), "before").join(known, F.col("s").eqNullSafe(F.col("source"))).drop("source")
    rows = sizes.join(given, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p")))
    within = Window.partitionBy("source", "part").orderBy("order", "id", "size", "row").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("start", F.col("before") + F.coalesce(F.sum("size").over(within), F.lit(0)))
    whole = F.round("target").cast("long")

    def copy(turn: int) -> Column:
        start = F.col("start") + turn * F.col("source_size")
        words = F.greatest(F.lit(0), F.least(F.col("size"), whole - start))
        return F.struct(words.alias("words"), training_time(start / F.greatest(whole, F.lit(1)), F.col("slope")).alias("position"))

    copies = F.filter(F.array(*map(copy, range(MOST_REPEATS))), lambda c: c["words"] > 0)
    return rows.select("row", "order", "id", "size", "source", "source_size", "target", copies.alias("copies"))


def mixing_plan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """What the mix takes of each row: id, size (words), source, source_size, target, copies.

    `copies` has (words, position, start) for each time the row is taken, up to three; only the
    last one of a source may be cut, so a source gives its target to the word. All copies are
    sorted by position, which interleaves the sources; `start` is the number of words that the
    mix has before the copy. Rows are taken in the order of their id's hash. A null or empty text
    has no words and is never taken. Rows that repeat an id are taken each for itself. The plan
    is the same in every run.
    """
    known = ["row", "id", "size", "source", "source_size", "target"]
    copies = _positions(docs, id_col, text_col, source_col).select(*known, "order", F.explode_outer("copies").alias("copy"))
    copies = copies.select(*known, "order", F.coalesce("copy.words", F.lit(0)).alias("words"), "copy.position")
    placed = cumulative_weights(copies, [], ["position", "order", "source", "size", "row"], "words")
    copy = F.struct("words", "position", (F.col("_cum_end") - F.col("words")).alias("start"))
    taken = F.array_sort(F.collect_list(F.when(F.col("words") > 0, copy)), lambda a, b: F.signum(a["start"] - b["start"]).cast("int"))
    return placed.groupBy(*known).agg(taken.alias("copies")).drop("row")


def mixed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The documents of the mix in training order, as often as the plan says, always whole.

    Where a source's target falls into a document, that one is taken if the source then ends
    nearer to its target. The columns are those of `docs`. Files and partitions follow the
    training position. Rows that repeat an id are one document; a row without an id is not taken.
    """
    plan = _positions(docs, id_col, text_col, source_col).dropDuplicates(["id"])
    taken = plan.select(F.col("id").alias("_id"), F.col("size").alias("_size"), F.explode("copies").alias("_copy"))
    taken = taken.where(2 * F.col("_copy.words") >= F.col("_size"))
    rows = docs.dropDuplicates([id_col]).join(taken, F.col(id_col) == F.col("_id"))
    return rows.repartitionByRange("_copy.position", "_id").sortWithinPartitions("_copy.position", "_id").select(*docs.columns)
