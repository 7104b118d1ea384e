"""Spelling variants: words that differ by one character, each with its most frequent form.

Every word gets an end mark and is written in all its rotations. Turn an edited character to the
end, and words that differ there share all that comes before it, while a word without that
character is that part itself. So in the sorted rotations neighbours stand together, in groups
no larger than the alphabet, and one scan finds each word's most frequent neighbour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.storage import saved

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
END = "$"
MIN_LENGTH, MIN_COUNT = 7, 2
# How many times as frequent a neighbour must be to count as the form that was meant.
RATIO = 10


def letter_runs(text: Column) -> Column:
    """The runs of Latin letters in a text, A-Z in lower case; null has none."""
    lower = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.regexp_extract_all(lower, F.lit(r"[a-zÀ-ÿ]+"), F.lit(0))


def _rotations(words: DataFrame) -> DataFrame:
    """(key, own, whole, shorter): each rotation of a word, and what is left of it without its last letter.

    `own` is (-n, word), so that the smallest is the most frequent. Where a letter is repeated,
    leaving out any of its copies gives the same shorter word; `shorter` marks the last copy.
    """
    word, size = F.col("word"), F.length("word")
    turned = lambda first: lambda k: F.concat(F.substring(word, k + first, size), F.lit(END), F.substring(word, F.lit(1), k))
    letter = lambda k: F.substring(word, k + 1, F.lit(1))
    entry = lambda first, whole, shorter: lambda k: F.struct(
        turned(first)(k).alias("key"), F.lit(whole).alias("whole"), shorter(k).alias("shorter")
    )
    entries = F.concat(
        F.transform(F.sequence(F.lit(0), size), entry(1, True, lambda k: F.lit(False))),
        F.transform(F.sequence(F.lit(0), size - 1), entry(2, False, lambda k: letter(k) != letter(k + 1))),
    )
    return words.select(F.struct((-F.col("n")).alias("n"), "word").alias("own"), F.explode(entries).alias("e")).select("own", "e.*")


def neighbours(words: DataFrame) -> DataFrame:
    """How many of the words differ from each by one inserted, deleted or replaced character.

    `words` has (word, n), each word once and without the end mark. Returns (word, n_near, best),
    where `best` is the neighbour of largest n as (-n, word), ties to the smaller word; words
    without a neighbour are left out.
    """
    group = Window.partitionBy("key")
    ordered = group.orderBy("own").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    edited = F.when(~F.col("whole"), F.col("own"))
    longer = F.when(F.col("shorter"), F.col("own"))
    scanned = _rotations(words).select(
        "own", "whole", "shorter", F.count(edited).over(group).alias("n_edited"), F.count(longer).over(group).alias("n_longer"),
        F.first(edited, ignorenulls=True).over(ordered).alias("first"), F.nth_value(edited, 2, ignoreNulls=True).over(ordered).alias("second"),
        F.first(longer, ignorenulls=True).over(ordered).alias("longest"),
        F.min(F.when(F.col("whole"), F.col("own"))).over(group).alias("left"),
    )
    replaced = F.when(F.col("first") == F.col("own"), F.col("second")).otherwise(F.col("first"))
    left = F.when(F.col("shorter"), F.col("left"))
    found = scanned.select(
        F.col("own.word").alias("word"),
        F.when(F.col("whole"), F.col("n_longer")).otherwise(F.col("n_edited") - 1 + left.isNotNull().cast("long")).alias("near"),
        F.when(F.col("whole"), F.col("longest")).otherwise(F.least(replaced, left)).alias("best"),
    )
    return found.where("near > 0").groupBy("word").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow `form` from every word of (word, form) to the last one: (word, root).

    A form is more frequent than its word, so there are no circles. Each step doubles the part
    of a chain that is followed.
    """
    links = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = saved(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        links = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return links


def spelling_variants(
    words: DataFrame, word_col: str = "word", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, ratio: float = RATIO
) -> DataFrame:
    """Group the spellings of words, given one row per occurrence.

    Words of at least `min_length` characters and `min_count` occurrences take part; null and
    shorter ones are left out, other columns are not read. Returns per word: form (the most frequent word that
    differs by one character, if it occurs `ratio` times as often, else null; ties to the
    smaller word), root (the end of the chain of forms, the word itself without one), n, n_near
    (words that differ by one character) and form_n. An empty table gives an empty result.
    `ratio` must be above 1.
    """
    counted = words.select(F.col(word_col).alias("word")).where(F.length("word") >= min_length)
    counted = saved(counted.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count), "word-counts")
    best = F.when(-F.col("best.n") >= ratio * F.col("n"), F.col("best"))
    known = counted.join(neighbours(counted), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), best["word"].alias("form"), (-best["n"]).alias("form_n")
    )
    known = saved(known, "word-forms")
    return known.join(_roots(known.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
