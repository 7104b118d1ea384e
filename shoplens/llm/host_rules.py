"""Quality rules for documents, and verdicts on the hosts that they come from.

A host's failure rate is shrunk towards the rate of all hosts by a beta prior fitted to the
spread between hosts, so a host with few documents is not condemned by them alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import saved
from shoplens.llm.text import WORD

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
# A host whose shrunk failure rate is higher is rejected with all its documents.
MOST_FAILURES = 0.6
SPACES = r"[\x20\x09-\x0D]"


def _with_repeated_words(rows: DataFrame) -> DataFrame:
    """Add n_repeat_words: words in a window of three words that the text has twice or more.

    Windows are sorted by hash, so that equal ones become neighbours. Every step is a column of
    its own, which Spark then computes once a row.
    """
    word = lambda i: F.get("words", i)
    last = F.size("words") - 3
    windows = F.when(last > 0, F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(word(i), word(i + 1), word(i + 2))))
    rows = rows.withColumn("windows", windows)
    place = lambda h, i: F.struct(h.alias("h"), i.alias("i"))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    rows = rows.withColumn("ordered", F.when(repeats, F.sort_array(F.transform("windows", place))))
    pair = lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>"))
    count = F.size("ordered") - 1
    starts = F.flatten(F.zip_with(F.slice("ordered", 1, count), F.slice("ordered", 2, count), pair))
    step = lambda s, i: F.struct(i.alias("last"), (s["n"] + F.least(F.lit(3), i - s["last"])).alias("n"))
    begin = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n"))
    covered = F.aggregate(F.sort_array(F.array_distinct(starts)), begin, step, lambda s: s["n"])
    return rows.withColumn("n_repeat_words", F.when(F.col("ordered").isNull(), 0).otherwise(covered))


def rule_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Per row: id, host, n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words.

    Symbols are #*$%&|<>. A duplicate line has a word and equals an earlier line of the text.
    A null text has no words.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.col(host_col).cast("string").alias("host"), text.alias("body"))
    rows = rows.withColumn("words", F.split(F.trim(F.regexp_replace("body", SPACES + "+", " ")), " "))
    rows = rows.withColumn("words", F.filter("words", lambda w: w != ""))
    rows = rows.withColumn("lines", F.filter(F.split("body", "\n"), lambda line: line.rlike(WORD)))
    measures = [
        F.size("words").alias("n_words"), (F.length("body") - F.regexp_count("body", F.lit(SPACES))).alias("word_chars"),
        F.regexp_count("body", F.lit("[#*$%&|<>]")).alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"), "n_repeat_words",
    ]
    measured = _with_repeated_words(rows).select("id", "host", *measures)
    return measured.select("id", "host", *(F.col(c).cast("long") for c in measured.columns[2:]))


def host_verdicts(failures: DataFrame, most: float = MOST_FAILURES) -> DataFrame:
    """Per host: documents, failed ones, shrunk failure rate and whether the host is kept.

    `failures` has (host, failed) rows. The prior's mean is the failure rate of all documents.
    Its strength follows from how much host rates vary beyond chance: the less, the stronger.
    """
    hosts = failures.groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("failed").cast("long")).alias("k"))
    rate = F.col("k") / F.col("n")
    total = hosts.agg((F.sum("k") / F.sum("n")).alias("mean"), F.sum("n").alias("all"), F.count("*").alias("hosts"))
    spread = hosts.crossJoin(F.broadcast(total)).agg(
        F.first("mean").alias("mean"), (F.sum(F.col("n") * (rate - F.col("mean")) ** 2) / F.first("all")).alias("variance"),
        (F.first("hosts") / F.first("all")).alias("share"),
    )
    chance = F.col("mean") * (1 - F.col("mean"))
    between = F.greatest(F.col("variance") - chance * F.col("share"), F.lit(1e-6))
    prior = spread.select("mean", F.greatest(chance / between - 1, F.lit(1.0)).alias("strength"))
    shrunk = (F.col("k") + F.col("mean") * F.col("strength")) / (F.col("n") + F.col("strength"))
    return hosts.crossJoin(F.broadcast(prior)).select("host", "n", "k", shrunk.alias("failure_rate"), (shrunk <= most).alias("host_kept"))


def apply_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Judge every document by its own measures and by its host's record.

    Returns per input row: id, the measures of `rule_measures`, base_failed (fewer than 50
    words, or more than half of them in repeated windows), the host's shrunk failure_rate, and
    kept: neither the document nor its host fails. Documents without a host form one host.
    """
    measured = rule_measures(docs, id_col, text_col, host_col)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    judged = saved(measured.withColumn("base_failed", failed), "rule-measures")
    hosts = host_verdicts(judged.select("host", F.col("base_failed").alias("failed")))
    hosts = hosts.select(F.col("host").alias("_host"), "failure_rate", "host_kept")
    rows = judged.join(hosts, F.col("host").eqNullSafe(F.col("_host")))
    return rows.select(
        F.col("id").alias(id_col), *judged.columns[2:], "failure_rate", (~F.col("base_failed") & F.col("host_kept")).alias("kept")
    )
