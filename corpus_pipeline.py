"""Prepare a training corpus from raw documents: filter, de-duplicate, clean, mix and tokenize.

Every stage takes (spark, docs, path), where path is the folder that also holds `labels`, and
returns a table with the columns of `docs`; the last returns token ids. `run` applies them in
turn and keeps each result in the shared folder, so a lost executor never repeats a stage.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import toxicity
from shoplens.llm.byte_bpe import encode, read_ranks
from shoplens.llm.mixing import mixed
from shoplens.llm.near_duplicates import near_duplicates
from shoplens.llm.secrets import find_secrets, labelled_strings, masked
from shoplens.llm.secrets import train as train_characters
from shoplens.llm.storage import saved

TOXIC = 0.7


def _measured(docs: DataFrame) -> DataFrame:
    """Bring n_chars, where the table has it, in line with the text."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def drop_toxic(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Drop the documents whose toxicity score reaches 0.7; a text that is null stays."""
    weights = toxicity.train(docs, spark.read.parquet(f"{path.rstrip('/')}/labels.parquet"))
    return docs.where(toxicity.toxicity(docs, weights) < TOXIC)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Keep the document with the smallest id of every group linked at a similarity of 80 % or more."""
    surplus = near_duplicates(docs, percent=80).where("not kept").select("doc_id").distinct()
    return docs.join(surplus, "doc_id", "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Replace secrets in the texts by a mask; other texts stay as they are."""
    found = find_secrets(docs, train_characters(labelled_strings(docs)), base="_base", spans="_spans")
    return _measured(found.withColumn("text", masked(F.col("text"), F.col("_spans"))).select(*docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Take documents as the source weights ask, in training order."""
    return _measured(mixed(docs))


def _place(docs: DataFrame) -> Column:
    """Where a row stands in the files that it was read from; null if it was not read from files."""
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:
        return F.lit(None).cast("string")
    return F.concat_ws(":", "_metadata.file_name", F.lpad(F.col("_metadata.row_index").cast("string"), 12, "0"))


def tokenize(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Token ids of every text, with the document's id and source.

    Training takes the rows in order of `position`, the order in which the mix wrote them.
    """
    ids = docs.select("doc_id", "source", _place(docs).alias("position"), encode(spark, F.col("text"), read_ranks()).alias("ids"))
    return ids.withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's `documents` table."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
