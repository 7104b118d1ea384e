"""Bounded samples of labelled documents for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, id_col: str, text_col: str, per_class: int) -> DataFrame:
    """About `per_class` labelled texts of each class (label 0 and 1), chosen by the hash of their id."""
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label).cast("int").alias("label"))
    share = {r[0]: min(1.0, per_class / r[1]) for r in known.groupBy("label").count().collect()}
    pick = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < 1_000_000 * F.when(F.col("label") == 1, share.get(1, 0.0)).otherwise(share.get(0, 0.0))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("body"))
    return texts.join(F.broadcast(known.where(pick)), "id")
