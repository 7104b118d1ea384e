"""Intermediate tables in the shared folder that `spark.checkpoint.dir` names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoplens.session import run_dir

# Rows that Python workers receive at once. Whole texts and their shingles are large, so the usual
# 10,000 would take hundreds of megabytes in every worker.
BATCH_ROWS = 1000
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as a table of this run and read it back, so later steps survive lost
    executors and do not compute it again."""
    spark = df.sparkSession
    path, usual = run_dir(spark, name), spark.conf.get(_BATCH_SETTING)
    spark.conf.set(_BATCH_SETTING, str(min(BATCH_ROWS, int(usual)) if int(usual) > 0 else BATCH_ROWS))
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_BATCH_SETTING, usual)
    return spark.read.schema(df.schema).parquet(path)
