"""Saved tables that jobs keep current by replacing some of their partitions, all at once.

Each version is a folder with the partitions that it replaces. It counts from the moment its
commit is written; until then readers see the versions before it. A job that dies half-way does
no harm: run again, it writes its version anew.

    <table>/versions/version=7/part=2024-05-01/...    a partition that version 7 replaces
    <table>/commits/version=7/...                     the list of them

Partitions are few, such as months. A table has one writer at a time and any number of readers.
Folders of replaced partitions stay until someone removes them; nobody lists or reads them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Name of the partition for rows without a partition value.
NONE = "none"


def part_name(value: Column) -> Column:
    """The partition that rows with this value belong to."""
    return F.coalesce(value.cast("string"), F.lit(NONE))


def _commits(spark: SparkSession, table: str) -> DataFrame:
    # An empty first commit, so that a new table can be read as well.
    spark.createDataFrame([], "part string, change long").write.mode("ignore").parquet(f"{table}/commits/version=0")
    return spark.read.schema("part string, change long, version long").parquet(f"{table}/commits")


def is_committed(spark: SparkSession, table: str, change: int) -> bool:
    """Whether a version was written for this change, such as a delivery or a micro-batch."""
    return not _commits(spark, table).where(F.col("change") == change).isEmpty()


def replace_partitions(rows: DataFrame, table: str, change: int | None, value: Column) -> None:
    """Write the table's next version, which replaces the partitions into which `rows` fall by `value`.

    Without rows it replaces nothing. A numbered change that has a version already gets no other.
    """
    spark = rows.sparkSession
    if change is not None and is_committed(spark, table, change):
        return
    version = (_commits(spark, table).agg(F.max("version")).first()[0] or 0) + 1
    folder = f"{table}/versions/version={version}"
    # Rebalancing gives each partition few files, and a large one more than one task.
    named = rows.withColumn("part", part_name(value)).hint("rebalance", "part")
    named.write.mode("overwrite").partitionBy("part").parquet(folder)
    replaced = spark.read.schema("part string").parquet(folder).distinct()
    mark = spark.range(1).select(F.lit(None).cast("string").alias("part"))
    commit = replaced.unionByName(mark).select("part", F.lit(change).cast("long").alias("change"))
    commit.coalesce(1).write.mode("overwrite").parquet(f"{table}/commits/version={version}")


def partition_names(spark: SparkSession, table: str) -> set[str]:
    return {r.part for r in _commits(spark, table).where("part is not null").select("part").distinct().collect()}


def read_partitions(spark: SparkSession, table: str, schema: T.StructType | str, parts: list[str] | None = None) -> DataFrame:
    """The newest version of each partition: of all, or of those that `parts` names."""
    commits = _commits(spark, table).where("part is not null")
    if parts is not None:
        commits = commits.where(F.col("part").isin(parts))
    newest = commits.groupBy("part").agg(F.max("version").alias("version")).collect()
    if not newest:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(f"{table}/versions/version={r.version}/part={r.part}" for r in newest))
