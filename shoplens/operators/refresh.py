"""Keeping a saved table current as rows are delivered, without building it anew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.session import run_dir
from shoplens.sources import versions

DELIVERY = "_delivery"


def newest_rows(rows: DataFrame, keys: list[str], age: str) -> DataFrame:
    """For each key the row with the highest `age`."""
    rest = [c for c in rows.columns if c not in keys and c != age]
    found = rows.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.col(age)).alias("_row"), F.max(age).alias(age))
    return found.select(*keys, "_row.*", age).select(*rows.columns)


def apply_delivery(table: str, delivery: int, rows: DataFrame, key: str, value: Column) -> bool:
    """Add the rows of a numbered delivery to a saved table; False if it was applied before.

    A row replaces the one with the same key, unless that came with a later delivery: so
    deliveries may arrive in any order. `rows` have each key once. `value` tells a row's
    partition, which must never change for a key; only partitions with delivered rows are
    read and written.
    """
    spark = rows.sparkSession
    if versions.is_committed(spark, table, delivery):
        return False
    staged = run_dir(spark, "delivery")
    rows.withColumn(DELIVERY, F.lit(delivery).cast("long")).write.parquet(staged)
    schema = T.StructType([*rows.schema.fields, T.StructField(DELIVERY, T.LongType())])
    delivered = spark.read.schema(schema).parquet(staged)
    # As many names as the table has partitions, such as months.
    parts = [r[0] for r in delivered.select(versions.part_name(value)).distinct().collect()]
    known = versions.read_partitions(spark, table, schema, parts)
    versions.replace_partitions(newest_rows(known.unionByName(delivered), [key], DELIVERY), table, delivery, value)
    return True


def read_refreshed(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The table as the deliveries so far have left it."""
    stored = T.StructType([*schema.fields, T.StructField(DELIVERY, T.LongType())])
    return versions.read_partitions(spark, table, stored).drop(DELIVERY)
