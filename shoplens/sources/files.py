"""File sinks and sources: header CSV export of the sales tables, typed CSV read-back,
and the seven rounded report files with their dashboard-side reader.

CSV is written one file per partition (no single-writer bottleneck for the
wide table) with RFC 4180 quoting, so commas, quotes and line breaks in text
survive; timestamps keep microseconds. Reading parses every value on its own:
a field that does not parse becomes NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.columns import round_half_even

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
DATE_FORMAT = "yyyy-MM-dd"
# Field texts that the report reader treats as missing, besides the empty field.
NULL_TOKENS = ("", "NA", "N/A", "None", "null")

# Header CSV with RFC 4180 quoting. Spark's writer trims spaces around values by
# default; both trims are off so text such as 'shipped ' keeps its spaces.
_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": DATE_FORMAT,
}


def export_table(df: DataFrame, path: str, fmt: str = "csv", partition_by: list[str] | None = None) -> None:
    """Write a table as header CSV (or Parquet) files under `path`; fails if `path` exists."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.options(**_CSV_OPTIONS).csv(path)
    else:
        writer.format(fmt).save(path)


def rows_written(spark: SparkSession, path: str, fmt: str = "csv") -> int:
    """Rows of a written table; for Parquet they come from the file footers."""
    reader = spark.read.options(**_CSV_OPTIONS).option("multiLine", "true") if fmt == "csv" else spark.read
    return reader.format(fmt).load(path).count()


def parse_column(raw: F.Column, data_type: T.DataType) -> F.Column:
    """Parse one text column to `data_type`; unparseable values become NULL."""
    if isinstance(data_type, T.StringType):
        return raw
    if isinstance(data_type, T.TimestampType):
        return F.coalesce(
            F.try_to_timestamp(raw, F.lit(TIMESTAMP_FORMAT)), F.try_to_timestamp(raw)
        )
    if isinstance(data_type, T.DateType):
        return F.try_to_date(raw, DATE_FORMAT) if hasattr(F, "try_to_date") else F.to_date(raw)
    parsed = raw.try_cast(data_type)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return F.when(F.isnan(parsed), F.lit(None).cast(data_type)).otherwise(parsed)
    return parsed


def read_typed_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    null_tokens: tuple[str, ...] = ("",),
    multiline: bool = True,
) -> DataFrame:
    """Read header CSV files by column name and parse each declared column per value.

    Declared columns absent from the files come back as NULL; tokens in
    `null_tokens` read as NULL.
    """
    raw = spark.read.options(**_CSV_OPTIONS).option("multiLine", str(multiline).lower()).option(
        "inferSchema", "false"
    ).csv(path)
    present = set(raw.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            text = F.col(f"`{field.name}`")
            text = F.when(text.isin(*null_tokens), F.lit(None).cast("string")).otherwise(text)
            cols.append(parse_column(text, field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def read_sales_csv(spark: SparkSession, path: str, null_tokens: tuple[str, ...] = ("",)) -> DataFrame:
    """Read an exported wide sales table (header CSV) back with its 38 declared types."""
    from shoplens.sources.schemas import SALES

    return read_typed_csv(spark, path, SALES, null_tokens)


def coerce_timestamps(df: DataFrame, cols: list[str]) -> DataFrame:
    """Parse text columns to timestamps per value (NULL on failure); absent columns are skipped."""
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: parse_column(F.col(c).cast("string"), T.TimestampType()) for c in present})


def coerce_numerics(df: DataFrame, cols: list[str]) -> DataFrame:
    """Parse columns to double per value (NULL on failure, NaN to NULL); absent columns skipped."""
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: parse_column(F.col(c).cast("string"), T.DoubleType()) for c in present})


# Report columns and their decimals when written: money, percent and frequency
# to 2 places, rates to 4, recency to 1; counts and months as they are.
REPORT_COLUMNS: dict[str, dict[str, int | None]] = {
    "revenue_by_month": {
        "order_month": None, "revenue": 2, "orders": None, "users": None,
        "revenue_ma3": 2, "mom_growth_pct": 2,
    },
    "mom_revenue_growth": {
        "order_month": None, "revenue": 2, "orders": None, "users": None,
        "revenue_ma3": 2, "mom_growth_pct": 2,
    },
    "return_rate_by_month": {
        "order_month": None, "return_rate": 4, "returned_items": None, "total_items": None,
        "return_rate_pct": 2,
    },
    "return_rate_by_category": {
        "product_category": None, "return_rate": 4, "total_items": None, "return_rate_pct": 2,
    },
    "return_rate_by_brand": {
        "product_brand": None, "return_rate": 4, "total_items": None, "revenue": 2,
        "return_rate_pct": 2,
    },
    "customer_segment_summary": {
        "segment": None, "customers": None, "avg_revenue_per_user": 2, "total_revenue": 2,
        "avg_return_rate": 4, "avg_frequency": 2, "avg_recency": 1,
    },
    "rfm_summary": {
        "rfm_code": None, "customers": None, "total_revenue": 2, "avg_return_rate": 4,
        "avg_frequency": 2, "avg_recency": 1,
    },
}

# Types the report reader restores, by column name.
REPORT_TYPES: dict[str, T.DataType] = {
    "order_month": T.DateType(), "orders": T.LongType(), "users": T.LongType(),
    "returned_items": T.LongType(), "total_items": T.LongType(), "customers": T.LongType(),
    "product_category": T.StringType(), "product_brand": T.StringType(),
    "segment": T.StringType(), "rfm_code": T.StringType(),
}


def round_report(df: DataFrame, digits: dict[str, int | None]) -> DataFrame:
    """Round report columns half to even and fix their decimals for writing."""
    out = []
    for name in df.columns:
        d = digits.get(name)
        if d is None:
            out.append(F.col(name))
        else:
            out.append(round_half_even(F.col(name).cast("double"), d).cast(T.DecimalType(38, d)).alias(name))
    return df.select(*out)


def write_report(df: DataFrame, path: str, digits: dict[str, int | None], order: list) -> int:
    """Write one small report as a single header CSV file in its stated row order.

    Reports have at most one row per month, group or segment, so one writer
    task is enough; NULL is written as an empty field. Returns the rows written.
    """
    # Rows are sorted by their full values: rounding first would tie rows that differ.
    ordered = df.repartition(1).sortWithinPartitions(*order)
    export_table(round_report(ordered, digits), path)
    return rows_written(df.sparkSession, path)


def read_report(spark: SparkSession, path: str, null_tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Read a report by column name: months to dates, everything else numeric to double,
    text kept as written; missing or unparseable numbers and dates become NULL."""
    # Reports are small, and a name in them may hold a line break. A missing field reads as a
    # character that no name has, which tells it from quoted empty text.
    raw = spark.read.options(**_CSV_OPTIONS).options(
        inferSchema="false", multiLine="true", nullValue="\0"
    ).csv(path)
    cols = []
    for name in raw.columns:
        text = F.col(f"`{name}`")
        data_type = REPORT_TYPES.get(name, T.DoubleType())
        value = text if isinstance(data_type, T.StringType) else parse_column(F.trim(text), data_type)
        missing = text.isNull()
        if not isinstance(data_type, T.StringType):
            missing |= F.trim(text).isin(*null_tokens)
        cols.append(F.when(missing, F.lit(None).cast(data_type)).otherwise(value).alias(name))
    return raw.select(*cols)
