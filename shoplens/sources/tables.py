"""Reading the raw shop tables with declared schemas."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.sources.schemas import RAW_SCHEMAS, SCHEMAS


class SchemaMismatchError(ValueError):
    """A source file lacks a declared column or stores it with another type."""


def table_path(base: str, name: str, fmt: str = "parquet") -> str:
    """Location of table `name` under folder `base`: one `name.<fmt>` file or folder."""
    return f"{base.rstrip('/')}/{name}.{fmt}"


def check_schema(actual: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise SchemaMismatchError unless every declared column exists with its declared type."""
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatchError(f"{name}: " + "; ".join(problems))


def _stored_type(column) -> str:
    """Spark's name for the type of a Parquet column."""
    kind, physical = column.logical_type.type, column.physical_type
    if kind == "DECIMAL":
        return f"decimal({column.precision},{column.scale})"
    if kind == "TIMESTAMP" and "isAdjustedToUTC=false" in str(column.logical_type):
        return "timestamp_ntz"
    if kind == "INT":
        signed = "isSigned=true" in str(column.logical_type)
        width = str(column.logical_type).split("bitWidth=")[1].split(",")[0]
        return {"8": "tinyint", "16": "smallint", "32": "int", "64": "bigint"}[width] if signed else f"unsigned {width}"
    named = {"STRING": "string", "ENUM": "string", "JSON": "string", "DATE": "date", "TIMESTAMP": "timestamp"}
    plain = {"INT32": "int", "INT64": "bigint", "INT96": "timestamp", "BYTE_ARRAY": "binary"}
    return named.get(kind) or plain.get(physical) or physical.lower()


def _footer_problems(batches: Iterator, declared: dict[str, str]) -> Iterator:
    """Compare the footers of a batch of files with the declared types; only mismatches come back."""
    import pyarrow as pa
    import pyarrow.parquet as pq
    from pyarrow import fs

    for batch in batches:
        rows = []
        for file in batch.column(0).to_pylist():
            system, path = fs.FileSystem.from_uri(file)
            with system.open_input_file(path) as source:
                stored = pq.ParquetFile(source).schema
            found = {c.path: _stored_type(c) for c in map(stored.column, range(len(stored)))}
            for name, wanted in declared.items():
                if found.get(name) != wanted:
                    rows.append(f"{file}: column {name} is {found.get(name, 'missing')}, declared {wanted}")
        yield pa.RecordBatch.from_pydict({"problem": pa.array(rows, pa.string())})


# Tables found right, by application and files, so that queries after the first don't check them again.
_CHECKED: set[tuple[str, frozenset[str]]] = set()


def check_files(spark: SparkSession, path: str, declared: T.StructType, name: str) -> None:
    """Raise SchemaMismatchError unless every Parquet file of the table has all declared columns and types.

    Footers are read in tasks. New files are checked whenever the table is read; a file keeps
    its name only with its content.
    """
    files = spark.read.schema(declared).parquet(path).inputFiles()
    key = spark.sparkContext.applicationId, frozenset(files)
    if key in _CHECKED:
        return
    if len(files) == 1:
        check_schema(spark.read.parquet(path).schema, declared, name)
    else:
        wanted = {f.name: f.dataType.simpleString() for f in declared.fields}
        listed = spark.createDataFrame([(f,) for f in files], "file string").repartition(min(len(files), 1000))
        found = listed.mapInArrow(lambda batches: _footer_problems(batches, wanted), "problem string")
        if problems := [r.problem for r in found.orderBy("problem").limit(20).collect()]:
            raise SchemaMismatchError(f"{name}: " + "; ".join(problems))
    _CHECKED.add(key)


def read_table(spark: SparkSession, base: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read table `name`, checked against and projected to its declared schema.

    A single bad Parquet file among good ones makes the read fail. ORC is checked against the
    schema that Spark finds. Text formats are parsed with the declared schema directly.
    """
    declared = SCHEMAS[name]
    path = table_path(base, name, fmt)
    if fmt in ("csv", "json"):
        reader = spark.read.schema(declared)
        df = reader.option("header", True).csv(path) if fmt == "csv" else reader.json(path)
        return df.select(*[f.name for f in declared.fields])
    if fmt == "parquet":
        check_files(spark, path, declared, name)
    else:
        check_schema(spark.read.format(fmt).load(path).schema, declared, name)
    return spark.read.schema(declared).format(fmt).load(path)


def read_tables(
    spark: SparkSession, base: str, names: list[str] | None = None, fmt: str = "parquet"
) -> dict[str, DataFrame]:
    """Read several raw tables (all seven by default); returns them by name."""
    return {n: read_table(spark, base, n, fmt) for n in (names or list(RAW_SCHEMAS))}
