"""Data-quality checks on the raw tables and the modelled sales table.

Every check is a distributed aggregation whose result is a handful of rows;
checks on several tables are stacked with `unionByName`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.ranking import expand_counts, shuffle_partitions
from shoplens.sources.schemas import FOREIGN_KEYS, PRIMARY_KEYS, RAW_SCHEMAS


def stack(frames: list[DataFrame]) -> DataFrame:
    """UNION ALL of labelled per-table results."""
    return reduce(DataFrame.unionByName, frames)


def table_sizes(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rows, columns) per table; columns counts the declared schema."""
    return stack([
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows",
            F.lit(len(RAW_SCHEMAS[name].fields) if name in RAW_SCHEMAS else len(df.columns))
            .cast("int").alias("columns"),
        )
        for name, df in tables.items()
    ])


def rows_per_key(uses: list[tuple[str, DataFrame, str, int]]) -> DataFrame:
    """(subject, key, rows, least) for the keys in all the given (subject, table, column, weight).

    `rows` adds up the weights of a key's rows and `least` is the smallest, so a key that also
    stands in a table of weight 0 has least 0. Every subject has a row, if only one without a key.
    All keys are dealt over a fixed number of tasks: adaptive execution would merge small
    partitions until a task holds millions of keys. NULL keys stay spread, in several rows.
    """
    subjects = list(dict.fromkeys(subject for subject, *_ in uses))
    types = {df.schema[column].dataType.simpleString() for _, df, column, _ in uses}
    key_type = types.pop() if len(types) == 1 else "string"
    keys = [
        df.select(
            F.lit(subjects.index(subject)).alias("_s"), F.col(column).cast(key_type).alias("key"), F.lit(weight).alias("_w"),
            F.when(F.col(column).isNull(), F.spark_partition_id()).alias("_spread"),
        )
        for subject, df, column, weight in uses
    ]
    none = uses[0][1].sparkSession.range(len(subjects)).select(
        F.col("id").cast("int").alias("_s"), F.lit(None).cast(key_type).alias("key"), F.lit(0).alias("_w"), F.lit(-1).alias("_spread"),
    )
    dealt = stack([*keys, none])
    dealt = dealt.repartition(shuffle_partitions(dealt), "_s", "key", "_spread")
    return dealt.groupBy("_s", "key", "_spread").agg(F.sum("_w").alias("rows"), F.min("_w").alias("least")).select(
        F.get(F.array(*map(F.lit, subjects)), F.col("_s")).alias("subject"), "key", "rows", "least"
    )


def key_profile(tables: dict[str, DataFrame], keys: dict[str, str] = PRIMARY_KEYS) -> DataFrame:
    """(table_name, rows, dup_pk) per table.

    dup_pk = rows - distinct non-NULL keys: each extra copy and each NULL key adds one.
    """
    counted = rows_per_key([(name, df, keys[name], 1) for name, df in tables.items()])
    return counted.groupBy(F.col("subject").alias("table_name")).agg(
        F.sum("rows").alias("rows"), (F.sum("rows") - F.count("key")).alias("dup_pk")
    )


def duplicate_key_counts(tables: dict[str, DataFrame], keys: dict[str, str] = PRIMARY_KEYS) -> DataFrame:
    """(table_name, dup_pk) per table, as in `key_profile`."""
    return key_profile(tables, keys).select("table_name", "dup_pk")


def relation_label(child: str, child_col: str, parent: str, parent_col: str) -> str:
    return f"{child}.{child_col} -> {parent}.{parent_col}"


def orphan_counts(relations: list[tuple[str, DataFrame, str, DataFrame, str]]) -> DataFrame:
    """(relation, orphans) for each (relation, child, child column, parent, parent column).

    An orphan is a child row whose key is NULL or matches no parent key. Only key columns are
    read; children and parents meet in one grouping, so repeated parents change nothing.
    """
    uses = []
    for relation, child, child_col, parent, parent_col in relations:
        parents = parent.where(F.col(parent_col).isNotNull())
        uses += [(relation, child, child_col, 1), (relation, parents, parent_col, 0)]
    lost = F.when(F.col("key").isNull() | (F.col("least") > 0), F.col("rows")).otherwise(F.lit(0))
    return rows_per_key(uses).groupBy(F.col("subject").alias("relation")).agg(F.sum(lost).alias("orphans"))


def orphan_count(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """One-row count of child rows whose key is NULL or matches no parent key."""
    return orphan_counts([("", child, child_col, parent, parent_col)]).select("orphans")


def foreign_key_orphans(
    tables: dict[str, DataFrame], relations: list[tuple[str, str, str, str]] = FOREIGN_KEYS
) -> DataFrame:
    """(relation, orphans) for each foreign key."""
    return orphan_counts([(relation_label(c, cc, p, pc), tables[c], cc, tables[p], pc) for c, cc, p, pc in relations])


def invalid_order_timestamps(orders: DataFrame) -> DataFrame:
    """Orders whose lifecycle runs backwards; a comparison with a NULL side passes."""
    bad = (
        (F.col("shipped_at") < F.col("created_at"))
        | (F.col("delivered_at") < F.col("shipped_at"))
        | (F.col("returned_at") < F.col("created_at"))
    )
    return orders.agg(F.count_if(F.coalesce(bad, F.lit(False))).alias("invalid_orders"))


def price_validity(products: DataFrame) -> DataFrame:
    """Counts of negative cost, negative list price and zero list price."""
    return products.agg(
        F.count_if(F.col("cost") < 0).alias("negative_cost"),
        F.count_if(F.col("retail_price") < 0).alias("negative_retail_price"),
        F.count_if(F.col("retail_price") == 0).alias("zero_retail_price"),
    )


def base_quality_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """All database checks stacked as (check, subject, value); a failure stops nothing."""
    per_table = key_profile(tables).select(
        F.col("table_name").alias("subject"),
        F.explode(F.array(
            F.struct(F.lit("row_count").alias("check"), F.col("rows").cast("long").alias("value")),
            F.struct(F.lit("duplicate_key").alias("check"), F.col("dup_pk").cast("long").alias("value")),
        )).alias("_c"),
    ).select(F.col("_c.check").alias("check"), "subject", F.col("_c.value").alias("value"))
    orphans = foreign_key_orphans(tables).select(
        F.lit("orphan").alias("check"), F.col("relation").alias("subject"),
        F.col("orphans").alias("value"),
    )
    ts = invalid_order_timestamps(tables["shop_orders"]).select(
        F.lit("invalid_order_timestamps").alias("check"), F.lit("shop_orders").alias("subject"),
        F.col("invalid_orders").alias("value"),
    )
    prices = price_validity(tables["products"])
    price_rows = prices.select(
        F.lit("products").alias("subject"),
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("check"), F.col(c).alias("value"))
            for c in ["negative_cost", "negative_retail_price", "zero_retail_price"]
        ])).alias("_c"),
    ).select(F.col("_c.check").alias("check"), "subject", F.col("_c.value").alias("value"))
    return stack([per_table, orphans, ts, price_rows]).withColumn("value", F.col("value").cast("long"))


def grain_reconciliation(fact: DataFrame, wide: DataFrame) -> DataFrame:
    """n_fact and n_sales_view side by side; equal when the joins keep the grain."""
    spark = fact.sparkSession
    return spark.range(1).select(
        fact.agg(F.count(F.lit(1))).scalar().alias("n_fact"),
        wide.agg(F.count(F.lit(1))).scalar().alias("n_sales_view"),
    )


def duplicate_row_count(df: DataFrame) -> DataFrame:
    """Rows minus distinct rows (all columns, NULL equal to NULL), as one row."""
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_k"))
    return copies.agg(F.coalesce(F.sum(F.col("_k") - 1), F.lit(0)).cast("long").alias("duplicate_rows"))


def duplicate_rows(df: DataFrame) -> DataFrame:
    """The surplus copies: a row present k times is returned k - 1 times."""
    copies = df.groupBy(*df.columns).agg((F.count(F.lit(1)) - 1).alias("_surplus"))
    return expand_counts(copies.where(F.col("_surplus") > 0), "_surplus").select(*df.columns)


def missing_values(df: DataFrame) -> DataFrame:
    """NULL count, share and percent per column, worst first (ties by name)."""
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns],
    )
    longer = counts.select(
        "_rows",
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("missing")) for c in df.columns
        ])).alias("_m"),
    )
    share = F.when(F.col("_rows") > 0, F.col("_m.missing") / F.col("_rows")).otherwise(F.lit(0.0))
    return longer.select(
        F.col("_m.column_name").alias("column_name"),
        F.col("_m.missing").cast("long").alias("missing"),
        share.alias("missing_share"),
        (share * 100).alias("missing_pct"),
    ).orderBy(F.desc("missing"), F.asc("column_name"))


def column_kind(data_type: str) -> str:
    """Profiling kind of a Spark type name: text, numeric or other."""
    if data_type == "string":
        return "text"
    if data_type in ("int", "bigint", "double", "float", "smallint", "tinyint") or data_type.startswith(
        "decimal"
    ):
        return "numeric"
    return "other"


def select_by_kind(df: DataFrame, kind: str) -> DataFrame:
    """Columns of one profiling kind ('text', 'numeric' or 'other')."""
    return df.select(*[f.name for f in df.schema.fields if column_kind(f.dataType.simpleString()) == kind])


def column_overview(df: DataFrame) -> DataFrame:
    """Per column: type name, profiling kind, non-NULL count and the table's row count."""
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(c).alias(c) for c in df.columns])
    entries = []
    for f in df.schema.fields:
        type_name = f.dataType.simpleString()
        entries.append(F.struct(
            F.lit(f.name).alias("column_name"), F.lit(type_name).alias("data_type"),
            F.lit(column_kind(type_name)).alias("kind"), F.col(f.name).alias("non_null"),
        ))
    return counts.select("_rows", F.posexplode(F.array(*entries)).alias("_pos", "_e")).select(
        F.col("_e.column_name").alias("column_name"), F.col("_e.data_type").alias("data_type"),
        F.col("_e.kind").alias("kind"), F.col("_e.non_null").cast("long").alias("non_null"),
        F.col("_rows").cast("long").alias("rows"),
    )


def preview(df: DataFrame, order_by: str, n: int = 5) -> DataFrame:
    """The first n rows by `order_by` (NULLs last)."""
    return df.orderBy(F.asc_nulls_last(order_by)).limit(n)


def flag_rates(df: DataFrame, flags=("is_shipped", "is_delivered", "is_returned")) -> DataFrame:
    """Row count and the mean of each fulfilment flag."""
    names = {"is_shipped": "shipped_rate", "is_delivered": "delivered_rate", "is_returned": "returned_rate"}
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.avg(F.col(f).cast("double")).alias(names.get(f, f + "_rate")) for f in flags],
    )


def flag_combinations(df: DataFrame, flags=("is_shipped", "is_delivered", "is_returned"), k: int = 5) -> DataFrame:
    """The k most frequent flag combinations; ties by the flags ascending."""
    return (
        df.groupBy(*flags).agg(F.count(F.lit(1)).alias("items"))
        .orderBy(F.desc("items"), *[F.asc_nulls_first(f) for f in flags])
        .limit(k)
    )


QUARANTINE_REASONS = ["repeated_row", "missing_order", "missing_product", "missing_inventory", "missing_user"]


def quarantine_order_items(
    order_items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    inventory: DataFrame,
    users: DataFrame,
) -> DataFrame:
    """Every item row with `quarantine_reason`, the first failed rule, or NULL when clean.

    Exact copies collapse to one counted row before the lookups; the first copy
    keeps its lookup result and the others become 'repeated_row'. Lookups are
    semi joins against the parents' distinct keys, so repeated parents never
    multiply items.
    """
    cols = order_items.columns
    counted = order_items.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))

    def has_parent(df: DataFrame, col: str, parent: DataFrame, parent_col: str, flag: str) -> DataFrame:
        keys = parent.select(F.col(parent_col).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
        return df.join(keys.withColumn(flag, F.lit(True)), F.col(col) == F.col("_pk"), "left").drop("_pk")

    checked = has_parent(counted, "order_id", orders, "order_id", "_has_order")
    checked = has_parent(checked, "product_id", products, "id", "_has_product")
    checked = has_parent(checked, "inventory_item_id", inventory, "id", "_has_inventory")
    checked = has_parent(checked, "user_id", users, "id", "_has_user")
    first_failure = (
        F.when(F.col("_has_order").isNull(), F.lit("missing_order"))
        .when(F.col("_has_product").isNull(), F.lit("missing_product"))
        .when(F.col("_has_inventory").isNull(), F.lit("missing_inventory"))
        .when(F.col("_has_user").isNull(), F.lit("missing_user"))
    )
    first = checked.select(*cols, first_failure.alias("quarantine_reason"))
    repeats = expand_counts(
        checked.select(*cols, (F.col("_copies") - 1).alias("_n")), "_n"
    ).withColumn("quarantine_reason", F.lit("repeated_row"))
    return first.unionByName(repeats)
