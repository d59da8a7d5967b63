"""DataFrame helpers shared by the corpus operators. None of them runs Python on the executors."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)

from tickweave.folders import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def document_key() -> dict[str, Column]:
    """Return a composite key that identifies documents without their full text, even with null or duplicate IDs."""
    return {"doc_id": col("doc_id"), "text_hash": xxhash64(text_or_empty())}


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it at each use in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand an expensive struct expression into top-level columns, overwriting any with the same names.

    The struct goes through ``explode`` so that a downstream filter on one field does not recompute it.
    """
    name = unique_column_name(df, "fields")
    exploded = df.withColumn(name, explode(array(struct_col)))
    return exploded.withColumns(
        {field: col(name)[field] for field in exploded.schema[name].dataType.names}
    ).drop(name)


def join_lookup(
    docs: DataFrame, join_keys: Mapping[str, Column], lookup: DataFrame, how: str
) -> tuple[DataFrame, str]:
    """Null-safe join ``docs`` to ``lookup``. ``join_keys`` maps lookup column names to expressions on ``docs``.

    Returns the joined DataFrame and the name of the struct column holding the lookup row, chosen to avoid collisions.
    """
    name = unique_column_name(docs, "found")
    lookup_structs = lookup.select(struct(*lookup.columns).alias(name))
    return (
        docs.join(
            lookup_structs,
            [expr.eqNullSafe(col(name)[key]) for key, expr in join_keys.items()],
            how,
        ),
        name,
    )


def semi_join_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows whose ``document_key`` is in ``keys``."""
    return join_lookup(docs, document_key(), keys, "left_semi")[0]


def anti_join_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows whose ``document_key`` is not in ``keys``."""
    return join_lookup(docs, document_key(), keys, "left_anti")[0]


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Column, amount: Column, name: str
) -> DataFrame:
    """Add the sum of ``amount`` over all preceding rows, without moving the data to a single partition."""
    partitioned = materialize(
        df.repartitionByRange(order_by).withColumn("_range", spark_partition_id()),
        "ranges",
    )
    totals = partitioned.groupBy("_range").agg(F.sum(amount).alias("_total"))
    # There is one row per partition, so both this global window and the broadcast stay small.
    offsets = totals.select(
        "_range",
        (F.sum("_total").over(Window.orderBy("_range")) - totals["_total"]).alias(name),
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = partitioned.join(broadcast(offsets), "_range")
    return joined.withColumn(
        name, col(name) + F.sum(amount).over(running_window) - amount
    ).drop("_range")
