"""Append to and overwrite the partitions of a Parquet table."""

import secrets
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from tickweave.caching import cached
from tickweave.folders import Location
from tickweave.sinks.minutes import MinuteSet, time_partition_columns


def cluster_by_partition(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Rebalance by the partition columns to avoid small files, splitting large partitions across tasks."""
    return rows.hint("rebalance", *partition_by)


def count_rows_per_partition(rows: DataFrame, partition_by: str) -> dict[str, int]:
    """Return row counts by partition directory name. The partition column must hold non-null numbers or dates."""
    return {
        f"{partition_by}={value}": count
        for value, count in rows.groupBy(partition_by).count().collect()
    }


def append_partitioned(
    rows: DataFrame,
    table: Location,
    partition_by: str,
    *sort_by: str,
    cluster: bool = True,
) -> None:
    """Append ``rows`` to a partitioned table. With ``cluster=False``, the caller's Spark partitioning is preserved."""
    # Use a unique attempt ID. With a shared one, this write would also commit files left by a killed write.
    attempt_options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
    writer = (
        (cluster_by_partition(rows, partition_by) if cluster else rows)
        .sortWithinPartitions(partition_by, *sort_by)
        .write
    )
    writer.mode("append").options(**attempt_options).partitionBy(partition_by).parquet(
        table.uri
    )


def append_missing(
    rows: DataFrame, table: Location, key: str, partition_by: str
) -> None:
    """Append the rows whose ``key`` does not already exist in their partition.

    Keys are checked against the target table, so retrying a fully or partially written batch is idempotent.
    Only the key column of the affected partitions is read.
    """
    if not table.exists():
        append_partitioned(rows, table, partition_by)
        return
    with cached(rows):
        existing_keys = table.read(
            rows.select(key).schema, list(count_rows_per_partition(rows, partition_by))
        )
        append_partitioned(
            rows.join(existing_keys, key, "left_anti"), table, partition_by
        )


def append_missing_by_minute(
    rows: DataFrame, table: Location, key: str, time_col: Column, width: timedelta
) -> None:
    """Like ``append_missing``, but read keys only for the affected minutes. Duplicates must agree on ``time_col``."""
    partitioned_rows = rows.withColumns(time_partition_columns(time_col, width))
    if not table.exists():
        append_partitioned(partitioned_rows, table, "period", "minute")
        return
    with cached(partitioned_rows):
        existing_keys = MinuteSet.of(partitioned_rows, width).read(
            table, partitioned_rows.select(key, "minute").schema
        )
        append_partitioned(
            partitioned_rows.join(existing_keys, key, "left_anti"),
            table,
            "period",
            "minute",
        )


def replace_partitions(rows: DataFrame, table: Location, *partition_by: str) -> None:
    """Dynamically overwrite only the partitions present in ``rows``, replacing them once all are written."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(table.uri)


def overwrite_serving_table(rows: DataFrame, table: Location) -> DataFrame:
    """Overwrite a serving table with ``rows`` and return its contents. A failed write preserves the old data."""
    current_partition = table / "edition=current"
    old_files = current_partition.names()
    replace_partitions(rows.withColumn("edition", lit("current")), table, "edition")
    if current_partition.names() == old_files:
        # Dynamic partition overwrite is a no-op for an empty DataFrame, which would leave stale data in place.
        rows.limit(0).write.mode("overwrite").parquet(current_partition.uri)
    return current_partition.read(rows.schema)
