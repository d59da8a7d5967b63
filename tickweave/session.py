"""Spark session setup for the CLI. The library itself works with any session and time zone."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if this introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streams reuse their plans in every micro-batch, and several overflow the default codegen cache of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    name: str = "tickweave", options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Master and resource settings come from ``spark-submit`` or ``options``."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**SESSION_DEFAULTS, **(options or {})})
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial shuffle partition count or the default parallelism, whichever is larger."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", shuffle_partitions
    )
    return max(int(initial_partitions), spark.sparkContext.defaultParallelism)
