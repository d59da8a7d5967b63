"""Skew-aware join of a per-key summary back to its source rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tickweave.folders import new_temp_location
from tickweave.functions.keys import null_safe_join_condition
from tickweave.limits import MAX_BROADCAST_BYTES
from tickweave.session import get_shuffle_partitions

ROW_COUNT = "row_count"

# Salted keys hash to arbitrary partitions, so several small chunks per task balance the load better than one.
_CHUNKS_PER_TASK = 4


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], row_id: str = "uuid"
) -> DataFrame:
    """Join each row to its key's ``summary`` row, which must include the key's ``row_count``.

    The summary is materialized to measure its size. A small one is broadcast to avoid shuffling ``df``.
    Otherwise each key is salted in proportion to its row count to limit skew.
    The join is null-safe, and rows without a matching summary are dropped.
    """
    location = new_temp_location(df.sparkSession, "summary")
    summary = location.save(summary)
    if location.size_bytes() <= MAX_BROADCAST_BYTES.of(df.sparkSession):
        return _join(df, broadcast(summary), keys)

    num_chunks = _CHUNKS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    num_salts = ceil(
        col(ROW_COUNT) * num_chunks / (summary.agg(F.sum(ROW_COUNT)).first()[0] or 1)
    )
    # Fewer than num_chunks keys can be larger than one chunk, which bounds the size of this broadcast.
    hot_keys = broadcast(
        summary.filter(num_salts > 1).select(*keys, num_salts.alias("_salts"))
    )
    row_salt = pmod(xxhash64(row_id), coalesce("_salts", lit(1)))
    salted_df = _join(df, hot_keys, keys, "left").withColumn("_salt", row_salt)
    salted_summary = summary.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return _join(salted_df, salted_summary, [*keys, "_salt"]).drop("_salt", "_salts")


def _join(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    summary_cols = [f"summary.{name}" for name in summary.columns if name not in keys]
    joined = df.alias("rows").join(
        summary.alias("summary"), null_safe_join_condition("rows", "summary", keys), how
    )
    return joined.select("rows.*", *summary_cols)
