"""Streaming alerts for coins whose price has moved by a given percentage since their last alert."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, when

from tickweave import schemas
from tickweave.caching import cached
from tickweave.feeds.prices import parse_price_ticks
from tickweave.folders import Workspace
from tickweave.operators.anchors import ANCHORS_SCHEMA, find_anchor_ticks
from tickweave.settings import SourceSettings
from tickweave.sinks.batches import append_batch
from tickweave.sources.streams import stream_files
from tickweave.streaming.memory import CarriedRows
from tickweave.streaming.ordered import start_in_order
from tickweave.streaming.runner import LiveTable, StreamStorage

ALERTS_SCHEMA = "uuid string, base string, ts timestamp_ntz, price double, anchor_price double, move string, alert_no bigint"


def start_price_alerts(
    prices: SourceSettings, storage: StreamStorage, move_pct: float = 2
) -> LiveTable:
    """Append an alert for each tick that differs from its coin's anchor price by at least ``move_pct`` percent.

    A coin's first tick sets its anchor price, each alert updates it, and anchors never expire. Ticks are processed
    in event-time order, except that late ticks are evaluated against the current anchor when they arrive.
    """
    anchor_state = CarriedRows(storage.progress.folder / "anchors", ANCHORS_SCHEMA)
    move_direction = when(col("price") > col("anchor_price"), "up").otherwise("down")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_anchors = anchor_state.before(batch_id)
        with (
            Workspace(
                batch_df.sparkSession, "anchors", storage.progress.folder
            ) as workspace,
            cached(batch_df),
            cached(
                find_anchor_ticks(batch_df, previous_anchors, move_pct, workspace)
            ) as anchor_ticks,
        ):
            append_batch(
                anchor_ticks.filter(col("alert_no") > 0).withColumn(
                    "move", move_direction
                ),
                storage.table,
                batch_id,
            )
            updated_anchors = (
                previous_anchors.unionByName(
                    anchor_ticks.select(previous_anchors.columns)
                )
                .groupBy("base")
                .agg(
                    max_by("price", "alert_no").alias("price"),
                    F.max("alert_no").alias("alert_no"),
                )
            )
            anchor_state.leave(updated_anchors, batch_id)

    query = start_in_order(_read_ticks, prices, "ts", storage.progress, process_batch)
    return LiveTable(query, lambda: storage.table.read(ALERTS_SCHEMA))


def _read_ticks(spark: SparkSession, prices: SourceSettings) -> DataFrame:
    return parse_price_ticks(stream_files(spark, prices, schemas.PRICES)).select(
        "uuid", "base", "ts", "price"
    )
