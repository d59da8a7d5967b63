"""Serving tables for all live dashboard panels of one coin."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tickweave.concurrency import run_concurrently
from tickweave.folders import Location
from tickweave.functions.clock import timestamp_literal
from tickweave.plans import dashboard
from tickweave.sinks.partitions import overwrite_serving_table


def write_panel_tables(
    trades: DataFrame, prices: DataFrame, coin: str, folder: Location
) -> dict[str, DataFrame]:
    """Overwrite the serving table for each of the coin's seven panels, and return the tables by panel name."""
    panels = {
        "traded_volume": (dashboard.traded_volume, trades),
        "price_change": (dashboard.price_change, prices),
        "price_trend": (dashboard.price_trend, prices),
        "latest_price": (dashboard.latest_price, prices),
        "recent_buys_and_sells": (dashboard.recent_buys_and_sells, trades),
        "buy_sell_split": (dashboard.buy_sell_split, trades),
        "exchange_price_volume_24h": (dashboard.exchange_price_volume, trades),
    }

    def write_panel(name: str) -> DataFrame:
        build_panel, source_df = panels[name]
        return overwrite_serving_table(build_panel(source_df, coin=coin), folder / name)

    return dict(
        zip(
            panels,
            run_concurrently(
                folder.spark, [partial(write_panel, name) for name in panels]
            ),
        )
    )


def get_panel_series(panels: dict[str, DataFrame]) -> DataFrame:
    """Union the series plotted by each panel into (panel, label, ts, value) rows."""
    null_label = lit(None).cast("string")
    null_ts = timestamp_literal(None)
    side_volumes = panels["buy_sell_split"].select(
        *(col(f"{side}_volume").alias(side) for side in ("buy", "sell", "other"))
    )
    series = {
        "volume": panels["traded_volume"].select(null_label, "hour_start", "volume"),
        "change": panels["price_change"].select("uuid", "ts", "change_pct"),
        "trend": panels["price_trend"].select(null_label, "hour_start", "close_price"),
        "latest": panels["latest_price"].select("uuid", "ts", "price"),
        "recent": panels["recent_buys_and_sells"].select("uuid", "ts", "price"),
        "split": side_volumes.unpivot([], None, "side", "volume")
        .filter("volume > 0")
        .select("side", null_ts, "volume"),
        "exchange": panels["exchange_price_volume_24h"].select(
            "exchange", null_ts, "volume"
        ),
    }
    series_dfs = (
        df.select(lit(panel), "*").toDF("panel", "label", "ts", "value")
        for panel, df in series.items()
    )
    return reduce(DataFrame.union, series_dfs)
