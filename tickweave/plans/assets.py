"""The graph that trading pairs form between assets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count, explode, lit, struct, when

from tickweave.folders import materialize
from tickweave.functions.aggregates import latest
from tickweave.functions.clock import HOUR, date_of, floor_time
from tickweave.functions.keys import all_not_null
from tickweave.functions.numbers import is_positive
from tickweave.operators.chains import find_shortest_paths
from tickweave.operators.components import connected_components
from tickweave.operators.lookup import ROW_COUNT, join_summary

USD_ASSET = "usd"


def _filter_priced_pairs(trades: DataFrame) -> DataFrame:
    return trades.filter((col("base") != col("quote")) & is_positive("price"))


def cross_rate_check(trades: DataFrame) -> DataFrame:
    """Each pair's last rate in an hour beside the rate through every third asset that links the two.

    The third asset must be both a quote of the pair's base and a base of its quote. Candidates come from
    whichever of these two lists is shorter, so a hub such as the dollar is never paired with itself and the
    work stays within m^1.5 for m pairs (Chiba and Nishizeki, 1985).
    """
    rates = (
        _filter_priced_pairs(trades)
        .groupBy(floor_time("ts", HOUR).alias("hour_start"), "base", "quote")
        .agg(latest("price").alias("rate"))
    )
    rates = materialize(rates, "rates")
    as_base, as_quote = (
        struct(lit(role).alias("role"), col(role).alias("asset"))
        for role in ("base", "quote")
    )
    legs = rates.select(
        "hour_start", as_base.alias("end"), col("quote").alias("via"), "rate"
    ).unionByName(
        rates.select(
            "hour_start", as_quote.alias("end"), col("base").alias("via"), "rate"
        )
    )
    # As a table of known size, the counts are broadcast if small, and else the join on a hub can be split.
    leg_counts = materialize(legs.groupBy("hour_start", "end").count(), "leg-counts")
    from_base = col("base_legs") <= col("quote_legs")
    pairs = (
        rates.withColumns({"base_end": as_base, "quote_end": as_quote})
        .join(
            leg_counts.toDF("hour_start", "base_end", "base_legs"),
            ["hour_start", "base_end"],
        )
        .join(
            leg_counts.toDF("hour_start", "quote_end", "quote_legs"),
            ["hour_start", "quote_end"],
        )
        .withColumn("near_end", when(from_base, as_base).otherwise(as_quote))
        .withColumn("far_end", when(from_base, as_quote).otherwise(as_base))
    )
    return (
        pairs.join(
            legs.toDF("hour_start", "near_end", "via", "near_rate"),
            ["hour_start", "near_end"],
        )
        .join(
            legs.toDF("hour_start", "far_end", "via", "far_rate"),
            ["hour_start", "far_end", "via"],
        )
        .select(
            *("hour_start", "base", "via", "quote"),
            col("rate").alias("direct_rate"),
            (col("near_rate") * col("far_rate")).alias("implied_rate"),
        )
        .withColumn("rate_ratio", col("implied_rate") / col("direct_rate"))
    )


def implied_usd_prices(trades: DataFrame) -> DataFrame:
    """Every traded asset's dollar price along its shortest chain of quotes; null if no chain gets there.

    A pair's rate is the price of its last trade. Where an asset has several chains of equal length, it takes
    its most traded pair.
    """
    pairs = _filter_priced_pairs(trades).groupBy(
        col("base").alias("asset"), col("quote").alias("via")
    )
    links = materialize(
        pairs.agg(latest("price").alias("rate"), count("*").alias("weight")), "links"
    )
    assets = links.select(explode(array("asset", "via")).alias("asset")).distinct()
    return assets.join(
        find_shortest_paths(links, USD_ASSET).withColumnRenamed("value", "usd_price"),
        "asset",
        "left",
    )


def convertible_asset_groups(markets: DataFrame) -> DataFrame:
    """Each day's groups of assets that listed markets connect, named after their least member."""
    edges = markets.filter(all_not_null(["base", "quote"])).select(
        date_of("ts"), "base", "quote"
    )
    labelled = connected_components(edges.toDF("graph", "source", "target"))
    members = materialize(
        labelled.toDF("snapshot_date", "asset", "component"), "asset-groups"
    )
    keys = ["snapshot_date", "component"]
    groups = members.groupBy(*keys).agg(
        F.min("asset").alias("group_id"),
        count("*").alias(ROW_COUNT),
        bool_or(col("asset") == USD_ASSET).alias("has_usd"),
    )
    return (
        join_summary(members, groups, keys, "asset")
        .drop("component")
        .withColumnRenamed(ROW_COUNT, "group_size")
    )
