"""Shortest conversion paths from every asset to a root asset."""

from collections import defaultdict
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from tickweave.folders import materialize, new_temp_location
from tickweave.functions.aggregates import earliest
from tickweave.limits import MAX_LINKS_PER_TASK

ROUTES_SCHEMA = "asset string, hops int, via string, value double"


def find_shortest_paths(links: DataFrame, root: str) -> DataFrame:
    """Return a ``ROUTES_SCHEMA`` row for each asset that reaches ``root`` over ``links`` (asset, via, rate, weight).

    ``via`` is the first hop of the shortest path, with ties broken by highest weight and then by ascending
    name. ``value`` is the product of the rates along the path.

    Runs a breadth-first search from the root with one join per hop, dropping the links of visited assets.
    The first hops resolve most assets. Once few links remain, a single task finishes the search, so that a
    long tail does not cost a Spark job per hop. That task receives only the visited assets these links point to.
    """
    spark = links.sparkSession
    root_route = spark.sql(
        "SELECT :root AS asset, 0 AS hops, CAST(NULL AS STRING) AS via, 1D AS value",
        {"root": root},
    )
    frontier = root_route
    remaining_links = links.filter(col("asset") != root)
    routes_location = new_temp_location(spark, "routes")
    for hop in count(1):
        if remaining_links.count() <= MAX_LINKS_PER_TASK.of(spark):
            if hop > 1:
                frontier = frontier.join(
                    remaining_links.select(col("via").alias("asset")),
                    "asset",
                    "left_semi",
                )
            cogrouped = remaining_links.groupBy(lit(root)).cogroup(
                frontier.groupBy(lit(root))
            )
            return root_route.union(routes_location.read(ROUTES_SCHEMA)).union(
                cogrouped.applyInArrow(_follow_to_the_end, ROUTES_SCHEMA)
            )
        frontier = (routes_location / f"hop={hop}").save(
            _expand_frontier(remaining_links, frontier)
        )
        if frontier.isEmpty():
            return root_route.union(routes_location.read(ROUTES_SCHEMA))
        remaining_links = materialize(
            remaining_links.join(frontier, "asset", "left_anti"), "open-links"
        )


def _expand_frontier(links: DataFrame, frontier: DataFrame) -> DataFrame:
    route = struct(
        (col("hops") + 1).alias("hops"),
        "via",
        (col("rate") * col("value")).alias("value"),
    )
    return (
        links.join(frontier.select(col("asset").alias("via"), "hops", "value"), "via")
        .groupBy("asset")
        .agg(earliest(route, [-col("weight"), "via"]).alias("route"))
        .select("asset", "route.*")
    )


def _follow_to_the_end(links: pa.Table, frontier: pa.Table) -> pa.Table:
    incoming_links = defaultdict(list)
    for link in links.to_pylist():
        incoming_links[link["via"]].append(link)
    routes = {}
    level = {route["asset"]: route for route in frontier.to_pylist()}
    while level:
        candidates = [
            link
            for via in level
            for link in incoming_links[via]
            if link["asset"] not in routes
        ]
        previous_level, level = level, {}
        for link in sorted(candidates, key=lambda link: (-link["weight"], link["via"])):
            parent = previous_level[link["via"]]
            level.setdefault(
                link["asset"],
                {
                    **link,
                    "hops": parent["hops"] + 1,
                    "value": link["rate"] * parent["value"],
                },
            )
        routes.update(level)
    return pa.Table.from_pylist(list(routes.values()), frontier.schema)
