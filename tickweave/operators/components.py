"""Connected components of many separate graphs.

Large graphs are reduced by randomised contraction (Boegeholz, Brand and Todor, "In-database connected
component analysis", 2020), which needs a logarithmic number of iterations regardless of graph diameter.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tickweave.folders import materialize
from tickweave.limits import MAX_LINKS_PER_TASK


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of undirected ``edges`` (graph, source, target), returning (graph, node, component).

    ``component`` is a representative node of the component. Graphs are contracted by joins until each has
    at most ``MAX_LINKS_PER_TASK`` edges; each contracted graph is then labelled in a single task.
    """
    edges = materialize(_deduplicate_edges(edges), "edges")
    contractions = []
    while _max_edge_count(edges) > MAX_LINKS_PER_TASK.of(edges.sparkSession):
        leaders = materialize(_assign_leaders(edges, seed=len(contractions)), "leaders")
        contractions.append(leaders)
        edges = materialize(_contract_edges(edges, leaders), "edges")

    schema = edges.select(
        "graph", col("source").alias("node"), col("target").alias("component")
    ).schema
    labels = edges.groupBy("graph").applyInArrow(_label_small_graph, schema)
    for leaders in reversed(contractions):
        leader_labels = leaders.join(
            labels.withColumnRenamed("node", "leader"), ["graph", "leader"], "left"
        )
        labels = leader_labels.select(
            "graph", "node", coalesce("component", "leader").alias("component")
        )
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = ("source", "target")
    return edges.select(
        "graph", least(*endpoints).alias("source"), greatest(*endpoints).alias("target")
    ).distinct()


def _max_edge_count(edges: DataFrame) -> int:
    return edges.groupBy("graph").count().agg(F.max("count")).first()[0] or 0


def _assign_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node a leader: the node with the lowest seeded hash among itself and its neighbours."""
    source, target = (
        struct(xxhash64(lit(seed), endpoint).alias("lot"), col(endpoint).alias("node"))
        for endpoint in ("source", "target")
    )
    node = explode(array("source", "target")).alias("node")
    candidates = edges.select("graph", node, least(source, target).alias("offer"))
    return candidates.groupBy("graph", "node").agg(
        F.min("offer")["node"].alias("leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, then drop self-loops and duplicate edges."""
    for endpoint in ("source", "target"):
        joined = edges.join(
            leaders.withColumnRenamed("node", endpoint), ["graph", endpoint]
        )
        edges = joined.drop(endpoint).withColumnRenamed("leader", endpoint)
    return _deduplicate_edges(edges.filter(col("source") != col("target")))


def _label_small_graph(edges: pa.Table) -> pa.Table:
    endpoints = pa.concat_arrays(
        [*edges["source"].chunks, *edges["target"].chunks]
    ).dictionary_encode()
    nodes = endpoints.dictionary
    source, target = endpoints.indices.to_numpy().reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[source] != root[target]).any():
        np.minimum.at(
            root,
            np.maximum(root[source], root[target]),
            np.minimum(root[source], root[target]),
        )
        while (root[root] != root).any():
            root = root[root]
    return pa.table(
        {
            "graph": pa.repeat(edges["graph"][0], len(nodes)),
            "node": nodes,
            "component": nodes.take(root),
        }
    )
