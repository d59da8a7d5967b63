"""Near-duplicate detection using a chosen-path set similarity join.

Documents are first deduplicated by shingle set. The distinct sets are assigned to nodes of the chosen-path trees,
and sets sharing a node are compared on their full texts, in two stages that avoid materializing all pairs:

1. Near the roots, each set is compared with one pivot and some of the other sets assigned to that pivot. This
   connects most of a duplicate cluster, which further branching could not split, at a cost linear in its size.
2. Sets outside their node's largest component are flagged as ``outsider``. A node with many such sets is split
   further, unless the other trees show that its members keep co-occurring. In the final nodes, each flagged set is
   compared with every other member. If many remain, ``crowds`` first prunes pairs that cannot meet the threshold.

Comparisons run in tiles (pairs of small blocks), so no task has to hold a large group in memory.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tickweave.folders import Workspace, materialize, new_temp_location
from tickweave.functions.aggregates import sum_if
from tickweave.llm.chosen_path import ChosenPathForest
from tickweave.llm.crowds import split_oversized_groups
from tickweave.llm.frames import (
    document_key,
    join_lookup,
    alias_columns,
    semi_join_documents,
    text_or_empty,
    anti_join_documents,
)
from tickweave.llm.shingles import (
    compare_within_tiles,
    shingle_hashes_column,
    minhash_sketch,
)
from tickweave.operators.components import connected_components
from tickweave.operators.lookup import ROW_COUNT, join_summary

# Weight long texts as one member per this many shingles to bound memory use per tile.
_SHINGLES_PER_MEMBER = 4096

# Pool nodes into one comparison group when their member pairs co-occur at least this often on average.
_MIN_COOCCURRENCES_TO_POOL = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    Two documents match if the Jaccard similarity of their ``shingle_words``-word shingles is at least ``percent``
    percent after ASCII lowercasing. ``recall`` is the minimum probability of finding a matching pair. That bound is
    for a pair exactly at the threshold and deep in the trees; typical pairs stop early and have much higher recall.
    ``leaf_size`` is the maximum size of a node that is compared without further branching.
    """

    shingle_words: int = 5
    percent: int = 80
    recall: float = 0.999
    leaf_size: int = 200
    seed: int = 0


def near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the minimum id in the document's connected component, and ``kept`` is true when it equals
    the document's own id. Every match is verified on the full shingle sets, regardless of text length.

    Texts that are null or have no words never match; a text shorter than a shingle counts as one shingle. Duplicate
    rows get identical results. Null ids sort last, so ``component_id`` is null only if all ids in the group are.
    Other columns are ignored, and empty input returns no rows.
    """
    component = col("first.doc_id")
    return _with_group_representatives(docs, config).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per group from ``near_duplicate_groups``, preserving all columns.

    The row with the minimum id is kept, with ties broken by text hash. Rows with the same id and text are
    deduplicated. Texts that are null or have no words each form their own group.
    """
    is_representative = (col("first") == _rank()).alias("leads")
    key_counts = (
        _with_group_representatives(docs, config)
        .groupBy(*document_key(), is_representative)
        .count()
    )
    duplicate_keys = new_temp_location(docs.sparkSession, "copies").save_lookup(
        key_counts.filter("NOT leads OR count > 1")
    )
    unique_docs = anti_join_documents(docs, duplicate_keys)
    repeated_representatives = duplicate_keys.filter("leads")
    if repeated_representatives.isEmpty():
        return unique_docs
    return unique_docs.union(
        semi_join_documents(docs, repeated_representatives).dropDuplicates(
            ["doc_id", "text"]
        )
    )


def _rank() -> Column:
    return struct(col("doc_id").isNull().alias("unnamed"), *document_key())


def _with_group_representatives(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's key, ``n_shingles`` and the sort key of its group's representative (``first``)."""
    docs = docs.select("doc_id", "text")
    with Workspace(docs.sparkSession, "near-duplicates") as workspace:
        sketch = minhash_sketch(
            text_or_empty(), config.shingle_words, config.seed
        ).alias("sketch")
        sketches = workspace.save(
            docs.select(*alias_columns(document_key()), sketch).select(
                *document_key(), "sketch.*"
            )
        )
        non_empty = sketches.filter("n_shingles > 0")
        sets = workspace.save(_distinct_shingle_sets(non_empty))
        edges = _find_similarity_edges(docs, sets, config, workspace)
        grouped = workspace.save(
            _with_component(sets.select("set_id", "digest", "first", "copies"), edges)
        )
        representatives = grouped.groupBy("component").agg(
            F.min("first").alias("first"), count("*").alias(ROW_COUNT)
        )
        digest_lookup = join_summary(
            grouped.drop("first"), representatives, ["component"], "set_id"
        )
        digest_lookup = digest_lookup.select(
            "digest", "first", col("copies").alias(ROW_COUNT)
        )
        columns = [*document_key(), "n_shingles"]
        joined = join_summary(non_empty, digest_lookup, ["digest"], "doc_id").select(
            *columns, "first"
        )
        return materialize(
            joined.union(sketches.filter("n_shingles = 0").select(*columns, _rank())),
            "groups",
        )


def _distinct_shingle_sets(sketches: DataFrame) -> DataFrame:
    sets = sketches.groupBy("digest").agg(
        F.min(_rank()).alias("first"),
        count("*").alias("copies"),
        ceil(first("n_shingles") / _SHINGLES_PER_MEMBER).alias("weight"),
        first("tokens").alias("tokens"),
    )
    return sets.withColumn("set_id", monotonically_increasing_id())


def _find_similarity_edges(
    docs: DataFrame, sets: DataFrame, config: SimilarityConfig, workspace: Workspace
) -> DataFrame:
    """Return (source, target) edges between ``sets`` with the same components as the full similarity graph."""
    leaf_size = config.leaf_size
    forest = ChosenPathForest(config.percent / 100, config.recall, leaf_size)
    nodes = workspace.save(forest.top_nodes(sets))
    candidate_keys = workspace.save_lookup(
        sets.join(nodes, "set_id", "left_semi").select("set_id", "first.*")
    )
    candidate_docs, match_col = join_lookup(
        docs, document_key(), candidate_keys, "inner"
    )
    texts = workspace.save(
        candidate_docs.select(f"{match_col}.set_id", "text").dropDuplicates(["set_id"])
    )

    def compare_groups(groups: DataFrame) -> DataFrame:
        tiles = _build_block_pairs(workspace.save(groups), leaf_size).join(
            texts, "set_id"
        )
        return workspace.save(
            compare_within_tiles(tiles, config.shingle_words, config.percent)
        )

    edges = compare_groups(_group_by_pivot(nodes))
    nodes = workspace.save(_with_component(nodes, edges))
    unresolved = _find_unresolved_nodes(nodes, leaf_size, workspace)
    needs_split = (col("outside_load") > leaf_size) & ~col("pooled")
    if not unresolved.filter(needs_split).isEmpty():
        leaves = forest.final_nodes(
            unresolved.filter(needs_split).select(nodes.columns), sets, workspace
        )
        unresolved = unresolved.filter(~needs_split).unionByName(
            _find_unresolved_nodes(leaves, leaf_size, workspace)
        )
    return edges.union(
        compare_groups(
            _rebalance_groups(
                workspace.save(_group_by_majority(unresolved)), texts, config, workspace
            )
        )
    )


def _with_component(df: DataFrame, edges: DataFrame) -> DataFrame:
    labels = connected_components(edges.withColumn("graph", lit(0)))
    labelled = df.join(
        labels.select(col("node").alias("set_id"), "component"), "set_id", "left"
    )
    return labelled.withColumn("component", coalesce("component", "set_id"))


def _group_by_pivot(nodes: DataFrame) -> DataFrame:
    """Group sets by their most frequent pivot, flagging only the pivot as ``outsider`` in each group."""
    cooccurrences = nodes.groupBy("set_id", "weight", "pivot").count()
    top_pivot = F.min(struct(-col("count"), "pivot"))["pivot"].alias("group")
    members = (
        cooccurrences.groupBy("set_id", "weight")
        .agg(top_pivot)
        .filter("set_id != group")
    )
    pivots = members.select(
        col("group").alias("set_id"), lit(1).alias("weight"), "group"
    ).distinct()
    return members.union(pivots).withColumn("outsider", col("set_id") == col("group"))


def _is_outside_majority() -> Column:
    return col("component") != col("majority")


def _find_unresolved_nodes(
    nodes: DataFrame, leaf_size: int, workspace: Workspace
) -> DataFrame:
    """Return multi-component nodes with the heaviest component (``majority``) and remaining weight (``outside_load``).

    Nodes sharing a majority component are ``pooled`` if few sets fall outside it or the same pairs co-occur often.
    """
    component_weights = nodes.groupBy("node", "component").agg(
        F.sum("weight").alias("part"), count("*").alias(ROW_COUNT)
    )
    majorities = component_weights.groupBy("node").agg(
        F.max(struct("part", "component"))["component"].alias("majority"),
        (F.sum("part") - F.max("part")).alias("outside_load"),
        F.sum(ROW_COUNT).alias(ROW_COUNT),
    )
    unresolved = workspace.save(
        join_summary(
            nodes, majorities.filter("outside_load > 0"), ["node"], "set_id"
        ).drop(ROW_COUNT)
    )

    members = unresolved.groupBy(
        "majority", "component", "set_id", col("weight").cast("double").alias("weight")
    )
    members = members.agg(F.sum("load").alias("meetings"), count("*").alias(ROW_COUNT))
    minority_weight, cooccurrences = (
        sum_if(_is_outside_majority(), value)
        for value in ("weight", col("weight") * col("meetings"))
    )
    should_pool = (minority_weight <= leaf_size) | (
        cooccurrences >= _MIN_COOCCURRENCES_TO_POOL * minority_weight * F.sum("weight")
    )
    pools = members.groupBy("majority").agg(
        should_pool.alias("pooled"), F.sum(ROW_COUNT).alias(ROW_COUNT)
    )
    return join_summary(unresolved, pools, ["majority"], "set_id")


def _group_by_majority(nodes: DataFrame) -> DataFrame:
    """Create one comparison group per node pool, and one per distinct member set among unpooled nodes."""
    group = xxhash64("majority", when(~col("pooled"), col("members"))).alias("group")
    return nodes.groupBy("set_id", "weight", group).agg(
        F.max(_is_outside_majority()).alias("outsider")
    )


def _rebalance_groups(
    groups: DataFrame, texts: DataFrame, config: SimilarityConfig, workspace: Workspace
) -> DataFrame:
    outsider_counts = groups.filter("outsider").groupBy("group").count()
    oversized = workspace.save_lookup(
        outsider_counts.filter(col("count") > config.leaf_size)
    )
    if oversized.isEmpty():
        return groups
    members = groups.join(oversized, "group", "left_semi").join(texts, "set_id")
    members = members.select(
        *groups.columns,
        shingle_hashes_column(col("text"), config.shingle_words).alias("shingles"),
    )
    return groups.join(oversized, "group", "left_anti").unionByName(
        split_oversized_groups(members, config.percent, workspace)
    )


def _build_block_pairs(members: DataFrame, block_size: int) -> DataFrame:
    """Hash-partition each group into ``outsider`` and regular blocks, and pair each outsider block with all others."""

    def count_blocks(condition: Column) -> Column:
        return greatest(
            ceil(F.sum(when(condition, col("weight"))) / block_size), lit(1)
        )

    is_outsider, num_outer, num_inner, own_block, other_block = map(
        col, ["outsider", "outer", "inner", "own", "other"]
    )
    block_counts = members.groupBy("group").agg(
        count_blocks(is_outsider).alias("outer"),
        count_blocks(~is_outsider).alias("inner"),
        count("*").alias(ROW_COUNT),
    )
    set_hash = xxhash64("set_id")
    block_pairs = join_summary(members, block_counts, ["group"], "set_id").select(
        "group",
        "set_id",
        when(is_outsider, pmod(set_hash, num_outer))
        .otherwise(num_outer + pmod(set_hash, num_inner))
        .alias("own"),
        explode(
            sequence(
                lit(0),
                when(is_outsider, num_outer + num_inner).otherwise(num_outer) - 1,
            )
        ).alias("other"),
    )
    tile = xxhash64(
        "group", least(own_block, other_block), greatest(own_block, other_block)
    )
    return block_pairs.filter(own_block != other_block).select(
        tile.alias("tile"), "set_id"
    )
