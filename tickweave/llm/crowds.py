"""Prefix filtering to split oversized groups of similar but mostly non-matching sets without losing any matches.

Templated documents and heavily edited copies stay in the same node at any tree depth. Their common content is the
group's *core*, approximated by the union of a few members' shingles. With each set's core shingles ordered last, two
matching sets either share a non-core shingle in their prefixes (Chaudhuri, Ganti and Kaushik, 2006), or overlap only
within the core, which can meet the similarity threshold only if they have few non-core shingles.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    bit_xor,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    row_number,
    xxhash64,
)

from tickweave.folders import Workspace
from tickweave.operators.lookup import ROW_COUNT, join_summary

_CORE_MEMBERS = 8
_MEMBER_COLUMNS = ["set_id", "weight", "outsider"]


def split_oversized_groups(
    groups: DataFrame, threshold_pct: int, workspace: Workspace
) -> DataFrame:
    """Split ``groups`` (group, set_id, weight, outsider, shingles) into smaller ones. Shingles must be consistently ordered.

    If an ``outsider`` and another member of its group have a Jaccard similarity of at least ``threshold_pct`` percent,
    at least one output group contains both.
    """
    profiles = workspace.save(
        _build_member_profiles(workspace.save(groups), threshold_pct)
    )
    return _group_by_non_core_shingle(profiles).unionByName(
        _filter_by_core_overlap(profiles, threshold_pct)
    )


def _build_member_profiles(groups: DataFrame, threshold_pct: int) -> DataFrame:
    """Compute each member's ``size``, its non-core shingle count (``own``) and the ``prefix`` of its non-core shingles."""
    member_rank = row_number().over(
        Window.partitionBy("group").orderBy("outsider", "set_id")
    )
    core_members = groups.withColumn("place", member_rank).filter(
        col("place") <= _CORE_MEMBERS
    )
    cores = core_members.groupBy("group").agg(
        array_distinct(flatten(collect_list("shingles"))).alias("core")
    )
    group_sizes = groups.groupBy("group").agg(count("*").alias(ROW_COUNT))
    size = F.size("shingles").cast("long")
    non_core_shingles = array_except("shingles", "core")
    prefix = F.slice(
        non_core_shingles, 1, (size * (100 - threshold_pct) / 100).cast("int") + 1
    )
    members = join_summary(
        groups, cores.join(group_sizes, "group"), ["group"], "set_id"
    )
    return members.select(
        "group",
        *_MEMBER_COLUMNS,
        size.alias("size"),
        F.size(non_core_shingles).alias("own"),
        prefix.alias("prefix"),
    )


def _group_by_non_core_shingle(profiles: DataFrame) -> DataFrame:
    prefix_shingles = profiles.select(
        "group", *_MEMBER_COLUMNS, explode("prefix").alias("shingle")
    )
    shingle_stats = prefix_shingles.groupBy("group", "shingle").agg(
        count("*").alias(ROW_COUNT),
        F.max("outsider").alias("wanted"),
        bit_xor(xxhash64("group", "set_id")).alias("members"),
    )
    candidates = join_summary(
        prefix_shingles,
        shingle_stats.filter(f"wanted AND {ROW_COUNT} > 1"),
        ["group", "shingle"],
        "set_id",
    )
    return candidates.select(col("members").alias("group"), *_MEMBER_COLUMNS).distinct()


def _filter_by_core_overlap(profiles: DataFrame, threshold_pct: int) -> DataFrame:
    """Keep the members whose core overlap alone could meet the threshold against a best-case member of their group."""
    size = col("size")
    core_overlap = col("size") - col("own")
    eligible = profiles.filter(100 * core_overlap >= threshold_pct * size)
    group_stats = eligible.groupBy("group").agg(
        F.min("own").alias("least_own"),
        F.min("size").alias("least_size"),
        count("*").alias(ROW_COUNT),
    )
    min_union_size = size + greatest("least_own", col("least_size") - core_overlap)
    candidates = join_summary(eligible, group_stats, ["group"], "set_id").filter(
        100 * core_overlap >= threshold_pct * min_union_size
    )
    return candidates.select("group", *_MEMBER_COLUMNS)
