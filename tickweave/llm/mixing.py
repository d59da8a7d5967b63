"""Mix sources to target weights with pivotal sampling (dependent rounding), using only DataFrame operations.

A source sampled at a rate of 1.4 needs an expected 1.4 copies of each document. The integer part is deterministic.
The fractional parts, weighted by word count, are rounded pairwise: mass is randomly transferred between two
documents until one rounds up or down, with probabilities that preserve both expectations (Deville and Tille, 1998).
The unresolved document is then paired with the next. Small blocks are processed in parallel, their unresolved
documents move up a reduction tree, and the last one in each source is rounded to the nearest integer.

Each step preserves the total mass, so a source deviates from its target by at most half of one document.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tickweave.folders import Workspace, materialize, new_temp_location
from tickweave.llm.frames import (
    WORD_PATTERN,
    join_lookup,
    let,
    alias_columns,
    text_or_empty,
    with_exclusive_prefix_sum,
)
from tickweave.operators.lookup import ROW_COUNT, join_summary


@dataclass(frozen=True)
class MixConfig:
    """Configuration for the number of words sampled from each source.

    ``weights`` maps sources to weights; unlisted sources get zero. A sequence is instead assigned round-robin to
    the sources in code point order, nulls last. The total budget is ``volume`` times the corpus word count, split
    by weight. Each source is capped at ``max_epochs`` times its size, and any excess is redistributed to the others.
    ``fan_in`` is the number of candidate documents per node of the reduction tree.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: int = 2
    seed: int = 0
    fan_in: int = 128

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.volume < 0 or self.fan_in < 2:
            raise ValueError(
                "A recipe needs weights and a volume that are not negative, and a fan-in of two or more."
            )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the number of copies to sample for each row of ``docs`` (doc_id, source, text). Sizes are in words.

    Returns one row per input row: ``doc_id``, ``source``, ``size``, ``source_size``, the source's ``target``,
    ``copies`` and ``lot`` (the document's sampling hash). The result is deterministic for the given rows and seed,
    regardless of row order or partitioning.

    A null source is treated as a separate source, and ids may be null. Texts that are null or have no words get
    size 0 and no copies. Long texts are never truncated. Rows with the same id, source and text are sampled as a
    unit. Other columns are ignored, and empty input returns no rows.
    """
    with Workspace(docs.sparkSession, "mixing") as workspace:
        size = (
            regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size")
        )
        doc_sizes = workspace.save(
            docs.select("doc_id", *alias_columns(_sampling_key(config)), size)
        )
        sources = doc_sizes.groupBy("source").agg(
            F.sum("size").alias("source_size"), count("*").alias(ROW_COUNT)
        )
        sources = workspace.save(_with_weight(sources, config.weights))
        max_source_rows = sources.agg(F.max(ROW_COUNT)).first()[0] or 0
        rate = when(col("size") > 0, col("target") / col("source_size")).otherwise(0.0)
        doc_rates = join_summary(
            doc_sizes, _with_target(sources, config), ["source"], "lot"
        ).withColumn("rate", rate)

        rounded_up = _round_fractional_copies(
            doc_rates, max_source_rows, config.fan_in, workspace
        )
        joined, match_col = join_lookup(
            doc_rates, {"source": col("source"), "lot": col("lot")}, rounded_up, "left"
        )
        copies = (floor("rate") + col(match_col).isNotNull().cast("long")).alias(
            "copies"
        )
        return materialize(
            joined.select(
                "doc_id", "source", "size", "source_size", "target", copies, "lot"
            ),
            "mix",
        )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Repeat each row of ``docs`` by its copy count from ``plan_mix``, preserving all columns."""
    copy_counts = (
        plan_mix(docs, config)
        .filter("copies > 0")
        .select("source", "lot", "copies")
        .distinct()
    )
    sampled, plan_col = join_lookup(
        docs,
        _sampling_key(config),
        new_temp_location(docs.sparkSession, "taken").save_lookup(copy_counts),
        "inner",
    )
    return sampled.withColumn(
        plan_col, explode(sequence(lit(1), col(plan_col)["copies"]))
    ).drop(plan_col)


def _sampling_key(config: MixConfig) -> dict[str, Column]:
    return {
        "source": col("source"),
        "lot": xxhash64(lit(config.seed), "doc_id", text_or_empty()),
    }


def _with_weight(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = [
            when(col("source").eqNullSafe(lit(name)), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))
    ranked = with_exclusive_prefix_sum(
        sources, col("source").asc_nulls_last(), lit(1), "rank"
    )
    weight_index = (col("rank") % len(weights)).cast("int")
    return ranked.withColumn(
        "weight", get(lit([float(weight) for weight in weights]), weight_index)
    ).drop("rank")


def _with_target(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``target`` word counts by water-filling, redistributing the excess from capped sources by weight."""
    weight = col("weight")
    cap = col("source_size") * float(config.max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (weight * words_per_weight >= cap)
        remaining_budget = F.sum("source_size") * config.volume - F.sum(
            when(is_capped, cap).otherwise(0.0)
        )
        next_estimate = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_estimate is None or next_estimate <= words_per_weight:
            return sources.withColumn("target", least(weight * words_per_weight, cap))
        words_per_weight = next_estimate


def _round_fractional_copies(
    doc_rates: DataFrame, max_source_rows: int, fan_in: int, workspace: Workspace
) -> DataFrame:
    """Return the (source, lot) keys of documents whose fractional copy count is rounded up."""
    fraction = col("rate") - floor("rate")
    leaf = pmod("lot", ceil(col(ROW_COUNT) / fan_in)).alias("node")
    candidates = doc_rates.filter(fraction > 0).groupBy(
        "source", leaf, "lot", fraction.alias("fraction")
    )
    unresolved = candidates.agg(F.sum("size").alias("size")).withColumn(
        "mass", col("size") * col("fraction")
    )

    selected_dfs, num_nodes = [], max_source_rows
    while num_nodes > 1:
        sorted_candidates = sort_array(collect_list(struct("lot", "size", "mass")))
        outcomes = unresolved.groupBy("source", "node").agg(
            _pivotal_sample(sorted_candidates).alias("outcome")
        )
        level = workspace.save(
            outcomes.select("source", "node", "outcome.survivor.*", "outcome.won")
        )
        selected_dfs.append(level.select("source", explode("won").alias("lot")))
        unresolved = level.filter("mass > 0").withColumn(
            "node", floor(col("node") / fan_in)
        )
        num_nodes = math.ceil(num_nodes / fan_in)
    return reduce(
        DataFrame.union,
        selected_dfs,
        unresolved.filter("2 * mass >= size").select("source", "lot"),
    )


def _pivotal_sample(candidates: Column) -> Column:
    """Run sequential pivotal sampling. Return the unresolved candidate (``survivor``) and selected hashes (``won``)."""
    initial_state = struct(
        candidates[0].alias("survivor"), array().cast("array<long>").alias("won")
    )
    return aggregate(
        F.slice(candidates, 2, F.size(candidates)), initial_state, _pivotal_step
    )


def _pivotal_step(state: Column, challenger: Column) -> Column:
    current = state["survivor"]
    total_mass = current["mass"] + challenger["mass"]
    gain = least(current["size"] - current["mass"], challenger["mass"])
    loss = least(current["mass"], challenger["size"] - challenger["mass"])
    uniform = shiftrightunsigned(
        xxhash64(current["lot"], challenger["lot"]), 11
    ) / float(2**53)
    ordered_pair = when(
        uniform * (gain + loss) < loss, array(current, challenger)
    ).otherwise(array(challenger, current))

    def transfer_mass(pair: Column) -> Column:
        receiver, donor = pair[0], pair[1]
        rounded_up = _sampling_state(
            donor,
            total_mass - receiver["size"],
            array_append(state["won"], receiver["lot"]),
        )
        return when(total_mass >= receiver["size"], rounded_up).otherwise(
            _sampling_state(receiver, total_mass, state["won"])
        )

    return let(ordered_pair, transfer_mass)


def _sampling_state(unresolved: Column, mass: Column, selected: Column) -> Column:
    candidate = struct(
        unresolved["lot"].alias("lot"),
        unresolved["size"].alias("size"),
        mass.alias("mass"),
    )
    return struct(candidate.alias("survivor"), selected.alias("won"))
