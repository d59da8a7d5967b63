"""Shared classifier training utilities: bounded sampling of labelled documents and the Adam optimiser."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, octet_length, struct, xxhash64

from tickweave.folders import Workspace
from tickweave.llm.frames import alias_columns, text_or_empty


@dataclass(frozen=True)
class SampleLimits:
    """Limits on the number of labelled documents and total text bytes used to fit a classifier."""

    max_examples: int = 20_000
    max_bytes: int = 40 * 2**20


def sample_labelled_docs(
    docs_df: DataFrame,
    labels_df: DataFrame,
    features: Mapping[str, Column],
    limits: SampleLimits,
) -> pa.Table:
    """Return the ``features`` and ``label`` for a deterministic pseudorandom sample of whole documents.

    ``labels_df`` has ``doc_id`` and a ``label`` of 0 or 1. Null IDs and labels are dropped, multiple labels for an ID
    are averaged, and documents with the same ID are deduplicated by keeping the lowest text hash.
    """
    avg_labels_df = (
        labels_df.filter(col("label").isNotNull())
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    candidates_df = avg_labels_df.join(
        docs_df.select("doc_id"), "doc_id", "left_semi"
    ).orderBy(xxhash64("doc_id"))
    with Workspace(docs_df.sparkSession, "examples") as workspace:
        sampled_labels_df = workspace.save_lookup(
            candidates_df.limit(limits.max_examples)
        )
        metadata_cols = {
            "text_hash": xxhash64(text_or_empty()),
            "bytes": octet_length(text_or_empty()),
        }
        sampled_docs_df = docs_df.join(sampled_labels_df, "doc_id", "left_semi")
        features_df = workspace.save(
            sampled_docs_df.select(
                "doc_id", *alias_columns(metadata_cols), *alias_columns(features)
            )
        )

        # There are at most max_examples narrow rows, which bounds both the unpartitioned window and the broadcast.
        deduplicated_df = (
            features_df.groupBy("doc_id")
            .agg(F.min(struct(*metadata_cols)).alias("first"))
            .select("doc_id", "first.*")
        )
        cumulative_bytes = F.sum("bytes").over(Window.orderBy(xxhash64("doc_id")))
        eligible_df = deduplicated_df.filter(
            col("bytes") <= limits.max_bytes
        ).withColumn("spent", cumulative_bytes)
        within_limit_df = broadcast(
            eligible_df.filter(col("spent") <= limits.max_bytes).join(
                sampled_labels_df, "doc_id"
            )
        )
        examples_df = features_df.join(
            within_limit_df, ["doc_id", "text_hash"]
        ).dropDuplicates(["doc_id"])
        return (
            examples_df.orderBy("text_hash", "label", "doc_id")
            .select("label", *features)
            .toArrow()
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


class Adam:
    """Adam optimiser that updates a parameter array in place (Kingma and Ba, 2015)."""

    def __init__(
        self, parameters: np.ndarray, learning_rate: float, floor: float = 1e-8
    ):
        self._parameters = parameters
        self._rate = learning_rate
        self._floor = floor
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)
        self._steps = 0

    def step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        denominator = np.sqrt(self._square / (1 - 0.99**self._steps)) + self._floor
        self._parameters -= (
            self._rate / (1 - 0.9**self._steps) * self._mean / denominator
        )
