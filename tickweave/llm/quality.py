"""A quality classifier using a factorisation machine over hashed words, structural statistics and metadata.

Feature interactions capture patterns that a linear model cannot: for example, low lexical diversity is normal in a
long text but indicates low quality in a short one. Features are computed on executors. Scoring needs no shuffle,
and the model has a fixed size of about 1 MB.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, lit, struct, xxhash64

from tickweave.llm.factorisation import FactorisationMachine, TrainingConfig, SparseRows
from tickweave.llm.frames import text_or_empty, with_struct_fields
from tickweave.llm.training import SampleLimits, sample_labelled_docs, sigmoid
from tickweave.llm.words import (
    Words,
    to_list_array,
    to_struct_array,
    from_lists,
    hash_strings,
    offsets_to_parent_indices,
    segment_sums,
    tally,
    make_text_udf,
    utf8_bytes,
)

# Metadata derived from the text alone: a size bucket and an ASCII-only flag. Columns such as ``source`` may be added.
TEXT_METADATA = (
    "floor(log(4, 1 + octet_length(ifnull(text, ''))))",
    "ifnull(octet_length(text) = length(text), true)",
)

_HASHED_FEATURES = 2**15

# Character classes whose relative frequencies are included in the structural statistics.
_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:'\"()-",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    b"\n",
)
_NUM_STATISTICS = len(_BYTE_CLASSES) + 6


@dataclass(frozen=True)
class QualityClassifier:
    machine: FactorisationMachine
    metadata: Sequence[str]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        metadata: Sequence[str] = TEXT_METADATA,
        limits: SampleLimits = SampleLimits(),
        fitting: TrainingConfig = TrainingConfig(),
    ) -> QualityClassifier:
        """Train on ``labels`` (doc_id, label), using ``sample_labelled_docs`` to draw a sample within ``limits``.

        ``metadata`` lists SQL expressions evaluated per document. Each value, including null, is a categorical feature.
        If there are no labelled documents, every text scores 0.5.
        """
        feature_udf = make_text_udf(
            _feature_lists, "columns array<int>, values array<float>"
        )
        examples = sample_labelled_docs(
            docs,
            labels,
            {"row": feature_udf(text_or_empty(), _hash_metadata(metadata))},
            limits,
        )
        (columns, row_offsets), (values, _) = map(from_lists, examples["row"].flatten())
        features = SparseRows(columns, values, row_offsets)
        num_features = _HASHED_FEATURES + _NUM_STATISTICS
        return cls(
            FactorisationMachine.fit(
                features, examples["label"].to_numpy(), num_features, fitting
            ),
            metadata,
        )

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``score`` (the probability of label 1) and ``predicted`` (1 if the score is at least ``threshold``).

        Null text is treated as empty. Every row, including duplicates, is scored independently on its full text.
        Empty input returns no rows, and existing columns with the output names are overwritten.
        """
        scored = with_struct_fields(
            docs, struct(self._probability(docs).alias("score"))
        )
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))

    def keep_good(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score at least ``threshold``, preserving all columns."""
        return docs.filter(self._probability(docs) >= threshold)

    def _probability(self, docs: DataFrame) -> Column:
        broadcast_params = docs.sparkSession.sparkContext.broadcast(vars(self.machine))

        def predict_quality(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(
                    FactorisationMachine(**broadcast_params.value).logits(
                        extract_features(texts, metadata)
                    )
                )
            )

        return make_text_udf(predict_quality, "double")(
            text_or_empty(), _hash_metadata(self.metadata)
        )


def extract_features(texts: pa.Array, metadata: pa.Array) -> SparseRows:
    """Build each text's features: an L2-normalised bag of words, hashed ``metadata`` and structural statistics."""
    words = Words.of(pc.ascii_lower(texts))
    word_columns = (
        hash_strings(words.vocabulary) % np.uint64(_HASHED_FEATURES)
    ).astype(np.int32)
    columns, counts, offsets = tally(word_columns[words.codes], words.bounds)
    term_freqs = counts / np.repeat(words.lengths, np.diff(offsets))
    word_features = SparseRows(
        columns.astype(np.int32), np.sqrt(term_freqs, dtype=np.float32), offsets
    )

    metadata_columns = (
        from_lists(metadata)[0].reshape(len(texts), -1) % _HASHED_FEATURES
    )
    diversity = [
        np.diff(offsets) / np.maximum(words.lengths, 1),
        np.sqrt(segment_sums(term_freqs**2, offsets)),
    ]
    statistics = np.column_stack(
        [*_character_shares(texts), *_word_statistics(words), *diversity]
    )
    stat_columns = np.broadcast_to(
        _HASHED_FEATURES + np.arange(_NUM_STATISTICS), statistics.shape
    )
    return word_features.with_block(
        np.hstack([metadata_columns, stat_columns]),
        np.hstack([np.ones(metadata_columns.shape), 4 * statistics]),
    )


def _character_shares(texts: pa.Array) -> list[np.ndarray]:
    data, offsets = utf8_bytes(texts)
    class_lookup = np.zeros(256, np.uint8)
    for class_id, class_bytes in enumerate(_BYTE_CLASSES, 1):
        class_lookup[list(class_bytes)] = class_id
    class_ids = class_lookup[data]
    num_classes = len(_BYTE_CLASSES) + 1
    positions = np.flatnonzero(class_ids)
    flat_indices = (
        offsets_to_parent_indices(np.searchsorted(positions, offsets)) * num_classes
        + class_ids[positions]
    )
    counts = np.bincount(flat_indices, minlength=len(texts) * num_classes).reshape(
        -1, num_classes
    )
    return list(np.sqrt(counts[:, 1:].T / np.maximum(np.diff(offsets), 1)))


def _word_statistics(words: Words) -> list[np.ndarray]:
    """Return word count, mean word length, short-word ratio and consecutive-repeat ratio, scaled to roughly [0, 1]."""
    lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    is_repeat = np.diff(words.codes, prepend=-1) == 0
    is_repeat[words.bounds[:-1][words.lengths > 0]] = False
    mean_length, short_ratio, repeat_ratio = (
        segment_sums(values, words.bounds, np.int64) / np.maximum(words.lengths, 1)
        for values in (lengths, lengths <= 3, is_repeat)
    )
    return [
        np.log1p(words.lengths) / 10,
        np.log1p(mean_length) / 3,
        short_ratio,
        repeat_ratio,
    ]


def _feature_lists(texts: pa.Array, metadata: pa.Array) -> pa.Array:
    features = extract_features(texts, metadata)
    return to_struct_array(
        columns=to_list_array(features.columns, features.bounds),
        values=to_list_array(features.values, features.bounds),
    )


def _hash_metadata(metadata: Sequence[str]) -> Column:
    return array(
        *(xxhash64(lit(expression), expr(expression)) for expression in metadata)
    ).cast("array<long>")
