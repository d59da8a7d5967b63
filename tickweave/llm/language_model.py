"""Document scoring by subword lattice likelihood.

A text is modelled as a sequence of ASCII-lowercased words followed by an end-of-text token. Its probability is the
product of the piece probabilities, summed over all segmentations into an existing vocabulary. Pieces never cross word
boundaries, so the sum factorises by word and the forward algorithm runs once per distinct word in the corpus.

Piece weights are initialised from the vocabulary's scores, then fitted to the corpus by expectation maximisation (EM)
over all training words. The set of pieces stays fixed.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    inline,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    zeroifnull,
)
from sentencepiece import SentencePieceProcessor

from tickweave.folders import Workspace, materialize
from tickweave.llm.frames import text_or_empty
from tickweave.llm.lattice import SubwordVocabulary, to_log_probabilities
from tickweave.llm.words import (
    Words,
    to_list_array,
    to_struct_array,
    chunk_batches,
    lengths_to_offsets,
    segment_sums,
    make_text_udf,
)
from tickweave.session import get_shuffle_partitions

# Additive smoothing constant for the word-unigram baseline.
_SMOOTHING = 0.1

# Broadcast short words with a relative frequency of at least 1 / _MAX_FREQUENT_WORDS. At most that many can qualify.
_MAX_FREQUENT_WORDS = 2**21
_MAX_FREQUENT_WORD_BYTES = 32

# Larger chunks contain more repeated words, so partial aggregation emits fewer rows.
_WORD_COUNT_CHUNK_BYTES = 8 * 2**20

_METRIC_COLUMNS = ("n_known", "base_score", "score")


def read_pieces(model_file: str) -> SubwordVocabulary:
    """Load the vocabulary of a SentencePiece model, weighting each piece by its score.

    A unigram model's scores are log probabilities. A BPE model's are negated ranks, which are weighted by Zipf's law.
    """
    model = SentencePieceProcessor(model_file=model_file)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    normal_ids = [
        piece_id
        for piece_id in range(model.get_piece_size())
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = model.get_score(normal_ids)
    scores_are_ranks = all(score.is_integer() for score in scores)
    weights = Counter()
    for piece, score in zip(model.id_to_piece(normal_ids), scores):
        weights[piece.replace("▁", " ").encode()] += (
            1 / (1 - score) if scores_are_ranks else math.exp(score)
        )
    return SubwordVocabulary.weighted(weights)


@dataclass(frozen=True)
class LatticeModel:
    """Subword language model with fitted ``pieces`` and training ``word_counts`` (word, count) for the baseline."""

    pieces: SubwordVocabulary
    end_probability: float
    word_counts: DataFrame
    n_documents: int
    n_words: int
    n_distinct_words: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        pieces: SubwordVocabulary,
        iterations: int = 2,
        prior_strength: float = 1000.0,
    ) -> LatticeModel:
        """Fit on all words in ``docs``, using the weights of ``pieces`` as a prior of ``prior_strength`` pseudocounts.

        With zero ``iterations`` or no documents, the pieces keep their initial weights. Rows are not deduplicated.
        """
        partial_counts = docs.select("text").mapInArrow(
            _count_words, "word string, count long"
        )
        counts = materialize(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count")),
            "word-counts",
        )
        n_distinct, n_words = counts.agg(
            F.count("*"), coalesce(F.sum("count"), lit(0))
        ).first()
        n_documents, n_pieces = docs.count(), n_words
        prior = prior_strength * np.exp(pieces.log_probabilities)
        for _ in range(iterations):
            expected_counts = _compute_expected_counts(counts, pieces)
            pieces = SubwordVocabulary(
                pieces.steps, to_log_probabilities(expected_counts + prior)
            )
            n_pieces = expected_counts.sum()
        end_probability = (n_documents + 1) / (n_documents + n_pieces + 2)
        pieces = SubwordVocabulary(
            pieces.steps, pieces.log_probabilities + math.log1p(-end_probability)
        )
        return cls(
            pieces, float(end_probability), counts, n_documents, n_words, n_distinct
        )

    @property
    def n_tokens(self) -> int:
        return self.n_words + self.n_documents

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each input row.

        ``score`` is the log10 probability of the full text, and ``base_score`` is its log10 probability under the
        smoothed word-unigram baseline. Tokens are the words plus the end-of-text token; ``n_known`` counts those
        seen in training.

        Null or empty text has only the end-of-text token. Scores are finite for any length and any characters. IDs may
        be null or non-unique, duplicate rows are each scored, other columns are ignored, and empty input returns no rows.

        Frequent words use a map-side broadcast lookup. Only rare words are joined, which avoids hot keys.
        """
        short_words = self.word_counts.filter(
            octet_length("word") <= _MAX_FREQUENT_WORD_BYTES
        )
        frequent_words = short_words.filter(
            col("count") >= self.n_words / _MAX_FREQUENT_WORDS
        )
        lexicon_bc = docs.sparkSession.sparkContext.broadcast(
            self._measured(frequent_words).toArrow().combine_chunks()
        )

        def score_frequent_words(texts: pa.Array) -> pa.Array:
            return _score_with_lexicon(texts, lexicon_bc.value)

        schema = "n_words long, n_known long, base_score double, score double, rare array<struct<word:string, n:long>>"
        partial_scores = docs.select(
            "doc_id",
            make_text_udf(score_frequent_words, schema)(text_or_empty()).alias("sums"),
        )
        with Workspace(docs.sparkSession, "language-model") as workspace:
            indexed = workspace.save(
                partial_scores.select(
                    "doc_id", "sums.*", monotonically_increasing_id().alias("row")
                )
            )
            rare_words = indexed.select("row", inline("rare"))
            rare_metrics = self._measured(
                rare_words.select("word")
                .distinct()
                .join(self.word_counts, "word", "left")
            )
            rare_sums = [
                F.sum(col("n") * col(name)).alias(f"rare_{name}")
                for name in _METRIC_COLUMNS
            ]
            rare_scores = (
                rare_words.join(workspace.save_lookup(rare_metrics), "word")
                .groupBy("row")
                .agg(*rare_sums)
            )

            base_end_probability = (
                self.n_documents + _SMOOTHING
            ) / self._smoothed_total()
            end_metrics = (
                int(self.n_documents > 0),
                math.log10(base_end_probability),
                math.log10(self.end_probability),
            )
            totals = [
                (col(m) + zeroifnull(f"rare_{m}") + end_value).alias(m)
                for m, end_value in zip(_METRIC_COLUMNS, end_metrics)
            ]
            scored = indexed.join(rare_scores, "row", "left").select(
                "doc_id", (col("n_words") + 1).alias("n_tokens"), *totals
            )
            return materialize(scored, "scores")

    def _smoothed_total(self) -> float:
        """Return the training token count plus smoothing for each distinct token and one out-of-vocabulary token."""
        return self.n_tokens + _SMOOTHING * (
            self.n_distinct_words + (self.n_documents > 0) + 1
        )

    def _measured(self, counts: DataFrame) -> DataFrame:
        """Compute each word's per-occurrence contribution to each metric."""
        pieces_bc = counts.sparkSession.sparkContext.broadcast(vars(self.pieces))

        def score_words(words: pa.Array) -> pa.Array:
            return pa.array(
                SubwordVocabulary(**pieces_bc.value).log_likelihoods(words)
                / math.log(10)
            )

        count = zeroifnull("count")
        return counts.repartition(
            get_shuffle_partitions(counts.sparkSession), "word"
        ).select(
            "word",
            (count > 0).cast("long").alias("n_known"),
            log10((count + _SMOOTHING) / self._smoothed_total()).alias("base_score"),
            make_text_udf(score_words, "double")("word").alias("score"),
        )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches, _WORD_COUNT_CHUNK_BYTES):
        words = Words.of(pc.ascii_lower(chunk["text"]))
        yield pa.record_batch(
            {"word": words.vocabulary, "count": np.bincount(words.codes)}
        )


def _compute_expected_counts(
    counts: DataFrame, pieces: SubwordVocabulary
) -> np.ndarray:
    """Run the E-step, collecting one expected count per vocabulary piece to the driver."""
    pieces_bc = counts.sparkSession.sparkContext.broadcast(vars(pieces))

    def compute_partition_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vocabulary = SubwordVocabulary(**pieces_bc.value)
        expected_counts = np.zeros(len(vocabulary.log_probabilities))
        for batch in batches:
            expected_counts += vocabulary.expected_uses(
                batch["word"], batch["count"].to_numpy()
            )
        yield pa.record_batch(
            {
                "node": np.flatnonzero(expected_counts),
                "uses": expected_counts[expected_counts > 0],
            }
        )

    partial_counts = counts.repartition(
        get_shuffle_partitions(counts.sparkSession), "word"
    ).mapInArrow(compute_partition_counts, "node long, uses double")
    totals = partial_counts.groupBy("node").agg(F.sum("uses").alias("uses")).toArrow()
    return np.bincount(
        totals["node"].to_numpy(),
        totals["uses"].to_numpy(),
        len(pieces.log_probabilities),
    )


def _score_with_lexicon(texts: pa.Array, lexicon: pa.Table) -> pa.Array:
    """Return each text's metric sums for the words in ``lexicon``, along with its unmatched words and their counts."""
    words = Words.of(pc.ascii_lower(texts))
    codes, counts, offsets = words.tally()
    indices = (
        pc.index_in(words.vocabulary, lexicon["word"]).fill_null(-1).to_numpy()[codes]
    )
    in_lexicon = indices >= 0
    indices, matched_counts, matched_offsets = (
        indices[in_lexicon],
        counts[in_lexicon],
        lengths_to_offsets(in_lexicon)[offsets],
    )
    metrics = {
        name: segment_sums(
            lexicon[name].to_numpy()[indices] * matched_counts, matched_offsets
        )
        for name in _METRIC_COLUMNS
    }
    rare_words = to_struct_array(
        word=words.vocabulary.take(codes[~in_lexicon]), n=counts[~in_lexicon]
    )
    return to_struct_array(
        n_words=words.lengths,
        **metrics,
        rare=to_list_array(rare_words, offsets - matched_offsets),
    )
