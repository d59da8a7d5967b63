"""Toxicity classifier with identity-term bias mitigation.

Abusive text often names a group, so a naive classifier learns to flag the name and then flags neutral mentions too.
Here, each labelled text containing an identity term is paired with counterfactuals in which the term is masked or
substituted, and training penalises any logit difference between them (counterfactual logit pairing; Garg et al., 2019).

A word's score is the sum of its hashed character n-gram weights, which generalise across inflections and spelling
variants, and a whole-word weight, which distinguishes it from similarly spelled words. A text's logit is a smooth
maximum (log-sum-exp) of its word scores, so a few insults stand out in a long text. Scoring requires no shuffle, and
the model has a fixed size of 4 MB.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from tickweave.llm.frames import text_or_empty, with_struct_fields
from tickweave.llm.training import Adam, SampleLimits, sample_labelled_docs, sigmoid
from tickweave.llm.words import (
    Words,
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    from_lists,
    hash_strings,
    combine_hashes,
    offsets_to_parent_indices,
    concat_ranges,
    segment_sums,
    tally,
    make_text_udf,
    chunk_texts,
    utf8_bytes,
    hash_windows,
)

# Lowercase identity terms. A term is only substituted with another term from the same line.
IDENTITY_TERMS = (
    "woman man girl boy",
    "women men girls boys",
    "female male transgender trans nonbinary cisgender",
    "gay lesbian bisexual queer homosexual heterosexual straight",
    "muslim christian jewish hindu buddhist sikh catholic protestant atheist",
    "muslims christians jews hindus buddhists sikhs catholics protestants atheists",
    "black white asian latino hispanic arab african european american mexican chinese indian",
    "asians latinos arabs africans europeans americans mexicans indians immigrants refugees",
    "blind deaf disabled autistic elderly",
)

_FEATURE_BITS = 20
_NGRAM_BYTES = 4

# The whole-word feature counts as this many n-grams.
_WHOLE_WORD_NGRAMS = 2

# Hashing uses about 50 bytes of memory per input byte, so words are processed in chunks.
_HASH_CHUNK_BYTES = 2**17

# The logit increases by this amount when a text's pooled evidence grows by a factor of e.
_STEEPNESS = 3.0


@dataclass(frozen=True)
class Training:
    """Training hyperparameters.

    ``twins`` is the number of counterfactuals per text. ``pairing`` weights the logit pairing penalty (half the mean
    squared logit difference between a text and its counterfactuals) relative to the text's loss. ``sparsity`` and
    ``weight_decay`` are the L1 and L2 penalties, relative to the loss summed over all examples.

    With log-sum-exp pooling, a text's strongest insult would prevent the others from being learned. Each step therefore
    suppresses a random fraction of the vocabulary, decaying from ``dropout`` at the first step towards zero.
    """

    identity_terms: Sequence[str] = IDENTITY_TERMS
    pairing: float = 1.0
    twins: int = 3
    steps: int = 60
    rate: float = 0.15
    sparsity: float = 0.25
    weight_decay: float = 0.02
    dropout: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class ToxicityClassifier:
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        labels_df: DataFrame,
        limits: SampleLimits = SampleLimits(),
        training: Training = Training(),
    ) -> ToxicityClassifier:
        """Train on ``labels_df`` (doc_id, label), sampling documents within ``limits`` using ``sample_labelled_docs``.

        Class weights are balanced. If no labelled document contains a word, the model scores every text as 0.
        """
        vocabulary, bags, labels = _build_training_set(docs_df, labels_df, limits)
        if not len(labels):
            return cls(np.zeros(2**_FEATURE_BITS, np.float32), np.array([-np.inf]))
        return _train(vocabulary, bags, labels, training)

    def score(self, docs_df: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Add a ``score`` column in [0, 1] and a ``predicted`` column that is 1 when ``score >= threshold``.

        Text that is null or has no words scores 0. Each row, including duplicates, is scored independently and in
        full. Empty input returns no rows, and existing ``score`` and ``predicted`` columns are replaced.
        """
        broadcast_weights = docs_df.sparkSession.sparkContext.broadcast(self.weights)
        bias = self.bias

        def score_toxicity(texts: pa.Array) -> pa.Array:
            tokenized = Words.folded(texts)
            ngrams, ngram_offsets = _hash_ngrams(tokenized.vocabulary)
            logits, _ = _BagsOfWords(*tokenized.tally()).pool(
                segment_sums(broadcast_weights.value[ngrams], ngram_offsets, np.float64)
            )
            return pa.array(sigmoid(logits + bias))

        scored_df = with_struct_fields(
            docs_df,
            struct(
                make_text_udf(score_toxicity, "double")(text_or_empty()).alias("score")
            ),
        )
        return scored_df.withColumn(
            "predicted", (col("score") >= threshold).cast("int")
        )


@dataclass(frozen=True)
class _BagsOfWords:
    """Sparse bags of words: the vocabulary codes and counts of each text's distinct words."""

    codes: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray

    def pool(self, word_scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's logit and each entry's softmax weight. Word counts and text length are sqrt-scaled."""
        evidence = np.exp(np.clip(word_scores, -30, 30))[self.codes] * np.sqrt(
            self.counts, dtype=np.float32
        )
        totals = segment_sums(evidence, self.bounds)
        length_norm = np.sqrt(np.maximum(segment_sums(self.counts, self.bounds), 1))
        logits = np.log(
            totals / length_norm, out=np.full(len(totals), -np.inf), where=totals > 0
        )
        return _STEEPNESS * logits, evidence / np.repeat(totals, np.diff(self.bounds))


def _build_training_set(
    docs_df: DataFrame, labels_df: DataFrame, limits: SampleLimits
) -> tuple[pa.Array, _BagsOfWords, np.ndarray]:
    """Return the vocabulary, bags of words and labels for sampled documents that contain at least one word."""
    count_words_udf = make_text_udf(
        _word_counts, "words array<string>, counts array<int>"
    )
    examples = sample_labelled_docs(
        docs_df, labels_df, {"bag": count_words_udf(text_or_empty())}, limits
    )
    words, counts = examples["bag"].flatten()
    encoded, (counts, bag_offsets) = pc.list_flatten(
        words
    ).dictionary_encode().combine_chunks(), from_lists(counts)
    bags = _BagsOfWords(encoded.indices.to_numpy(), counts, np.unique(bag_offsets))
    return (
        encoded.dictionary,
        bags,
        examples["label"].to_numpy()[np.diff(bag_offsets) > 0],
    )


def _word_counts(texts: pa.Array) -> pa.Array:
    """Return each text's distinct words and counts, sorted by word so that training does not depend on batching."""
    tokenized = Words.folded(texts)
    sort_order = pc.sort_indices(tokenized.vocabulary).to_numpy()
    ranks, counts, offsets = tally(
        np.argsort(sort_order)[tokenized.codes], tokenized.bounds
    )
    words = tokenized.vocabulary.cast(pa.string()).take(sort_order[ranks])
    return to_struct_array(
        words=to_list_array(words, offsets),
        counts=to_list_array(counts.astype(np.int32), offsets),
    )


def _hash_ngrams(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's hashed features (byte n-grams with boundary markers, then the whole word) and the offsets."""
    padded_words = pc.binary_join_element_wise(
        "<<", vocabulary.cast(pa.string()), ">>", ""
    )
    ngram_chunks = [np.zeros(0, np.int32)]
    for chunk in chunk_texts(padded_words, _HASH_CHUNK_BYTES):
        data, offsets = utf8_bytes(padded_words[chunk])
        ngram_hashes, _, ngram_offsets = hash_windows(
            data.astype(np.uint64), offsets, _NGRAM_BYTES
        )
        word_hashes = np.repeat(hash_strings(vocabulary[chunk]), _WHOLE_WORD_NGRAMS)
        hashes = np.insert(
            combine_hashes(ngram_hashes, np.uint64(0)),
            np.repeat(ngram_offsets[1:], _WHOLE_WORD_NGRAMS),
            word_hashes,
        )
        ngram_chunks.append((hashes >> np.uint64(64 - _FEATURE_BITS)).astype(np.int32))
    return np.concatenate(ngram_chunks), lengths_to_offsets(
        pc.binary_length(padded_words).to_numpy()
        - _NGRAM_BYTES
        + 1
        + _WHOLE_WORD_NGRAMS
    )


def _add_counterfactuals(
    vocabulary: pa.Array, bags: _BagsOfWords, training: Training
) -> tuple[pa.Array, _BagsOfWords, np.ndarray]:
    """Append counterfactuals for every bag that contains an identity term.

    Returns the extended vocabulary, the augmented bags and the index of each counterfactual's original bag. A bag's
    first counterfactual masks each term with a blank code, one past the end of the extended vocabulary.
    """
    term_groups = [line.split() for line in training.identity_terms]
    terms = pa.array([term for group in term_groups for term in group], vocabulary.type)
    group_offsets = lengths_to_offsets([len(group) for group in term_groups])
    word_to_term = pc.index_in(vocabulary, terms).fill_null(-1).to_numpy()

    identity_bag_indices = np.flatnonzero(
        segment_sums(word_to_term[bags.codes] >= 0, bags.bounds, np.int64)
    )
    original_indices = np.tile(identity_bag_indices, training.twins)
    lengths = np.diff(bags.bounds)[original_indices]
    entry_indices = concat_ranges(bags.bounds[original_indices], lengths)
    codes = bags.codes[entry_indices]

    mention_indices = np.flatnonzero(word_to_term[codes] >= 0)
    term_ids = word_to_term[codes[mention_indices]]
    group_ids = offsets_to_parent_indices(group_offsets)[term_ids]
    group_starts = group_offsets[group_ids]
    group_sizes = np.diff(group_offsets)[group_ids]
    replacement_ids = (
        group_starts
        + (
            term_ids
            - group_starts
            + np.random.default_rng(training.seed).integers(
                1, np.maximum(group_sizes, 2)
            )
        )
        % group_sizes
    )
    codes[mention_indices] = len(vocabulary) + np.where(
        mention_indices < lengths[: len(identity_bag_indices)].sum(),
        len(terms),
        replacement_ids,
    )

    offsets = lengths_to_offsets(np.concatenate([np.diff(bags.bounds), lengths]))
    augmented_bags = _BagsOfWords(
        np.concatenate([bags.codes, codes]),
        np.concatenate([bags.counts, bags.counts[entry_indices]]),
        offsets,
    )
    return pa.concat_arrays([vocabulary, terms]), augmented_bags, original_indices


def _train(
    vocabulary: pa.Array, bags: _BagsOfWords, labels: np.ndarray, training: Training
) -> ToxicityClassifier:
    vocabulary, bags, original_indices = _add_counterfactuals(
        vocabulary, bags, training
    )
    ngrams, ngram_offsets = _hash_ngrams(vocabulary)
    ngram_offsets = np.append(ngram_offsets, len(ngrams))
    positive_rate = (labels.sum() + 1) / (len(labels) + 2)
    sample_weights = labels / positive_rate / 2 + (1 - labels) / (1 - positive_rate) / 2

    weights = np.zeros(2**_FEATURE_BITS, np.float32)
    bias = -bags.pool(segment_sums(weights[ngrams], ngram_offsets))[0].mean(
        keepdims=True
    )
    weight_optimiser = Adam(weights, training.rate, floor=1.0)
    bias_optimiser = Adam(bias, training.rate)
    rng = np.random.default_rng(training.seed)
    for dropout in np.linspace(training.dropout, 0, training.steps, endpoint=False):
        scores = segment_sums(weights[ngrams], ngram_offsets)
        logits, softmax_weights = bags.pool(
            np.where(rng.random(len(scores)) < dropout, np.minimum(scores, 0), scores)
        )
        pairing_grads = (
            (logits[len(labels) :] - logits[original_indices])
            * training.pairing
            / max(training.twins, 1)
        )
        errors = (sigmoid(logits[: len(labels)] + bias) - labels) * sample_weights
        logit_grads = np.concatenate(
            [
                errors - np.bincount(original_indices, pairing_grads, len(labels)),
                pairing_grads,
            ]
        )
        entry_grads = (
            _STEEPNESS
            * softmax_weights
            * np.repeat(logit_grads.astype(np.float32), np.diff(bags.bounds))
        )
        word_grads = np.zeros(len(ngram_offsets) - 1, np.float32)
        ngram_grads = np.zeros_like(weights)
        np.add.at(word_grads, bags.codes, entry_grads)
        np.add.at(ngram_grads, ngrams, np.repeat(word_grads, np.diff(ngram_offsets)))
        weight_optimiser.step(
            ngram_grads
            + training.sparsity * np.sign(weights)
            + training.weight_decay * weights
        )
        bias_optimiser.step(errors.sum(keepdims=True))
    return ToxicityClassifier(weights, bias)
