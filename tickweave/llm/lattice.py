"""Subword segmentation lattices, evaluated with the forward-backward algorithm in log space."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickweave.llm.words import offsets_to_parent_indices, chunk_texts, utf8_bytes

# A lattice uses several hundred bytes of memory per input byte.
_CHUNK_BYTES = 2**17


@dataclass(frozen=True)
class SubwordVocabulary:
    """Byte-string pieces with natural log probabilities. Words are prefixed with a space before segmentation.

    The pieces are stored in a trie where ``steps[i]`` encodes the edge into node ``i + 1`` as ``256 * parent + byte``.
    ``log_probabilities`` has one entry per node, with ``-inf`` for non-terminal nodes.
    """

    steps: np.ndarray
    log_probabilities: np.ndarray

    @classmethod
    def weighted(cls, weights: Mapping[bytes, float]) -> SubwordVocabulary:
        """Build a vocabulary by normalising ``weights``.

        Missing single bytes get the minimum weight as a byte fallback, so that any word can be segmented.
        """
        weights = {
            **dict.fromkeys(
                (bytes([byte]) for byte in range(256)), min(weights.values())
            ),
            **weights,
        }
        prefixes = {
            piece[:length] for piece in weights for length in range(len(piece) + 1)
        }
        nodes = {
            prefix: node
            for node, prefix in enumerate(sorted(prefixes, key=lambda p: (len(p), p)))
        }
        transitions = np.array(
            [nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in nodes if prefix]
        )
        return cls(
            transitions,
            to_log_probabilities(
                np.array([weights.get(prefix, 0.0) for prefix in nodes])
            ),
        )

    def log_likelihoods(self, words: pa.Array) -> np.ndarray:
        """Return each word's log probability, marginalised over all segmentations with the forward algorithm."""
        lattices = (
            _Lattice(self, words[chunk]) for chunk in chunk_texts(words, _CHUNK_BYTES)
        )
        return np.concatenate(
            [np.zeros(0), *(lattice.forward()[lattice.ends] for lattice in lattices)]
        )

    def expected_uses(self, words: pa.Array, counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each trie node's piece over all segmentations, weighting words by ``counts``."""
        expected_counts = np.zeros(len(self.log_probabilities))
        for chunk in chunk_texts(words, _CHUNK_BYTES):
            lattice = _Lattice(self, words[chunk])
            forward = lattice.forward()
            word_indices = lattice.words[lattice.sources]
            edge_log_probs = (
                forward[lattice.sources]
                + lattice.weights
                + lattice.backward()[lattice.targets]
            )
            posterior = np.exp(edge_log_probs - forward[lattice.ends][word_indices])
            expected_counts += np.bincount(
                lattice.pieces,
                posterior * counts[chunk][word_indices],
                len(expected_counts),
            )
        return expected_counts


def to_log_probabilities(weights: np.ndarray) -> np.ndarray:
    return np.log(
        weights / weights.sum(), out=np.full(len(weights), -np.inf), where=weights > 0
    )


class _Lattice:
    """Segmentation lattice for a batch of words, with one state per byte boundary and one edge per piece match."""

    def __init__(self, pieces: SubwordVocabulary, words: pa.Array):
        data, offsets = utf8_bytes(
            pc.binary_replace_slice(words.cast(pa.large_binary()), 0, 0, b" ")
        )
        symbols = np.insert(data.astype(np.int16), offsets[1:], -1)
        offsets = offsets + np.arange(len(offsets))
        self.starts = offsets[:-1]
        self.ends = offsets[1:] - 1
        self.words = offsets_to_parent_indices(offsets)

        edges = []
        sources = np.arange(len(symbols))
        nodes = np.zeros(len(symbols), np.int64)
        for length in count(1):
            symbol = symbols[sources + length - 1]
            transitions = nodes * 256 + symbol
            nodes = np.searchsorted(pieces.steps, transitions, side="right")
            is_match = (symbol >= 0) & (pieces.steps[nodes - 1] == transitions)
            if not is_match.any():
                break
            sources = sources[is_match]
            nodes = nodes[is_match]
            is_terminal = np.isfinite(pieces.log_probabilities[nodes])
            edges.append(
                (
                    sources[is_terminal],
                    sources[is_terminal] + length,
                    nodes[is_terminal],
                )
            )
        self.sources, self.targets, self.pieces = map(np.concatenate, zip(*edges))
        self.weights = pieces.log_probabilities[self.pieces]

    def forward(self) -> np.ndarray:
        return self._sweep(self.starts, self.sources, self.targets)

    def backward(self) -> np.ndarray:
        return self._sweep(self.ends, self.targets, self.sources)

    def _sweep(
        self, origins: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return each state's log-sum-exp over all paths from its word's origin, vectorised across words."""
        distances = np.abs(targets - origins[self.words[targets]])
        order = np.argsort(
            distances.astype(np.min_scalar_type(distances.max())), kind="stable"
        )
        sources = sources[order]
        targets = targets[order]
        weights = self.weights[order]
        log_probs = np.full(len(self.words), -np.inf)
        log_probs[origins] = 0
        for start, stop in pairwise(np.cumsum(np.bincount(distances)).tolist()):
            np.logaddexp.at(
                log_probs,
                targets[start:stop],
                log_probs[sources[start:stop]] + weights[start:stop],
            )
        return log_probs
