"""The words of a batch of texts as flat arrays, for use inside tasks.

Lists of unequal length are kept as one array of values and an array of *bounds*: list ``i`` is
``values[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Texts are worked on in portions of about this size, so that a task's memory does not depend on its batch.
CHUNK_BYTES = 2 * 2**20

# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(bounds: np.ndarray) -> np.ndarray:
    """The number of the list that each value belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for each pair, end to end."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def segment_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """The sum of each list; zero for an empty one."""
    filled = np.diff(bounds) > 0
    partial = np.add.reduceat(values, bounds[:-1][filled], dtype=dtype)
    totals = np.zeros((len(filled), *values.shape[1:]), partial.dtype)
    totals[filled] = partial
    return totals


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values and bounds of lists without nulls."""
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and bounds of texts without nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into runs that exceed ``limit`` by less than their last item."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // limit, prepend=-1)
    )
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def chunk_texts(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    return chunk_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def chunk_batches(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """A task's rows, in portions by the size of their ``text``."""
    for batch in batches:
        yield from (batch[part] for part in chunk_texts(batch["text"], limit))
        _release_memory()


def _release_memory() -> None:
    """Workers live long, and Arrow's allocator and NumPy's would each hold on to the most that it ever needed."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def make_text_udf(
    compute: Callable[..., pa.Array], returns: str
) -> Callable[..., Column]:
    """A column function that passes its arguments, texts first, to ``compute`` in portions of bounded size."""

    def in_portions(*columns: pa.Array) -> pa.Array:
        parts = [
            compute(*(column[part] for column in columns))
            for part in chunk_texts(columns[0])
        ]
        _release_memory()
        return pa.concat_arrays(parts)

    in_portions.__name__ = compute.__name__
    return arrow_udf(in_portions, returns)


def combine_hashes(left: np.ndarray, right: np.ndarray | np.uint64) -> np.ndarray:
    """The hash of an ordered pair of 64-bit hashes."""
    mixed = left * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed += right
    return mixed


def hash_strings(strings: pa.Array) -> np.ndarray:
    spelled = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, spelled), np.uint64, len(spelled))


@dataclass(frozen=True)
class Words:
    """The words of some texts, as ``codes`` into the ``vocabulary`` of their distinct words."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """The runs of characters other than space, tab, line feed, vertical tab, form feed and carriage return."""
        trimmed = pc.ascii_trim_whitespace(texts)
        lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = lists.flatten().dictionary_encode()
        lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), lengths_to_offsets(lengths)
        )

    @classmethod
    def folded(cls, texts: pa.Array) -> Words:
        """The runs of letters and digits in lower case, which survive changes of case and punctuation."""
        raw = cls.of(texts)
        parts = cls.of(
            pc.replace_substring_regex(
                pc.utf8_lower(raw.vocabulary), r"[^\pL\pM\pN]+", " "
            )
        )
        part_counts = parts.lengths[raw.codes]
        codes = parts.codes[concat_ranges(parts.bounds[raw.codes], part_counts)]
        return cls(parts.vocabulary, codes, lengths_to_offsets(part_counts)[raw.bounds])

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, which is the same in every batch."""
        return hash_strings(self.vocabulary)[self.codes]

    def tally(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each text's distinct words: their codes, their counts and the bounds of both."""
        return tally(self.codes, self.bounds)


def tally(
    numbers: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct 32-bit numbers of each list, their counts and the bounds of both."""
    pairs, counts = np.unique(
        offsets_to_parent_indices(bounds) << 32 | numbers, return_counts=True
    )
    return (
        pairs & 0xFFFFFFFF,
        counts,
        np.searchsorted(pairs, np.arange(len(bounds)) << 32),
    )


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """The hash of the ``width`` words from each position on, wherever so many are left."""
    if width == 1:
        return hashes
    count = max(len(hashes) - width + 1, 0)
    if width % 2:
        return combine_hashes(
            rolling_hashes(hashes, width - 1)[:count], hashes[width - 1 :]
        )
    halves = rolling_hashes(hashes, width // 2)
    return combine_hashes(halves[:count] ^ np.uint64(width), halves[width // 2 :])


def hash_windows(
    hashes: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The runs of ``width`` words within one text: their hashes, their first words and the bounds of both."""
    counts = np.maximum(np.diff(bounds) - width + 1, 0)
    starts = concat_ranges(bounds[:-1], counts)
    return rolling_hashes(hashes, width)[starts], starts, lengths_to_offsets(counts)
