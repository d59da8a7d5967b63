"""Word shingle sets, their MinHash signatures, and exact Jaccard comparison within small groups."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame

from tickweave.llm.words import (
    Words,
    to_list_array,
    to_struct_array,
    chunk_batches,
    lengths_to_offsets,
    combine_hashes,
    offsets_to_parent_indices,
    rolling_hashes,
    make_text_udf,
    hash_windows,
)

NUM_MINHASHES = 128

# Maximum number of cells in each incidence matrix used to count shared shingles.
_MATRIX_CELLS = 2**22


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. A text with fewer than ``width`` words is one shingle."""
    tokenized = Words.of(pc.ascii_lower(texts))
    word_hashes = tokenized.hashes()
    shingles, _, offsets = hash_windows(word_hashes, tokenized.bounds, width)
    shingle_sets = [
        _sorted_unique(text_shingles)
        for text_shingles in np.split(shingles, offsets[1:-1])
    ]
    for text_idx in np.flatnonzero(
        (tokenized.lengths > 0) & (tokenized.lengths < width)
    ):
        text_hashes = word_hashes[
            tokenized.bounds[text_idx] : tokenized.bounds[text_idx + 1]
        ]
        shingle_sets[text_idx] = combine_hashes(
            rolling_hashes(text_hashes, len(text_hashes)), np.uint64(len(text_hashes))
        )
    return shingle_sets


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def shingle_hashes_column(text_col: Column, width: int) -> Column:
    def hash_shingles(texts: pa.Array) -> pa.Array:
        shingle_sets = compute_shingle_sets(texts, width)
        return to_list_array(
            np.concatenate(shingle_sets).view(np.int64),
            lengths_to_offsets(list(map(len, shingle_sets))),
        )

    return make_text_udf(hash_shingles, "array<long>")(text_col)


def minhash_sketch(text_col: Column, width: int, seed: int) -> Column:
    """Return a struct of ``n_shingles``, a 128-bit ``digest`` of the shingle set, and the MinHash signature ``tokens``.

    Two signatures match at any given position with probability equal to the Jaccard similarity of their sets.
    """
    multipliers = np.random.default_rng(seed).integers(
        2**32, size=NUM_MINHASHES, dtype=np.uint32
    ) | np.uint32(1)

    def compute_sketches(texts: pa.Array) -> pa.Array:
        shingle_sets = compute_shingle_sets(texts, width)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        truncated_hashes = (np.concatenate(shingle_sets) >> np.uint64(32)).astype(
            np.uint32
        )
        nonempty_indices = np.flatnonzero(sizes)
        starts = lengths_to_offsets(sizes)[nonempty_indices]
        signatures = np.zeros((len(shingle_sets), NUM_MINHASHES), np.uint32)
        for hash_idx, multiplier in enumerate(multipliers):
            signatures[nonempty_indices, hash_idx] = np.minimum.reduceat(
                truncated_hashes * multiplier, starts
            )
        return to_struct_array(
            n_shingles=sizes,
            digest=pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
            tokens=to_list_array(
                signatures.view(np.int32).ravel(),
                np.arange(len(shingle_sets) + 1) * NUM_MINHASHES,
            ),
        )

    return make_text_udf(
        compute_sketches, "n_shingles long, digest binary, tokens array<int>"
    )(text_col)


def compare_within_tiles(tiles: DataFrame, width: int, percent: int) -> DataFrame:
    """Compare full shingle sets pairwise within each small tile of ``tiles`` (tile, set_id, text).

    Returns (source, target) edges that preserve each tile's connected components, with fewer edges than texts per tile.
    """

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for complete_tiles in _iter_complete_tiles(batches, width):
            sources = np.concatenate([set_ids for set_ids, _ in complete_tiles])
            targets = np.concatenate(
                [
                    np.array(set_ids)[
                        _find_component_roots(
                            _build_jaccard_adjacency(shingle_sets, percent)
                        )
                    ]
                    for set_ids, shingle_sets in complete_tiles
                ]
            )
            yield pa.record_batch({"source": sources, "target": targets}).filter(
                sources != targets
            )

    return (
        tiles.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(build_edges, "source long, target long")
    )


def _iter_complete_tiles(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[list[tuple[list, list]]]:
    """Yield lists of complete tiles as (set IDs, shingle sets). Input rows must be sorted by tile."""
    tiles, current_tile = [], None
    for chunk in chunk_batches(batches):
        shingle_sets = compute_shingle_sets(chunk["text"], width)
        for tile, set_id, shingles in zip(
            chunk["tile"].to_pylist(), chunk["set_id"].to_pylist(), shingle_sets
        ):
            if tile != current_tile:
                tiles.append(([], []))
                current_tile = tile
            tiles[-1][0].append(set_id)
            tiles[-1][1].append(shingles)
        if len(tiles) > 1:
            yield tiles[:-1]
            tiles = tiles[-1:]
    if tiles:
        yield tiles


def _build_jaccard_adjacency(
    shingle_sets: list[np.ndarray], percent: int
) -> np.ndarray:
    """Return a boolean adjacency matrix of the set pairs whose Jaccard similarity meets the ``percent`` threshold."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    shingles = np.concatenate(shingle_sets)
    sort_order = np.argsort(shingles, kind="stable")
    is_duplicate = np.concatenate(
        [[False], np.diff(shingles[sort_order]) == 0, [False]]
    )
    is_shared = is_duplicate[:-1] | is_duplicate[1:]
    rows = offsets_to_parent_indices(lengths_to_offsets(sizes))[sort_order][is_shared]
    columns = np.cumsum(~is_duplicate[:-1][is_shared]) - 1

    intersection_sizes = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    column_count = columns.max(initial=-1) + 1
    block_size = max(_MATRIX_CELLS // len(shingle_sets), 1)
    for block_start in range(0, column_count, block_size):
        block = slice(
            *np.searchsorted(columns, [block_start, block_start + block_size])
        )
        incidence = np.zeros(
            (len(shingle_sets), min(block_size, column_count - block_start)), np.float32
        )
        incidence[rows[block], columns[block] - block_start] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersection_sizes, sizes)
    return 100 * intersection_sizes >= percent * (
        sizes[:, None] + sizes - intersection_sizes
    )


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest node index in each node's connected component."""
    roots = adjacency.argmax(axis=1)
    while (
        (min_neighbour_roots := np.where(adjacency, roots, len(roots)).min(axis=1))
        < roots
    ).any():
        roots = min_neighbour_roots[min_neighbour_roots]
    return roots
