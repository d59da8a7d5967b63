"""Remove passages repeated anywhere in a corpus, using sharded Aho-Corasick automata.

Documents are shuffled once into evenly sized shards, and each shard is processed in three passes:

1. Emit a short fingerprint for each distinct window and aggregate its count across the corpus.
2. Find candidate passages in which every window has the same count, greater than one. A candidate is verified if
   its exact text was found that many times. The rest are verified per window to rule out fingerprint collisions.
3. Compile the shard's verified passages into automata and scan its documents for matches.

Word positions are never shuffled, and even a passage shared by a third of all documents costs one row per shard.
Each automaton scans only the documents that can match it, so the work scales linearly with the corpus.
"""

import hashlib
import math
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tickweave.folders import Workspace, materialize
from tickweave.functions import column_named
from tickweave.llm.frames import text_or_empty
from tickweave.llm.words import (
    Words,
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    chunk_texts,
    utf8_bytes,
    hash_windows,
)

_RESULT_SCHEMA = "n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>, kept_text string"

# These two constants limit automaton depth, because the library traverses automata recursively.
_MAX_PASSAGE_WINDOWS = 400
_LETTERS_PER_WORD = 3

_MAX_VERBATIM_BYTES = 64

# Estimated per-row overhead in a shard, excluding the text.
_ROW_BYTES = 64
_SHARDS_PER_BUCKET = 2


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, min_shard_bytes: int = 4 * 2**20
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once in the corpus.

    All occurrences are removed, including repeats within a document. Words must match exactly; whitespace may differ.
    Returns the input columns, with ``text`` replaced by ``n_words``, ``n_removed``, ``removed_spans`` (word
    indices, end exclusive) and ``kept_text`` (the remaining words, joined by single spaces).

    Nothing is removed from texts that are null, empty or shorter than the window. Duplicate rows count as separate
    occurrences and are salted across shards if they would overflow one. Ids may be null or non-unique. Long texts
    and words are never truncated. Empty input returns no rows, and columns with the output names are overwritten.

    Above 250 GB, shard size grows with the square root of the corpus size (to 80 MB at 100 TB), which limits both
    the text per task and the shuffle data it receives from other shards.
    """
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    passthrough = struct(
        *map(column_named, docs.drop("text", *result_schema.names).columns)
    )
    packed = docs.select(
        xxhash64("doc_id", "text").alias("lot"),
        text_or_empty().alias("text"),
        passthrough.alias("others"),
    )
    num_shards, shard_bytes, skewed_keys = _plan_shards(packed, min_shard_bytes)
    buckets = math.ceil(num_shards / _SHARDS_PER_BUCKET)
    sharded = _salt_skewed_keys(packed, skewed_keys).select(
        pmod("lot", lit(num_shards)).alias("shard"), "text", "others"
    )

    fingerprints = sharded.groupBy("shard").applyInArrow(
        lambda rows: _count_shard_fingerprints(rows, window, buckets),
        "shard long, bucket long, prints binary, counts binary",
    )
    totals = fingerprints.groupBy("bucket").applyInArrow(
        _aggregate_fingerprint_counts, "shard long, bucket long, totals binary"
    )
    candidates = _cogroup_by_shard(sharded, totals).applyInArrow(
        lambda rows, global_counts: _find_candidate_passages(
            rows, global_counts, window, buckets
        ),
        "shard long, passage binary, expected long, found long",
    )
    cleaned = _cogroup_by_shard(
        sharded, _verify_candidate_passages(candidates, window)
    ).applyInArrow(
        lambda rows, passages: _cut_out(rows, passages, shard_bytes // 2),
        StructType([sharded.schema["others"], *result_schema]),
    )
    return cleaned.select("others.*", *result_schema.names)


def _plan_shards(rows: DataFrame, min_shard_bytes: int) -> tuple[int, int, list[int]]:
    """Return the shard count, the shard size in bytes and the skewed keys whose duplicate rows exceed that size."""
    size = F.sum(octet_length("text").cast("long") + _ROW_BYTES).alias("bytes")
    with Workspace(rows.sparkSession, "shards") as workspace:
        key_stats = workspace.save(
            rows.groupBy("lot").agg(size, F.count("*").alias("copies"))
        )
        corpus_bytes = key_stats.agg(F.sum("bytes")).first()[0] or 0
        shard_bytes = max(min_shard_bytes, math.isqrt(corpus_bytes * _ROW_BYTES))
        num_shards = max(
            math.ceil(corpus_bytes / shard_bytes),
            4 * rows.sparkSession.sparkContext.defaultParallelism,
        )
        # The collect is bounded: each skewed key exceeds a shard, so there are fewer such keys than shards.
        skewed_keys = (
            key_stats.filter((col("copies") > 1) & (col("bytes") > shard_bytes))
            .select("lot")
            .collect()
        )
    return num_shards, shard_bytes, [row.lot for row in skewed_keys]


def _salt_skewed_keys(rows: DataFrame, skewed_keys: list[int]) -> DataFrame:
    """Assign a new key to each row with a skewed key, materializing those rows so task retries see the same keys."""
    if not skewed_keys:
        return rows
    is_skewed = col("lot").isin(skewed_keys)
    salted = rows.filter(is_skewed).withColumn(
        "lot", xxhash64(monotonically_increasing_id())
    )
    return rows.filter(~is_skewed).union(materialize(salted, "repeated-rows"))


def _cogroup_by_shard(sharded: DataFrame, messages: DataFrame):
    """Cogroup documents and ``messages`` by shard, re-aliasing columns to avoid ambiguity from shared lineage."""
    return (
        sharded.toDF(*sharded.columns)
        .groupBy("shard")
        .cogroup(messages.groupBy("shard"))
    )


def _verify_candidate_passages(candidates: DataFrame, window: int) -> DataFrame:
    """Return each shard's passages whose exact text repeats. Window partitions hold at most one row per shard."""
    count_matches = F.sum("found").over(
        Window.partitionBy("passage", "expected")
    ) == col("expected")
    checked = candidates.withColumn("whole", count_matches)
    unverified = checked.filter(~col("whole")).select("shard", "passage", "found")
    windows = unverified.groupBy("shard").applyInArrow(
        lambda rows: _split_into_windows(rows, window), unverified.schema
    )
    repeated = windows.withColumn(
        "total", F.sum("found").over(Window.partitionBy("passage"))
    ).filter("total > 1")
    return (
        checked.filter("whole")
        .select("shard", "passage")
        .union(repeated.select("shard", "passage"))
    )


def _window_keys(
    words: Words, window: int, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's key (bucket and 32-bit fingerprint packed into one integer) and starting word index."""
    hashes, starts, _ = hash_windows(words.hashes(), words.bounds, window)
    return hashes % np.uint64(buckets << 32), starts


def _compress_counts(counts: np.ndarray) -> bytes:
    return zstandard.compress(counts.astype("<i8").tobytes(), 1)


def _decompress_counts(compressed: pa.ChunkedArray) -> list[np.ndarray]:
    return [
        np.frombuffer(zstandard.decompress(counts), "<i8")
        for counts in compressed.to_pylist()
    ]


def _count_shard_fingerprints(rows: pa.Table, window: int, buckets: int) -> pa.Table:
    """Return a shard's sorted distinct fingerprints and their counts, as one row per bucket."""
    keys, counts = np.unique(
        _window_keys(_tokenize(rows), window, buckets)[0], return_counts=True
    )
    bucket_ids, starts, sizes = np.unique(
        keys >> np.uint64(32), return_index=True, return_counts=True
    )
    bucket_slices = [slice(start, start + size) for start, size in zip(starts, sizes)]
    return pa.table(
        {
            "shard": pa.repeat(rows["shard"][0], len(bucket_ids)),
            "bucket": bucket_ids.astype(np.int64),
            "prints": pa.array(
                [keys[part].astype("<u4").tobytes() for part in bucket_slices],
                pa.binary(),
            ),
            "counts": pa.array(
                [_compress_counts(counts[part]) for part in bucket_slices], pa.binary()
            ),
        }
    )


def _aggregate_fingerprint_counts(bucket: pa.Table) -> pa.Table:
    """Return corpus-wide counts for each shard's fingerprints, preserving their order."""
    counts = _decompress_counts(bucket["counts"])
    _, inverse = np.unique(
        np.frombuffer(b"".join(bucket["prints"].to_pylist()), "<u4"),
        return_inverse=True,
    )
    totals = np.bincount(inverse, np.concatenate(counts))[inverse]
    totals_by_shard = np.split(
        totals, np.cumsum([len(shard_counts) for shard_counts in counts])[:-1]
    )
    return bucket.select(["shard", "bucket"]).append_column(
        "totals", pa.array(map(_compress_counts, totals_by_shard), pa.binary())
    )


def _find_candidate_passages(
    rows: pa.Table, global_counts: pa.Table, window: int, buckets: int
) -> pa.Table:
    """Merge repeated windows into passages, splitting where the global count changes so shards agree on boundaries."""
    passage_counts = Counter()
    if global_counts.num_rows:
        words = _tokenize(rows)
        keys, starts = _window_keys(words, window, buckets)
        totals = np.concatenate(
            _decompress_counts(global_counts.sort_by("bucket")["totals"])
        )
        totals = totals[np.unique(keys, return_inverse=True)[1]]
        starts = starts[totals > 1]
        totals = totals[totals > 1]
        stream, offsets = _join_words(words)
        for first, last in _equal_count_runs(starts, totals):
            passage_counts[
                stream[offsets[starts[first]] : offsets[starts[last] + window] + 1],
                int(totals[first]),
            ] += 1
    return pa.table(
        {
            "shard": pa.repeat(rows["shard"][0], len(passage_counts)),
            "passage": pa.array(
                [passage for passage, _ in passage_counts], pa.binary()
            ),
            "expected": pa.array([total for _, total in passage_counts], pa.int64()),
            "found": pa.array(list(passage_counts.values()), pa.int64()),
        }
    )


def _equal_count_runs(
    starts: np.ndarray, totals: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Return the first and last index of each run of adjacent windows with the same total."""
    index = np.arange(len(starts))
    is_run_start = (np.diff(starts, prepend=-2) != 1) | (
        np.diff(totals, prepend=0) != 0
    )
    run_starts = np.flatnonzero(
        (index - np.maximum.accumulate(index * is_run_start)) % _MAX_PASSAGE_WINDOWS
        == 0
    )
    return zip(
        run_starts.tolist(), (np.append(run_starts[1:], len(starts)) - 1).tolist()
    )


def _split_into_windows(passages: pa.Table, window: int) -> pa.Table:
    window_counts = Counter()
    for passage, count in zip(
        passages["passage"].to_pylist(), passages["found"].to_pylist()
    ):
        space_offsets = np.flatnonzero(
            np.frombuffer(passage, np.uint8) == ord(" ")
        ).tolist()
        for start, end in zip(space_offsets, space_offsets[window:]):
            window_counts[passage[start : end + 1]] += count
    shard = pa.repeat(passages["shard"][0], len(window_counts))
    return pa.table(
        {
            "shard": shard,
            "passage": pa.array(list(window_counts), pa.binary()),
            "found": list(window_counts.values()),
        }
    )


def _tokenize(rows: pa.Table) -> Words:
    return Words.of(rows["text"].combine_chunks())


def _encode_vocabulary(words: Words) -> pa.Array:
    """Encode the vocabulary as it appears in passages, replacing overlong words with their SHA-256 digests."""
    vocabulary = words.vocabulary.cast(pa.binary())
    is_overlong = pc.greater(pc.binary_length(vocabulary), _MAX_VERBATIM_BYTES)
    digests = [
        b"\t" + hashlib.sha256(word).hexdigest().encode()
        for word in vocabulary.filter(is_overlong).to_pylist()
    ]
    return pc.replace_with_mask(vocabulary, is_overlong, pa.array(digests, pa.binary()))


def _join_words(words: Words) -> tuple[bytes, np.ndarray]:
    """Return all words as bytes, separated and surrounded by single spaces, along with the offset of each space."""
    stream, offsets = utf8_bytes(
        pc.binary_replace_slice(_encode_vocabulary(words), 0, 0, b" ").take(words.codes)
    )
    return stream.tobytes() + b" ", offsets


def _build_compact_codes(vocabulary_size: int) -> np.ndarray:
    """Build a short fixed-width code per word. Positions use disjoint alphabets, so no match can start mid-word."""
    base = math.floor(vocabulary_size ** (1 / _LETTERS_PER_WORD)) + 1
    positions = np.arange(_LETTERS_PER_WORD)
    return (
        np.arange(vocabulary_size)[:, None] // base**positions % base
        + base * positions
        + 1
    ).astype("<u2")


def _mark_matched_words(
    words: Words, passages: pa.Array, automaton_bytes: int
) -> np.ndarray:
    """Return a mask of the words covered by Aho-Corasick matches of ``passages``, which must come from ``words``.

    An automaton needs one state per character, so both the text and the passages are encoded with compact codes.
    """
    vocabulary = _encode_vocabulary(words)
    compact_codes = _build_compact_codes(len(words.vocabulary))
    encoded_text = compact_codes[words.codes].tobytes().decode("utf-16-le")
    doc_indices = offsets_to_parent_indices(words.bounds)
    coverage_deltas = np.zeros(len(words.codes) + 1, np.int64)
    for chunk in chunk_texts(passages, automaton_bytes):
        passage_words = pc.split_pattern(pc.binary_slice(passages[chunk], 1, -1), " ")
        patterns = (
            compact_codes[pc.index_in(passage_words.flatten(), vocabulary).to_numpy()]
            .tobytes()
            .decode("utf-16-le")
        )
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for start, stop in pairwise(passage_words.offsets.to_pylist()):
            automaton.add_word(
                patterns[start * _LETTERS_PER_WORD : stop * _LETTERS_PER_WORD],
                stop - start,
            )
        automaton.make_automaton()
        last_char_indices, word_counts = np.fromiter(
            automaton.iter(encoded_text), np.dtype((np.int64, 2))
        ).T
        ends = last_char_indices // _LETTERS_PER_WORD + 1
        in_same_doc = doc_indices[ends - word_counts] == doc_indices[ends - 1]
        np.add.at(coverage_deltas, (ends - word_counts)[in_same_doc], 1)
        np.add.at(coverage_deltas, ends[in_same_doc], -1)
    return np.cumsum(coverage_deltas[:-1]) > 0


def _cut_out(rows: pa.Table, passages: pa.Table, automaton_bytes: int) -> pa.Table:
    words = _tokenize(rows)
    is_removed = _mark_matched_words(
        words, passages["passage"].combine_chunks(), automaton_bytes
    )
    kept_offsets = lengths_to_offsets(~is_removed)[words.bounds]
    kept_words = to_list_array(
        words.vocabulary.cast(pa.string()).take(words.codes[~is_removed]), kept_offsets
    )
    return pa.table(
        {
            "others": rows["others"],
            "n_words": words.lengths,
            "n_removed": words.lengths - np.diff(kept_offsets),
            "removed_spans": _mask_to_spans(np.flatnonzero(is_removed), words.bounds),
            "kept_text": pc.binary_join(kept_words, " "),
        }
    )


def _mask_to_spans(word_indices: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Merge consecutive word indices into per-document (start, end) spans, end exclusive."""
    doc_indices = np.searchsorted(offsets, word_indices, side="right") - 1
    run_starts = np.flatnonzero(np.diff(word_indices + doc_indices, prepend=-2) != 1)
    starts = word_indices[run_starts] - offsets[doc_indices[run_starts]]
    spans = to_struct_array(
        start=starts, end=starts + np.diff(run_starts, append=len(word_indices))
    )
    return to_list_array(spans, np.searchsorted(word_indices[run_starts], offsets))
