"""Detection of verbatim or edited benchmark items in training documents, using seed matching and local alignment.

Seeds are the items' word n-grams, ignoring case and punctuation. A single scan extracts the passages that contain
seeds. These are joined to the items on their seeds, and each pair is scored by Smith-Waterman alignment. Frequent
seeds are never dropped, because leaked copies of an item make its seeds frequent.

The scan checks its n-grams against a single-hash Bloom filter of bounded size, so only candidate passages are
shuffled, regardless of benchmark size.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    shiftright,
    size,
    struct,
    zeroifnull,
)

from tickweave.folders import Workspace, materialize, new_temp_location
from tickweave.llm.alignment import MATCH, align
from tickweave.llm.frames import (
    document_key,
    join_lookup,
    alias_columns,
    text_or_empty,
    anti_join_documents,
)
from tickweave.llm.words import (
    Words,
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    concat_ranges,
    make_text_udf,
    hash_windows,
)
from tickweave.operators.lookup import ROW_COUNT, join_summary

# Strides, in words, for chunking items into parts and documents into passages. Each chunk spans up to two strides.
_PART_STRIDE = 64
_PASSAGE_STRIDE = 192

_FILTER_BITS_PER_SEED = 1024
_MAX_FILTER_BITS = 2**28


@dataclass(frozen=True)
class ContaminationConfig:
    """Thresholds for contamination detection.

    A passage is aligned with every item that shares at least ``min_seeds`` seeds of ``seed_words`` words with it,
    independently of other documents.

    An alignment counts as contamination if it scores at least as high as a verbatim match of ``min_share`` of the
    item. The required match length is at least ``least_words`` words (or the whole item, if shorter) and is capped at
    ``sure_words``. Items shorter than ``min_item_words`` are ignored.
    """

    seed_words: int = 3
    min_seeds: int = 2
    min_share: float = 0.5
    sure_words: int = 13
    least_words: int = 8
    min_item_words: int = 6


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return the best alignment between each document and each ``benchmark`` item (item_id, text) that contaminates it.

    The columns are ``doc_id``, ``text_hash``, ``item_id``, ``similarity`` (1 for a verbatim copy), ``score``, and the
    ``start`` and ``end`` offsets in the document's alphanumeric tokens. Items with identical words are reported under
    their minimum ID.
    """
    with Workspace(docs.sparkSession, "decontamination") as workspace:
        item_parts = workspace.save(_split_benchmark_items(benchmark, config))
        seeds = item_parts.select(
            "part", explode(array_distinct("seeds")).alias("seed")
        )
        chunk_udf = _make_chunking_udf(
            _PASSAGE_STRIDE,
            config.seed_words,
            _build_seed_filter(seeds),
            config.min_seeds,
        )
        passages = docs.select(
            *alias_columns(document_key()), inline(chunk_udf(text_or_empty()))
        )
        passages = workspace.save(
            passages.withColumn("passage", monotonically_increasing_id())
        )

        seed_matches = _join_on_seeds(passages, seeds)
        pairs = (
            seed_matches.groupBy("passage", "part")
            .count()
            .filter(col("count") >= config.min_seeds)
        )
        pairs = passages.join(pairs, "passage").join(
            workspace.save_lookup(item_parts.drop("seeds")), "part"
        )
        align_udf = arrow_udf(align, "score long, start long, end long")
        aligned = pairs.withColumn(
            "best", explode(array(align_udf("words", "item_words")))
        )

        part_length = size("item_words")
        score = col("best.score")
        required_words = greatest(
            part_length * config.min_share, lit(config.least_words)
        )
        matches = aligned.filter(
            score >= MATCH * least(required_words, part_length, lit(config.sure_words))
        )
        span = alias_columns(
            {bound: col("offset") + col("best")[bound] for bound in ("start", "end")}
        )
        best_match = F.max(
            struct((score / (MATCH * part_length)).alias("similarity"), score, *span)
        ).alias("best")
        keys = [*document_key(), "item_id"]
        return materialize(
            matches.groupBy(*keys).agg(best_match).select(*keys, "best.*"), "leaks"
        )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Add ``contaminated``, the matched item count ``n_items``, and the best match's ``item_id`` and ``similarity``.

    Clean documents get a null ``item_id`` and a similarity of 0. Null or empty text never matches on either side, and
    an empty benchmark leaves all documents clean. Long documents and items are searched in full. IDs may be null or
    duplicated; each row is evaluated on its own text. Empty input produces no rows, and output columns overwrite input
    columns of the same name.
    """
    best_match = min_by(
        struct("item_id", "similarity"), struct(-col("similarity"), "item_id")
    ).alias("closest")
    doc_matches = (
        find_contamination(docs, benchmark, config)
        .groupBy(*document_key())
        .agg(count("*").alias("items"), best_match)
    )
    joined, lookup_col = join_lookup(
        docs,
        document_key(),
        new_temp_location(docs.sparkSession, "leaks").save_lookup(doc_matches),
        "left",
    )
    match_summary = col(lookup_col)
    output_columns = {
        "contaminated": match_summary.isNotNull(),
        "n_items": zeroifnull(match_summary["items"]),
        "item_id": match_summary["closest"]["item_id"],
        "similarity": zeroifnull(match_summary["closest"]["similarity"]),
    }
    return joined.withColumns(output_columns).drop(lookup_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return the rows that ``flag_contaminated`` would mark as clean, with all columns unchanged."""
    contaminated_keys = (
        find_contamination(docs, benchmark, config).select(*document_key()).distinct()
    )
    return anti_join_documents(
        docs,
        new_temp_location(docs.sparkSession, "leaks").save_lookup(contaminated_keys),
    )


def _split_benchmark_items(
    benchmark: DataFrame, config: ContaminationConfig
) -> DataFrame:
    chunk_udf = _make_chunking_udf(_PART_STRIDE, config.seed_words)
    item_parts = benchmark.select("item_id", inline(chunk_udf(text_or_empty())))
    item_parts = item_parts.filter(size("words") >= config.min_item_words)
    distinct_parts = item_parts.groupBy(col("words").alias("item_words"), "seeds").agg(
        F.min("item_id").alias("item_id")
    )
    return distinct_parts.withColumn("part", monotonically_increasing_id())


def _join_on_seeds(passages: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return a (``passage``, ``part``) row for each shared seed. Frequent seeds are spread across tasks to avoid skew."""
    passage_seeds = passages.select("passage", explode("seeds").alias("seed"))
    seed_counts = passage_seeds.groupBy("seed").agg(count("*").alias(ROW_COUNT))
    parts_by_seed = seeds.groupBy("seed").agg(collect_list("part").alias("parts"))
    joined = join_summary(
        passage_seeds, seed_counts.join(parts_by_seed, "seed"), ["seed"], "passage"
    )
    return joined.select("passage", explode("parts").alias("part"))


def _build_seed_filter(seeds: DataFrame) -> Broadcast:
    """Build and broadcast a Bloom filter of the seeds. Reaching the size cap only increases the false positive rate."""
    num_bits = min(
        2 ** math.ceil(math.log2(_FILTER_BITS_PER_SEED * (seeds.count() + 1))),
        _MAX_FILTER_BITS,
    )
    bit_indices = seeds.select(pmod("seed", lit(num_bits)).cast("int").alias("slot"))
    bitmasks = (
        bit_indices.groupBy(shiftright("slot", 6))
        .agg(expr("bit_or(shiftleft(1L, slot % 64))"))
        .toArrow()
    )
    bits = np.zeros(num_bits // 64, np.int64)
    bits[bitmasks[0].to_numpy()] = bitmasks[1].to_numpy()
    return seeds.sparkSession.sparkContext.broadcast(bits)


def _might_contain(seeds: np.ndarray, bits: np.ndarray) -> np.ndarray:
    bit_indices = seeds.view(np.int64) & (64 * len(bits) - 1)
    return (bits[bit_indices >> 6] >> (bit_indices & 63) & 1).astype(bool)


def _make_chunking_udf(
    stride: int, width: int, seed_filter: Broadcast | None = None, min_seeds: int = 1
):
    """Return a UDF that splits text into chunks with 50% overlap and keeps those with at least ``min_seeds`` seeds."""

    def chunk_texts(texts: pa.Array) -> pa.Array:
        words = Words.folded(texts)
        hashes = words.hashes()
        seeds, seed_starts, _ = hash_windows(hashes, words.bounds, width)
        if seed_filter is not None:
            passes_filter = _might_contain(seeds, seed_filter.value)
            seeds, seed_starts = seeds[passes_filter], seed_starts[passes_filter]

        chunk_counts = np.maximum((words.lengths - 1) // stride, 1)
        text_indices = np.repeat(np.arange(len(texts)), chunk_counts)
        offsets = concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * stride
        starts = words.bounds[text_indices] + offsets
        lengths = np.minimum(words.lengths[text_indices] - offsets, 2 * stride)
        first_seed_indices = np.searchsorted(seed_starts, starts)
        seed_counts = (
            np.searchsorted(seed_starts, starts + lengths - width, side="right")
            - first_seed_indices
        )

        has_min_seeds = seed_counts >= min_seeds
        chunk_words, chunk_seeds = (
            to_list_array(
                values.view(np.int64)[
                    concat_ranges(range_starts[has_min_seeds], sizes[has_min_seeds])
                ],
                lengths_to_offsets(sizes[has_min_seeds]),
            )
            for values, range_starts, sizes in (
                (hashes, starts, lengths),
                (seeds, first_seed_indices, seed_counts),
            )
        )
        chunks = to_struct_array(
            offset=offsets[has_min_seeds], words=chunk_words, seeds=chunk_seeds
        )
        return to_list_array(
            chunks,
            np.searchsorted(text_indices[has_min_seeds], np.arange(len(texts) + 1)),
        )

    return make_text_udf(
        chunk_texts,
        "array<struct<offset: long, words: array<long>, seeds: array<long>>>",
    )
