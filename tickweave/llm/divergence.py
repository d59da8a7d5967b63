"""Document quality filters based on distribution divergence, using only native DataFrame operations.

Prose in a given language has a stable distribution of character classes and common words. Each document's two
histograms are compared with its language's reference by Jensen-Shannon distance, from 0 (identical) to 1 (disjoint).
All metrics are computed per row, so no text is shuffled as long as the references can be broadcast.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_min,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    median,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    rint,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tickweave.folders import materialize, new_temp_location
from tickweave.limits import MAX_BROADCAST_BYTES
from tickweave.llm.frames import (
    WORD_PATTERN,
    join_lookup,
    let,
    alias_columns,
    text_or_empty,
    with_struct_fields,
)

# Bins of the character histogram. One extra bin counts all other characters.
CHARACTER_CLASSES = {
    "lower": r"\p{Ll}+",
    "space": r"[\x20\x09-\x0D]+",
    "upper": r"\p{Lu}+",
    "caseless": r"[\p{L}\p{M}]+",
    "digit": r"\p{N}+",
    "symbol": r"[#*$%&|<>]+",
    "punctuation": r"\p{P}+",
}

_REPEAT_WINDOW = 3

# Approximate number of languages per search block when the references are too large to broadcast.
_BLOCK_LANGUAGES = 16


@dataclass(frozen=True)
class DivergenceThresholds:
    """Thresholds a document must meet to pass the filter.

    A document needs at least ``min_words`` words, with at most ``max_repeat_percent`` of them in repeated trigrams.
    Short documents diverge from their reference through sampling noise, so each squared distance may exceed its
    squared threshold by ``chance_allowance`` times the expected noise for that sample size.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_character_distance: float = 0.2
    max_word_distance: float = 0.25
    chance_allowance: float = 2.0


def build_language_references(
    docs: DataFrame, common_words: int = 16, min_words: int = 1000
) -> DataFrame:
    """Build reference distributions for each ``lang`` with at least ``min_words`` words, using all its documents.

    Returns ``lang``, ``words`` (the total count), ``character_shares``, ``common_words`` and ``word_shares``, whose
    last entry covers all other words. Character shares are medians across documents, making them robust to outliers.
    Ties in word count are broken by code point order. Rows with a null language or empty text are ignored.
    """
    valid_docs = docs.filter(col("lang").isNotNull() & (col("text") != "")).select(
        "lang", "text"
    )
    shares = valid_docs.select(
        "lang",
        posexplode(_normalize_counts(_count_character_classes(col("text")))).alias(
            "bin", "share"
        ),
    )
    # Rounding leaves about 1,000 distinct values, which makes the exact median as cheap as a sum.
    medians = shares.groupBy("lang", "bin").agg(
        median(rint(col("share") * 1000)).alias("share")
    )
    shares_by_bin = sort_array(collect_list(struct("bin", "share")))["share"]
    char_shares = medians.groupBy("lang").agg(
        _normalize_counts(shares_by_bin).alias("character_shares")
    )

    counts = (
        valid_docs.select("lang", explode(_extract_words(col("text"))).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    totals = (
        counts.groupBy("lang")
        .agg(F.sum("count").alias("words"))
        .filter(col("words") >= min_words)
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "word"))
    ranked = counts.withColumn("rank", rank).filter(col("rank") <= common_words)
    top_words = ranked.groupBy("lang").agg(
        sort_array(collect_list(struct("rank", "word", "count"))).alias("top")
    )

    word_shares = _normalize_counts(
        _append_remainder(col("top.count"), col("words"))
    ).alias("word_shares")
    references = totals.join(char_shares, "lang").join(top_words, "lang")
    columns = [
        "lang",
        "words",
        "character_shares",
        col("top.word").alias("common_words"),
        word_shares,
    ]
    return materialize(references.select(*columns), "languages")


def with_divergence_metrics(
    docs: DataFrame,
    references: DataFrame,
    thresholds: DivergenceThresholds = DivergenceThresholds(),
) -> DataFrame:
    """Add quality metrics and a ``kept`` flag to ``docs`` (text, lang).

    The count columns are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.
    ``base_failed`` flags text that is too short (including null or empty) or too repetitive. These rows are rejected
    without a comparison. All other rows get ``reference_lang``, ``character_distance`` and ``word_distance``.

    A document whose language is null or has no reference falls back to the nearest reference. If there are no
    references, only the base rules apply. Each row is evaluated independently on its full text, including duplicates.
    Empty input returns no rows, and input columns with the same names as the output columns are overwritten.
    """
    location = new_temp_location(docs.sparkSession, "languages")
    joined, reference_col = join_lookup(
        docs, {"lang": col("lang")}, location.save_lookup(references), "left"
    )
    if location.size_bytes() <= MAX_BROADCAST_BYTES.of(docs.sparkSession):
        fallback = references.agg(collect_list(struct(*references.columns))).scalar()
        temp_cols = []
    else:
        nearest = _nearest_references(
            joined.filter(col(reference_col).isNull()), references, thresholds
        )
        joined, nearest_col = join_lookup(joined, _text_key(), nearest, "left")
        fallback = col(nearest_col)["candidates"]
        temp_cols = [nearest_col]
    candidates = when(col(reference_col).isNotNull(), array(reference_col)).otherwise(
        fallback
    )

    metrics = let(
        _parse_candidates(col(reference_col)),
        lambda document: _evaluate_document(document, thresholds),
    )
    return with_struct_fields(
        joined.withColumn(reference_col, candidates), metrics
    ).drop(reference_col, *temp_cols)


def jensen_shannon_distance(shares: Column, other_shares: Column) -> Column:
    """Return the base-2 Jensen-Shannon distance between two arrays that each sum to 1."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).otherwise(0.0)

    terms = zip_with(
        shares, other_shares, lambda p, q: (kl_term(p, q) + kl_term(q, p)) / 2
    )
    return sqrt(greatest(_array_sum(terms), lit(0.0)))


def _nearest_references(
    docs: DataFrame, references: DataFrame, thresholds: DivergenceThresholds
) -> DataFrame:
    """Return each text's key and a single-element ``candidates`` array holding its nearest reference.

    References are searched in blocks so that no single row has to hold all of them.
    """
    block_id = pmod(xxhash64("lang"), lit(references.count() // _BLOCK_LANGUAGES + 1))
    blocks = references.groupBy(block_id).agg(
        collect_list(struct(*references.columns)).alias("block")
    )

    def find_nearest_in_block(document: Column) -> Column:
        def score_reference(reference: Column) -> Column:
            return struct(
                _compare(document, reference, thresholds).alias("comparison"),
                reference.alias("reference"),
            )

        return array_min(transform(document["candidates"], score_reference))

    # Skip texts with no words: they have no histogram and fail the base rules anyway.
    pairs = (
        docs.select("text")
        .filter(col("text").rlike(WORD_PATTERN))
        .crossJoin(blocks.select("block"))
    )
    compared = pairs.select(
        *alias_columns(_text_key()),
        let(_parse_candidates(col("block")), find_nearest_in_block).alias("nearest"),
    )
    nearest = compared.groupBy(*_text_key()).agg(
        array(F.min("nearest")["reference"]).alias("candidates")
    )
    return new_temp_location(docs.sparkSession, "languages").save_lookup(nearest)


def _text_key() -> dict[str, Column]:
    return {"digest": sha2(text_or_empty(), 256)}


def _parse_candidates(candidates: Column) -> Column:
    text = text_or_empty()
    fields = {
        "text": text,
        "words": _extract_words(text),
        "characters": _count_character_classes(text),
        "candidates": candidates,
    }
    return struct(*alias_columns(fields))


def _evaluate_document(document: Column, thresholds: DivergenceThresholds) -> Column:
    words = document["words"]
    char_counts = document["characters"]
    bins = list(CHARACTER_CLASSES)
    lines = F.filter(
        split(document["text"], "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    metrics = {
        "n_words": size(words),
        "word_chars": _array_sum(char_counts) - char_counts[bins.index("space")],
        "n_symbols": char_counts[bins.index("symbol")],
        "n_dup_lines": let(
            lines,
            lambda nonblank_lines: size(nonblank_lines)
            - size(array_distinct(nonblank_lines)),
        ),
        "n_repeat_words": _count_repeated_words(words),
    }

    def apply_thresholds(counts: Column) -> Column:
        too_repetitive = (
            100 * counts["n_repeat_words"]
            > thresholds.max_repeat_percent * counts["n_words"]
        )
        base_failed = (
            counts["n_words"] < max(thresholds.min_words, 1)
        ) | too_repetitive
        comparisons = transform(
            document["candidates"],
            lambda reference: _compare(document, reference, thresholds),
        )
        return let(
            when(~base_failed, array_min(comparisons)),
            lambda nearest: struct(
                *alias_columns({name: counts[name] for name in metrics}),
                base_failed.alias("base_failed"),
                (~base_failed & coalesce(nearest["strain"] <= 1, lit(True))).alias(
                    "kept"
                ),
                *alias_columns(
                    {
                        name: nearest[name]
                        for name in (
                            "reference_lang",
                            "character_distance",
                            "word_distance",
                        )
                    }
                ),
            ),
        )

    return let(
        struct(
            *alias_columns(
                {name: value.cast("long") for name, value in metrics.items()}
            )
        ),
        apply_thresholds,
    )


def _compare(
    document: Column, reference: Column, thresholds: DivergenceThresholds
) -> Column:
    """Return a struct with the document's character and word distances from one reference.

    The struct sorts by its first field, ``strain``: the larger of the two distance-to-threshold ratios.
    """
    words = document["words"]
    char_counts = document["characters"]
    common_counts = transform(
        reference["common_words"],
        lambda word: size(words) - size(array_remove(words, word)),
    )
    distances = array(
        jensen_shannon_distance(
            _normalize_counts(char_counts), reference["character_shares"]
        ),
        jensen_shannon_distance(
            _normalize_counts(_append_remainder(common_counts, size(words))),
            reference["word_shares"],
        ),
    )

    def adjust_threshold(
        threshold: float, shares: Column, sample_size: Column
    ) -> Column:
        sampling_noise = (size(shares) - 1) / (8 * math.log(2) * sample_size)
        return sqrt(threshold**2 + thresholds.chance_allowance * sampling_noise)

    char_threshold = adjust_threshold(
        thresholds.max_character_distance,
        reference["character_shares"],
        _array_sum(char_counts),
    )
    word_threshold = adjust_threshold(
        thresholds.max_word_distance, reference["word_shares"], size(words)
    )
    return let(
        distances,
        lambda distance: struct(
            greatest(distance[0] / char_threshold, distance[1] / word_threshold).alias(
                "strain"
            ),
            reference["lang"].alias("reference_lang"),
            distance[0].alias("character_distance"),
            distance[1].alias("word_distance"),
        ),
    )


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def _count_character_classes(
    text: Column, patterns: Sequence[str] = tuple(CHARACTER_CLASSES.values())
) -> Column:
    """Count each character class by removing its matches, so that rarer classes only scan the remaining text."""
    if not patterns:
        return array(length(text))
    return let(
        regexp_replace(text, patterns[0], ""),
        lambda rest: concat(
            array(length(text) - length(rest)),
            _count_character_classes(rest, patterns[1:]),
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Sorting by hash makes duplicate n-grams adjacent."""
    starts = sequence(lit(0), size(words) - _REPEAT_WINDOW)
    hashes = transform(
        starts,
        lambda start: xxhash64(
            *(words[start + offset] for offset in range(_REPEAT_WINDOW))
        ),
    )

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["hash"].isin(
                get(ngrams, index - 1)["hash"], get(ngrams, index + 1)["hash"]
            )

        return sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        gaps = transform(
            duplicate_starts,
            lambda start, index: least(
                start - get(duplicate_starts, index - 1), lit(_REPEAT_WINDOW)
            ),
        )
        return _array_sum(gaps)

    sorted_ngrams = sort_array(
        transform(
            hashes,
            lambda ngram_hash, start: struct(
                ngram_hash.alias("hash"), start.alias("start")
            ),
        )
    )
    return when(
        size(words) > _REPEAT_WINDOW,
        let(let(sorted_ngrams, find_duplicate_starts), count_covered_words),
    ).otherwise(0)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _append_remainder(counts: Column, total: Column) -> Column:
    return let(
        counts,
        lambda values: concat(
            values.cast("array<double>"), array(total - _array_sum(values))
        ),
    )


def _normalize_counts(counts: Column) -> Column:
    def divide_by_total(values: Column) -> Column:
        return let(
            greatest(_array_sum(values), lit(1.0)),
            lambda total: transform(values, lambda n: n / total),
        )

    return let(counts, divide_by_total)
