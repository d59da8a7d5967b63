"""Build training token files from raw documents: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes a SparkSession, the previous stage's output, and the data directory containing ``labels.parquet``
and ``benchmark.parquet``. All stages except the last preserve the input columns, regardless of their names, and
return an empty DataFrame for empty input. Texts are never truncated. See each stage for how it handles nulls, empty
texts and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession

from tickweave.folders import resolve_output_folder
from tickweave.llm.decontamination import drop_contaminated
from tickweave.llm.mixing import mix_sources
from tickweave.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from tickweave.llm.quality import QualityClassifier
from tickweave.llm.queries import (
    TRAINING_MIX,
    export_tokens,
    read_documents,
    read_table,
    training_labels,
)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the quality classifier. Scores depend only on the text; null is treated as empty.

    If no documents are labelled, all are kept.
    """
    return QualityClassifier.fit(
        docs, training_labels(spark, sf_dir, "quality")
    ).keep_good(docs)


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the one with the lowest ID.

    Null IDs sort last, and identical rows are kept once. Null texts and texts with no words never match other documents.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a verbatim or edited benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample each document up to twice, preserving its ID, so that every source meets its target word count.

    Null is treated as its own source. Identical rows are sampled equally often, and texts with no words are dropped.
    """
    return mix_sources(docs, TRAINING_MIX)


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write token files, then read back and return each row's ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    Null and empty texts encode to just the end token. Duplicate rows are all written, and null IDs sort last.
    """
    return export_tokens(docs, output_dir)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", keep_one_of_each_copy),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_to_target_weights),
    ("token_files", write_token_ids),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage's output is written as Parquet to ``output_dir/<stage name>`` and read back by the next stage. Token
    files are written to ``output_dir/tokens``. ``output_dir`` defaults to a new directory in ``spark.checkpoint.dir``.
    """
    output_root = resolve_output_folder(spark, output_dir, "corpus")
    docs = read_documents(spark, sf_dir)
    *selection_stages, (last_name, last_stage) = STAGES
    for name, stage in selection_stages:
        docs = (output_root / name).save(stage(spark, docs, sf_dir))
    return (output_root / last_name).save(
        last_stage(spark, docs, sf_dir, (output_root / "tokens").uri)
    )
