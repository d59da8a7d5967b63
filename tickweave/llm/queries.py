"""Entry points that run each corpus operator on all documents, given a Spark session and a data directory.

The directory contains ``documents.parquet`` (doc_id, text, lang, source). Some queries also need ``labels.parquet``
(doc_id, quality, toxic) or ``benchmark.parquet`` (item_id, text). Vocabulary files are loaded from
``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from tickweave.folders import Location, resolve_output_folder
from tickweave.llm.decontamination import flag_contaminated
from tickweave.llm.divergence import with_divergence_metrics, build_language_references
from tickweave.llm.language_model import LatticeModel, read_pieces
from tickweave.llm.mixing import MixConfig, plan_mix
from tickweave.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from tickweave.llm.quality import QualityClassifier
from tickweave.llm.repeated_passages import remove_repeated_passages
from tickweave.llm.secret_scan import KNOWN_SECRET_PATTERNS, find_secrets
from tickweave.llm.token_files import checksum_token_files, write_token_files
from tickweave.llm.toxicity import ToxicityClassifier
from tickweave.sources.tables import repartition_if_small

TRAINING_MIX = MixConfig(weights=(5, 2, 1), volume=1.5, max_epochs=2)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet((Location(spark, data_dir) / f"{name}.parquet").uri)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents, repartitioning if the input files are too small for full parallelism."""
    return repartition_if_small(
        read_table(spark, data_dir, "documents"),
        Location(spark, data_dir) / "documents.parquet",
    )


def training_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Return the (doc_id, label) rows of the training split, which covers two thirds of the ids."""
    return (
        read_table(spark, data_dir, "labels")
        .filter(_assign_fold(3) != 1)
        .select("doc_id", col(label_col).alias("label"))
    )


def export_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write ``docs`` as token files using the byte-level vocabulary, then read them back and return checksums."""
    folder = resolve_output_folder(docs.sparkSession, output_dir, "tokens")
    write_token_files(
        docs, folder, _vocabulary_file(tokenizer_dir, "byte_bpe_50k.json")
    )
    return checksum_token_files(folder)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a factorisation machine fitted on the training split."""
    docs = read_documents(spark, data_dir)
    scored = QualityClassifier.fit(
        docs, training_labels(spark, data_dir, "quality")
    ).score(docs, threshold=0.5)
    return scored.select(
        "doc_id", (_assign_fold(3) == 1).alias("held_out"), "score", "predicted"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a span digest for secrets matching known patterns, plus all detected spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets,
            lambda secret: concat_ws(
                ":", secret["kind"], secret["start"], secret["end"]
            ),
        )
        return array_join(spans, ",")

    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in KNOWN_SECRET_PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*KNOWN_SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )


def divergence_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each document's character and common-word distributions with the corpus reference for its language."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "lang")
    return with_divergence_metrics(docs, build_language_references(docs)).drop(
        "text", "lang"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or edited, and report the closest match."""
    flagged = flag_contaminated(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return flagged.select("doc_id", "contaminated", "n_items", "item_id", "similarity")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all 35-word sequences repeated in the corpus and return a digest of each document's remaining text."""
    cleaned = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), window=35
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def lattice_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute each document's log probability under a subword lattice model fitted on 90% of the documents."""
    docs = read_documents(spark, data_dir)
    held_out = _assign_fold(10) == 0
    model = LatticeModel.fit(
        docs.filter(~held_out),
        read_pieces(_vocabulary_file(tokenizer_dir, "piece_bpe_32k.model")),
    )
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    columns = [
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    ]
    return model.score(docs).select(*columns)


def token_file_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all token ids to Arrow files, then read back each document's start offset, length and checksum."""
    return export_tokens(
        read_table(spark, data_dir, "documents"), output_dir, tokenizer_dir
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of words each document contributes to the training mix."""
    plan = plan_mix(read_documents(spark, data_dir), TRAINING_MIX)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with at least 85% Jaccard similarity on three-word shingles."""
    return near_duplicate_groups(
        read_documents(spark, data_dir), SimilarityConfig(shingle_words=3, percent=85)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a classifier fitted on the training split."""
    docs = read_documents(spark, data_dir)
    scored = ToxicityClassifier.fit(
        docs, training_labels(spark, data_dir, "toxic")
    ).score(docs, threshold=0.7)
    return scored.select(
        "doc_id", (_assign_fold(3) == 1).alias("held_out"), "score", "predicted"
    )


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def _vocabulary_file(tokenizer_dir: str | None, name: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
