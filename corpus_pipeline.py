"""From raw documents to token files: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes a SparkSession, the previous stage's output, and the data directory containing
`labels` and `benchmark`. All stages except the last preserve their input columns, regardless of
column names, and every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from plumeline.llm import recipe
from plumeline.llm.columns import word_count
from plumeline.llm.decontamination import decontaminate
from plumeline.llm.mixing import cyclic_weights, symbol_quality_weight, sample_mix
from plumeline.llm.near_duplicates import drop_near_duplicates
from plumeline.sources.files import SharedPath
from plumeline.workspace import scratch_folder, scratch_scope

_logger = logging.getLogger(__name__)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier.

    Null text is scored as empty, and duplicate rows get the same result. If there are no labels,
    all rows are kept.
    """
    return recipe.train_quality_model(docs, sf_dir).accepted(
        docs, recipe.QUALITY_THRESHOLD
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop duplicate rows and keep the smallest ID in each near-duplicate cluster.

    Documents with no words or no ID are never treated as near-duplicates.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages, and drop documents that mostly consist of them.

    `n_chars` is recomputed for modified text. Other rows are unchanged, including null text.
    """
    benchmark_df = recipe.read_corpus_table(spark, sf_dir, "benchmark")
    wrapped = docs.select("text", struct("*").alias("row"))
    cleaned = decontaminate(
        wrapped, benchmark_df, recipe.CONTAMINATION_THRESHOLDS
    ).filter("NOT rejected")
    n_chars = when(col("n_hit") > 0, length("text")).otherwise(col("row.n_chars"))
    row = col("row").withField("text", col("text")).withField("n_chars", n_chars)
    return cleaned.select(row.alias("row")).select("row.*")


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Upsample or downsample documents so that each source has its target share of words.

    A document sampled twice yields two identical rows. Null counts as a separate source, and null
    text has size 0.
    """
    weights = cyclic_weights(docs, recipe.SOURCE_WEIGHTS)
    return sample_mix(
        docs,
        weights,
        word_count("text"),
        symbol_quality_weight("text"),
        **recipe.MIX_SETTINGS,
    )


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, token_dir: str | None = None
) -> DataFrame:
    """Write token files and return each row's location. Null text encodes as just the EOS token."""
    token_dir = token_dir or scratch_folder(spark, "tokens")
    _logger.info("writing token files to %s", token_dir)
    return recipe.write_and_index_token_files(docs, token_dir)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", remove_benchmark_text),
    ("source_mixing", mix_to_target_weights),
    ("token_files", write_tokens),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    token_dir: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Run the pipeline on `documents`, with each stage reading the previous one's Parquet output.

    Token files are written to a new `token_dir`, and intermediate outputs to `work_dir`. Both
    default to new directories under `spark.checkpoint.dir`. Reusing the `work_dir` of an earlier
    run on the same input skips completed stages, but token files are always written.
    """
    work_path = SharedPath(spark, work_dir or scratch_folder(spark, "stages"))
    docs = recipe.read_corpus_table(spark, sf_dir, "documents")
    *preprocessing_stages, (last_name, last_stage) = STAGES
    for name, stage in preprocessing_stages:
        # Each attempt writes to its own directory, and a marker file records the successful one.
        success_marker = work_path / f"{name}.finished"
        if success_marker.exists():
            _logger.info("%s was finished by an earlier run", name)
        else:
            attempt_dir = f"{name}-{uuid.uuid4().hex}"
            with scratch_scope(spark):
                stage(spark, docs, sf_dir).write.parquet(str(work_path / attempt_dir))
            success_marker.create(attempt_dir)
        docs = spark.read.parquet(str(work_path / success_marker.read_text()))
    index_dir = scratch_folder(spark, last_name)
    last_stage(spark, docs, sf_dir, token_dir).write.parquet(index_dir)
    return spark.read.parquet(index_dir)
