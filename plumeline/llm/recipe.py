"""Table readers and production settings shared by the built-in queries and the corpus pipeline."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from plumeline.llm.decontamination import ContaminationThresholds
from plumeline.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from plumeline.llm.token_files import read_documents, write_token_files
from plumeline.llm.tokenizing import Encoding
from plumeline.llm.training import in_fold
from plumeline.llm.url_rules import ALLOW, BLOCK, SiteRule
from plumeline.sources.tables import table_path
from plumeline.workspace import scratch_folder

# (number of folds, held-out fold), followed by the score threshold for predicting label 1.
QUALITY_FOLD, QUALITY_THRESHOLD = (5, 0), 0.3
TOXICITY_FOLD, TOXICITY_THRESHOLD = (3, 1), 0.7

CONTAMINATION_THRESHOLDS = ContaminationThresholds(match_words=10)

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SETTINGS = {"budget_share": 1.5, "max_epochs": 2}

SITE_RULES = (
    SiteRule(BLOCK, "net", "/"),
    SiteRule(ALLOW, "example.net", "/en/"),
    SiteRule(BLOCK, "example.com", "/de/"),
    SiteRule(ALLOW, "org", "/fr/"),
)
# Keywords that flag a host as gambling, drugs, adult content or advertising.
SEED_WORDS = (
    "casino",
    "poker",
    "bets",
    "pills",
    "viagra",
    "adult",
    "porn",
    "xxx",
    "spam",
    "ads",
)

TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 1


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of `documents`, `labels`, `benchmark`, `pages` or `conversations`."""
    return spark.read.parquet(table_path(data_dir, table_name))


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out: Column
) -> DataFrame:
    """Read `doc_id` and `label_col` (as `label`) from the labels table, excluding held-out rows."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter(~held_out).select("doc_id", col(label_col).alias("label"))


def train_quality_model(docs: DataFrame, data_dir: str) -> RuleEnsemble:
    """Train the quality classifier on the rows of `docs` that have a training label."""
    labels = read_training_labels(
        docs.sparkSession, data_dir, "quality", in_fold(*QUALITY_FOLD)
    )
    return fit_rule_ensemble(docs, labels)


def write_and_index_token_files(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files, and read back `doc_id`, `start`, `n_tokens` and `ids_crc32` from them.

    `output_dir` defaults to a new scratch folder, and `tokenizer_dir` to `$TOKENIZER_DIR`.
    """
    spark = docs.sparkSession
    output_dir = output_dir or scratch_folder(spark, "tokens")
    tokenizer_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    write_token_files(
        docs, output_dir, Encoding.from_file(tokenizer_path, END_ID, by_word=True)
    )
    return (
        read_documents(spark, output_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )
