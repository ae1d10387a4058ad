"""Compact reports from running each text operator on its full table with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, regexp_replace, sha2, size, trim

from plumeline.llm import recipe
from plumeline.llm.columns import null_to_empty, word_count
from plumeline.llm.decontamination import decontaminate
from plumeline.llm.mixing import cyclic_weights, mix_sources, symbol_quality_weight
from plumeline.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from plumeline.llm.recipe import read_corpus_table
from plumeline.llm.repeats import remove_repeats
from plumeline.llm.statistics import with_statistics
from plumeline.llm.toxicity import fit_toxicity
from plumeline.llm.training import in_fold
from plumeline.llm.url_filter import (
    classify_urls,
    label_by_seed_words,
    mine_block_rules,
)
from plumeline.llm.weak_supervision import fit_label_model
from plumeline.workspace import materialize_parquet


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contaminated word count and a summary of the matching items."""
    items = read_corpus_table(spark, data_dir, "benchmark")
    return decontaminate(
        _read_texts(spark, data_dir), items, recipe.CONTAMINATION_THRESHOLDS
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using four-word shingles."""
    return group_near_duplicates(
        _read_texts(spark, data_dir), SimilarityConfig(shingle_words=4)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality using the rule ensemble."""
    docs = _read_texts(spark, data_dir)
    scored = recipe.train_quality_model(docs, data_dir).score(docs)
    return _select_predictions(
        scored, in_fold(*recipe.QUALITY_FOLD), recipe.QUALITY_THRESHOLD
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using site rules, falling back to rules mined from seed words."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    mined_rules = mine_block_rules(label_by_seed_words(pages, recipe.SEED_WORDS))
    return classify_urls(pages, mined_rules, recipe.SITE_RULES).drop("url")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report word counts and a text hash after removing 13-word spans seen in earlier documents."""
    normalised_text = regexp_replace(
        null_to_empty("text"), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )
    return remove_repeats(_read_texts(spark, data_dir), window=13).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(trim(normalised_text), 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mix."""
    docs = read_corpus_table(spark, data_dir, "documents")
    metric_cols = [
        word_count("text").alias("size"),
        symbol_quality_weight("text").alias("quality"),
    ]
    doc_metrics = materialize_parquet(docs.select("doc_id", "source", *metric_cols))
    weights = cyclic_weights(doc_metrics, recipe.SOURCE_WEIGHTS)
    mixed = mix_sources(
        doc_metrics, weights, col("size"), col("quality"), **recipe.MIX_SETTINGS
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def quality_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which documents pass the length and repetition checks and the weighted rule vote."""
    statistics = materialize_parquet(
        with_statistics(_read_texts(spark, data_dir)).drop("text")
    )
    n_words = col("n_words")
    base_failed = (n_words < 50) | (100 * col("n_repeat_words") > 50 * n_words)
    predictions = fit_label_model(statistics).judge(statistics)
    return predictions.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (col("kept") & ~base_failed).alias("kept"),
        "quality",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic."""
    docs = _read_texts(spark, data_dir)
    held_out = in_fold(*recipe.TOXICITY_FOLD)
    model = fit_toxicity(
        docs, recipe.read_training_labels(spark, data_dir, "toxic", held_out)
    )
    return _select_predictions(model.score(docs), held_out, recipe.TOXICITY_THRESHOLD)


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files and return each document's offset, length and token id checksum."""
    return recipe.write_and_index_token_files(_read_texts(spark, data_dir))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)
