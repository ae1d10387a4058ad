"""Test the built-in text queries and the corpus pipeline on sample, synthetic and empty tables."""

from __future__ import annotations

import zlib
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, length, when

import corpus_pipeline
from plumeline.llm import queries
from plumeline.sql import get_query_sql
from plumeline.workspace import materialize_parquet
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpora import (
    by_id,
    documents,
    junk,
    prose,
    table,
    with_conflicting_columns,
)

TABLES = ["documents", "labels", "benchmark", "pages"]
SQL_QUERIES = [
    queries.benchmark_overlap,
    queries.near_duplicate_groups,
    queries.repeated_passages,
]
CLASSIFIER_QUERIES = [queries.quality_scores, queries.toxicity_scores]
OTHER_QUERIES = [
    queries.url_verdicts,
    queries.source_mix,
    queries.quality_votes,
    queries.token_file_index,
]
ALL_QUERIES = [corpus_pipeline.run, *SQL_QUERIES, *CLASSIFIER_QUERIES, *OTHER_QUERIES]


@pytest.fixture(scope="module")
def folders(sample_dir, tmp_path_factory):
    small_dir = sample_dir.with_name("sf0.001")
    empty_dir = tmp_path_factory.mktemp("no_texts")
    for name in TABLES:
        pq.write_table(
            pq.read_table(small_dir / f"{name}.parquet")[:0],
            empty_dir / f"{name}.parquet",
        )
    return {"small": small_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(spark, folders):
    """Run all queries concurrently, since small queries spend most of their time waiting."""

    def run_query(query, data_dir):
        return query(spark.newSession(), str(data_dir)).toArrow()

    with ThreadPoolExecutor(4) as pool:
        cases = [(query, name) for query in ALL_QUERIES for name in folders]
        yield {
            (query, name): pool.submit(run_query, query, folders[name])
            for query, name in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_QUERIES)
def test_query_matches_reference_sql(results, folders, query):
    expected = run_sql(get_query_sql(query), folders["small"])
    assert_same_rows(results[query, "small"].result(), expected)


@pytest.mark.parametrize(
    "query, label, folds, fold",
    [
        (queries.quality_scores, "quality", 5, 0),
        (queries.toxicity_scores, "toxic", 3, 1),
    ],
)
def test_held_out_labels_do_not_affect_scores(
    spark, results, folders, tmp_path, query, label, folds, fold
):
    labels = pq.read_table(folders["small"] / "labels.parquet").to_pandas()
    held_out = [
        zlib.crc32(str(doc_id).encode()) % folds == fold for doc_id in labels.doc_id
    ]
    labels.loc[held_out, label] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(folders["small"] / "documents.parquet")
    scores = query(spark, str(tmp_path)).toArrow()
    assert_same_rows(scores, results[query, "small"].result())
    assert (
        scores.to_pandas().set_index("doc_id").held_out[labels.doc_id].tolist()
        == held_out
    )


def test_each_stage_removes_its_target_records(spark, tmp_path):
    item = prose(999, 31)
    texts = {n: (junk if n % 5 == 0 else prose)(n, 91) for n in range(100)}
    texts |= {
        101: texts[1],
        102: f"{texts[2]} more",
        103: f"{prose(103, 91)} {item}",
        104: item,
    }
    labels = [(n, int(n % 5 > 0)) for n in texts]
    table(spark, labels, "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    items = table(spark, [(1, item)], "item_id long, text string")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = documents(
        spark, [*texts.items(), (3, texts[3]), (None, prose(500, 91))]
    ).withColumns(
        {
            "source": when(col("doc_id") < 20, "few"),
            "n_chars": length("text").cast("long"),
        }
    )
    outputs = [
        with_conflicting_columns(
            docs, "row", "score", "kept", "n_hit", "copies", "start"
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize_parquet(stage(spark, outputs[-1], str(tmp_path))))
    assert all(output.dtypes == outputs[0].dtypes for output in outputs[:-1])

    filtered, deduplicated, decontaminated = map(by_id, outputs[1:4])
    assert set(filtered) == {None, *(n for n in texts if n % 5)}
    assert set(filtered) - set(deduplicated) == {101, 102} and outputs[
        2
    ].count() == len(deduplicated)
    assert {n for n in deduplicated if decontaminated.get(n) != deduplicated[n]} == {
        103,
        104,
    }
    assert (decontaminated[103].text, decontaminated[103].n_chars) == (
        f"{prose(103, 91)} ",
        len(prose(103, 91)) + 1,
    )
    assert outputs[4].where("source = 'few'").count() == 2 * 16
    assert outputs[5].count() == outputs[4].count() == 1.5 * len(decontaminated)


@pytest.mark.parametrize("query", ALL_QUERIES)
def test_query_returns_rows_unless_inputs_are_empty(results, query):
    assert results[query, "small"].result().num_rows > 0
    assert results[query, "empty"].result().num_rows == 0
