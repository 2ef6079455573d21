"""End-to-end tests for the queries and the corpus pipeline on complete datasets."""

from functools import partial
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from epitherm.llm import queries, queries_sql
from epitherm.session import run_concurrently
from tests.llm import brute_force
from tests.llm.corpora import COLLIDING_COLUMNS, texts_by_id, collect_sorted_rows
from tests.support import assert_same_rows, repeated_losses

TABLES = ("documents", "benchmark", "labels", "pages")
SQL_BY_QUERY = {
    queries.benchmark_overlap: queries_sql.BENCHMARK_OVERLAP_SQL,
    queries.near_copy_groups: queries_sql.NEAR_DUPLICATE_GROUPS_SQL,
    queries.trigram_scores: queries_sql.TRIGRAM_SCORES_SQL,
    queries.exact_copies: queries_sql.EXACT_DUPLICATES_SQL,
}
QUERIES_WITHOUT_SQL = [
    queries.repeated_passages,
    queries.archived_pages,
    queries.token_totals,
    queries.stored_tokens,
]


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, small_data, query):
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{small_data}/{table}.parquet'"
            )
        expected = connection.sql(SQL_BY_QUERY[query]).to_arrow_table()
    actual = query(spark, small_data)
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected)


def test_empty_tables_give_empty_results(spark, small_data, tmp_path):
    for table in TABLES:
        pq.write_table(
            pq.read_table(f"{small_data}/{table}.parquet")[:0],
            tmp_path / f"{table}.parquet",
        )
    jobs = [*QUERIES_WITHOUT_SQL, queries.trigram_scores, corpus_pipeline.run]
    for result in run_concurrently(
        spark, *[partial(job, spark, str(tmp_path)) for job in jobs]
    ):
        assert result.collect() == []


def test_substring_deduplication_recovers_from_lost_shuffle_files(spark, small_data):
    rows = pq.read_table(f"{small_data}/documents.parquet").to_pylist()
    expected = brute_force.remove_duplicate_substrings(
        texts_by_id([(row["doc_id"], row["text"]) for row in rows])
    )
    with repeated_losses(spark):
        actual = collect_sorted_rows(
            queries.repeated_passages(spark, small_data),
            "doc_id",
            "n_removed",
            "n_spans",
        )
    assert actual == [
        (doc_id, size - len(deduplicated), len(spans))
        for doc_id, size, spans, deduplicated in expected
    ]


@pytest.mark.parametrize("name", sorted(set(queries.__all__) - {"repeated_passages"}))
def test_query_recomputes_lost_partitions(spark, small_data, name):
    query = getattr(queries, name)
    expected = query(spark, small_data).toArrow()
    with repeated_losses(spark):
        assert_same_rows(query(spark, small_data), expected)


def test_each_pipeline_stage_processes_previous_stage_output(
    spark, small_data, tmp_path, byte_bpe, plain_ids
):
    for table in TABLES[1:]:
        (tmp_path / f"{table}.parquet").write_bytes(
            Path(small_data, f"{table}.parquet").read_bytes()
        )
    source_docs = pq.read_table(f"{small_data}/documents.parquet")
    edge_cases = [
        {"doc_id": 10**6},
        {"doc_id": 10**6 + 1, "text": ""},
        {"text": "a row without an id"},
    ]
    table = pa.concat_tables(
        [
            source_docs,
            source_docs[:5],
            pa.Table.from_pylist(edge_cases, source_docs.schema),
        ]
    )
    for name in COLLIDING_COLUMNS:
        table = table.append_column(name, table["lang"])
    pq.write_table(table, tmp_path / "documents.parquet")

    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    results = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == table.column_names
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        results.append(docs := spark.read.parquet(str(tmp_path / name)))
    high_quality, exact_deduped, near_deduped, decontaminated = (
        [*texts_by_id(collect_sorted_rows(result, "doc_id", "text")).items()]
        for result in results[:4]
    )

    labels = pq.read_table(tmp_path / "labels.parquet").to_pylist()
    assert sum(
        (row["doc_id"] in dict(high_quality)) == row["quality"] for row in labels
    ) >= 0.95 * len(labels)
    assert exact_deduped == sorted(
        {text: (doc_id, text) for doc_id, text in high_quality}.values()
    )
    representative_ids = {
        component
        for *_, component in brute_force.find_near_duplicates(dict(exact_deduped))
    }
    assert near_deduped == [
        (doc_id, text) for doc_id, text in exact_deduped if doc_id in representative_ids
    ]
    items = [
        tuple(item.values())
        for item in pq.read_table(tmp_path / "benchmark.parquet").to_pylist()
    ]
    assert decontaminated == [
        doc
        for doc, matches in zip(
            near_deduped, brute_force.find_benchmark_matches(dict(near_deduped), items)
        )
        if not matches[2]
    ]
    assert (
        len(source_docs)
        > len(high_quality)
        > len(exact_deduped)
        > len(near_deduped)
        > len(decontaminated)
    )
    packed_lengths = collect_sorted_rows(docs.groupBy("doc_id").sum("length"))
    assert packed_lengths == [
        (doc_id, len(plain_ids(byte_bpe, text)) + 1) for doc_id, text in decontaminated
    ]
