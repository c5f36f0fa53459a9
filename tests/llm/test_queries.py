"""Tests for the predefined queries and the corpus pipeline, on shared and empty tables."""

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.comparing import assert_tables_equal, data_dir
from tests.llm.corpora import (
    create_documents_df,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
)
from tests.plans import get_explain_output
from tillflow.llm.plans import queries
from tillflow.plans.definitions import load_sql_definition
from tillflow.sources.tables import table_path

TABLES = ("documents", "pages", "benchmark")
QUERIES = [
    queries.pack_documents,
    queries.dedupe_lines,
    queries.dedupe_exact,
    queries.shard_documents,
    queries.dedupe_substrings,
    queries.archive_pages,
    queries.group_near_copies,
    queries.predict_languages,
    queries.filter_urls,
    queries.find_benchmark_leaks,
]


@pytest.mark.parametrize(
    "query", [query for query in QUERIES if load_sql_definition(query)]
)
def test_query_matches_sql_definition(spark, query):
    sf_dir = data_dir("sf0.001")
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.register(name, pq.read_table(table_path(sf_dir, name)))
        expected = connection.sql(load_sql_definition(query)).to_arrow_table()
    assert_tables_equal(query(spark, sf_dir), expected)


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    for name in TABLES:
        schema = pq.read_schema(table_path(data_dir("sf0.001"), name))
        pq.write_table(schema.empty_table(), table_path(tmp_path, name))
    result_df = query(spark, str(tmp_path))
    assert not result_df.collect()
    for slow_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert slow_operator not in get_explain_output(result_df)


def test_each_stage_drops_expected_documents(spark, tmp_path):
    item = generate_text(1, 40)
    article = generate_text(2, 30_000)
    injected_rows = [
        (101, "12 34 ?!"),
        (102, generate_text(3, 80).upper()),
        (103, generate_text(3, 80)),
        (104, article),
        (105, f"{article} abc"),
        (106, f"{generate_text(4, 80)} {item}"),
    ]
    rows = [
        *((n, generate_text(n, 80)) for n in range(10, 30)),
        *injected_rows,
        *make_edge_case_rows(),
    ]
    docs = create_documents_df(spark, rows).withColumn("lang", F.lit("aa"))
    docs.write.parquet(table_path(tmp_path, "documents"))
    benchmark_df = spark.createDataFrame([(1, item)], "item_id long, text string")
    benchmark_df.write.parquet(table_path(tmp_path, "benchmark"))

    dropped_ids = {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        filtered_df = spark.read.parquet(str(tmp_path / name))
        assert filtered_df.dtypes == docs.dtypes
        dropped_df = docs.select("doc_id").exceptAll(filtered_df.select("doc_id"))
        dropped_ids[name], docs = (
            sorted(row.doc_id for row in dropped_df.collect()),
            filtered_df,
        )
    assert {101, 9000, 9001, 9002} <= set(dropped_ids["language_id"])
    assert {102, 9004} <= set(dropped_ids["exact_dedup"])
    assert dropped_ids["simhash_near_dedup"] == [105]
    assert dropped_ids["benchmark_decontamination"] == [106]

    packed_ids = set(
        to_sorted_tuples(corpus_pipeline.run(spark, str(tmp_path)), "doc_id")
    )
    assert packed_ids == set(to_sorted_tuples(docs, "doc_id"))
    assert packed_ids >= {
        (n,) for n in [*range(10, 30), 103, 104, 9004, 9005, 9008, None]
    }
