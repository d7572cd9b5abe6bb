"""Compare queries that have a SQL equivalent against that SQL, using sample tables and edge-case rows."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stocktake.llm import queries
from tests.llm.corpora import make_overlapping_documents
from tests.sql_check import assert_matches_sql

SQL_BY_QUERY = {
    queries.suffix_array_dedup: queries.SUFFIX_DEDUP_SQL,
    queries.warc_round_trip: queries.ARCHIVED_PAGES_SQL,
    queries.substring_dedup: queries.SUBSTRING_DEDUP_SQL,
    queries.benchmark_contamination: queries.BENCHMARK_HITS_SQL,
}


@pytest.fixture(scope="module")
def folder(data_root, tmp_path_factory):
    """Return a directory containing the smallest sample tables with synthetic edge-case rows appended."""
    documents = make_overlapping_documents(seed=5)
    benchmark_texts = [None, "", "...", "SHORT", "na " * 11, "ab cd"]
    extra_rows_by_table = {
        "documents": [{"doc_id": doc_id, "text": text} for doc_id, text in documents],
        "pages": [{"page_id": doc_id, "html": text} for doc_id, text in documents],
        "benchmark": [
            {"item_id": str(i), "text": text} for i, text in enumerate(benchmark_texts)
        ],
    }
    path = tmp_path_factory.mktemp("corpus")
    for name, rows in extra_rows_by_table.items():
        sample, edge_cases = pq.read_table(
            data_root / "sf0.001" / f"{name}.parquet"
        ), pa.Table.from_pylist(rows)
        edge_cases = edge_cases.cast(
            pa.schema(
                [(column, sample[column].type) for column in edge_cases.column_names]
            )
        )
        pq.write_table(
            pa.concat_tables([sample, edge_cases], promote_options="default"),
            path / f"{name}.parquet",
        )
    return str(path)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, folder, query):
    assert_matches_sql(
        query(spark, folder),
        SQL_BY_QUERY[query],
        folder,
        ["documents", "pages", "benchmark"],
    )
