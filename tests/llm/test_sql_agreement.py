"""Compare corpus queries with their SQL equivalents, run in DuckDB on the sample tables."""

import duckdb
import pytest

from tapledger.llm import queries
from tapledger.sources.datasets import dataset_path
from tests.llm.corpus import to_sorted_tuples

CASES = {
    queries.repeated_passage_removal: queries.REMOVED_PASSAGES_SQL,
    queries.archived_pages: queries.ARCHIVED_PAGES_SQL,
}


@pytest.mark.parametrize("query", CASES)
def test_query_matches_reference_sql(spark, sample_dir, query):
    result_df = query(spark, sample_dir)
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(dataset_path(sample_dir, name)).create_view(name)
        expected = connection.sql(CASES[query])
        assert result_df.columns == expected.columns
        assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(
            expected.fetchall()
        )
