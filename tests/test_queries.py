"""Compare each query with its equivalent SQL on sample, edge-case and empty tables."""

from pathlib import Path

import pytest

from spendloom.queries import all_queries, equivalent_sql
from tests.support import assert_same_rows, collect_sorted_rows, run_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if equivalent_sql(query)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]

# The output schema of each query, which downstream consumers rely on.
SCHEMA_LINES = Path(__file__).with_name("result_schemas.txt").read_text().splitlines()
EXPECTED_SCHEMAS = dict(line.split(": ") for line in SCHEMA_LINES)


def run(spark, name, data_dir):
    result = QUERIES[name](spark, data_dir)
    assert (
        ", ".join(" ".join(field) for field in result.dtypes) == EXPECTED_SCHEMAS[name]
    )
    return result


def compare(spark, name, data_dir):
    columns, expected = run_sql(equivalent_sql(QUERIES[name]), data_dir)
    result = run(spark, name, data_dir)
    assert result.columns == columns
    assert_same_rows(collect_sorted_rows(result), expected)
    return expected


@pytest.mark.parametrize("name", QUERIES_WITH_SQL, scope="class")
class TestMatchesSql:
    def test_on_sample_data(self, spark, sample_dir, name):
        assert compare(spark, name, sample_dir)

    def test_on_edge_cases(self, spark, awkward_dir, as_on_a_cluster, name):
        assert compare(spark, name, awkward_dir)

    def test_on_empty_tables(self, spark, empty_dir, name):
        compare(spark, name, empty_dir)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL, scope="class")
class TestWithoutSql:

    def test_result_is_unchanged_with_large_data_query_plans(
        self, spark, awkward_dir, request, name
    ):
        expected = collect_sorted_rows(run(spark, name, awkward_dir))
        request.getfixturevalue("as_on_a_cluster")
        assert expected
        assert_same_rows(collect_sorted_rows(run(spark, name, awkward_dir)), expected)
