"""Test named queries on small, edge-case and empty tables, against reference SQL where available."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from tallyard.plans.catalogue import get_all_queries
from tests.building import TINY_THRESHOLDS
from tests.comparing import assert_same_table, run_sql, get_reference_sql
from tests.odd_tables import write_edge_case_tables

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]
APPROXIMATE_QUERIES = [name for name in QUERIES if name not in QUERIES_WITH_SQL]

# Run the edge-case tables through the large-data code paths, in a time zone that observes DST.
EDGE_CASE_OPTIONS = TINY_THRESHOLDS | {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/New_York",
}


@pytest.fixture(scope="module")
def folders(spark, small_tables, tmp_path_factory) -> dict[str, str]:
    return {
        "small": small_tables,
        "odd": write_edge_case_tables(tmp_path_factory.mktemp("odd")),
        "empty": write_edge_case_tables(tmp_path_factory.mktemp("empty"), empty=True),
    }


@pytest.fixture(scope="module")
def results(
    request, spark: SparkSession, folders
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since each query uses only one core at this data size."""

    def run_query(name: str, tables: str) -> pa.Table:
        session = spark.newSession()
        for key, value in (EDGE_CASE_OPTIONS if tables == "odd" else {}).items():
            session.conf.set(key, value)
        return QUERIES[name](session, folders[tables]).toArrow()

    selected_tests = [
        item for item in request.session.items if "results" in item.fixturenames
    ]
    cases = [item.callspec.params for item in selected_tests]
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(run_query, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["small", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, folders, name, tables):
    actual = results[name, tables].result()
    assert_same_table(
        actual, run_sql(get_reference_sql(QUERIES[name]), folders[tables])
    )
    assert (
        actual.num_rows > 0 or tables != "odd"
    ), "the odd tables should exercise every query"


@pytest.mark.parametrize("tables", ["odd", "empty"])
@pytest.mark.parametrize("name", APPROXIMATE_QUERIES)
def test_approximate_query_has_no_null_or_nan_floats(results, name, tables):
    """Accuracy is covered by the estimate, model and graph operator tests."""
    actual = results[name, tables].result()
    for column in actual.columns:
        if pa.types.is_floating(column.type):
            assert all(
                value is not None and value == value for value in column.to_pylist()
            )


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
