"""Test every exact query against its DuckDB SQL and the brute-force reference model."""

from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from tests.helpers import DUCKDB_SQL, QUERIES, row_multiset, run_duckdb_sql
from tests.model import ReferenceModel, to_compact_json, parse

MODELLED_QUERIES = {name for name in QUERIES if hasattr(ReferenceModel, name)}

# The last column of these queries holds JSON whose serialization may vary.
JSON_OUTPUT_QUERIES = ("documents_to_json_lines", "keep_unselected_fields")

get_reference_model = cache(ReferenceModel)


@pytest.fixture(scope="module")
def results(spark, request):
    """Map each selected test case to a future of its columns and rows.

    Queries run concurrently, as jobs sharing a Spark session may.
    """

    def run_query(name, data_dir):
        result_df = QUERIES[name](spark, data_dir)
        return result_df.columns, result_df.collect()

    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["snapshot"])
        for item in selected_items
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (name, snapshot): pool.submit(
            run_query, name, request.getfixturevalue(snapshot)
        )
        for name, snapshot in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("snapshot", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", sorted({*MODELLED_QUERIES, *DUCKDB_SQL}))
def test_query_matches_reference_results(results, request, name, snapshot):
    data_dir = request.getfixturevalue(snapshot)
    columns, rows = results[name, snapshot].result()

    # DuckDB parses edge-case JSON differently, so those cases use only the reference model.
    if name in DUCKDB_SQL and not (
        snapshot == "awkward_dir" and name in MODELLED_QUERIES
    ):
        assert (columns, row_multiset(rows)) == run_duckdb_sql(
            DUCKDB_SQL[name], data_dir
        )
    if name in JSON_OUTPUT_QUERIES:
        assert not any(set(row[-1]) & set("\r\n") for row in rows)
        rows = [(*row[:-1], to_compact_json(parse(row[-1]))) for row in rows]
    if name in MODELLED_QUERIES:
        actual = row_multiset(rows)
        expected = row_multiset(getattr(get_reference_model(data_dir), name)())
        assert (actual - expected, expected - actual) == ({}, {})
