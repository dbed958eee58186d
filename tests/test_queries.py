"""Run every query on three datasets and compare it with its DuckDB reference SQL, where available."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor
from unittest import mock

import pytest

from tallylake.queries.catalog import QUERIES
from tallylake.storage import keyed_table
from tests.compare import assert_matches_sql, connect
from tests.support import LARGE_INPUT_SETTINGS, make_session

SETTINGS = {
    "tiny": {
        "spark.sql.codegen.wholeStage": "true",
        "spark.sql.codegen.factoryMode": "FALLBACK",
    },
    "awkward": {
        **LARGE_INPUT_SETTINGS,
        "spark.sql.session.timeZone": "America/New_York",
    },
    "empty": {},
}


def get_reference_sql(query_name: str) -> str | None:
    """Return the SQL constant named after the query from its sibling ``_sql`` module, or None if missing."""
    module = f"{QUERIES[query_name].__module__}_sql"
    return (
        getattr(importlib.import_module(module), query_name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


@pytest.fixture(scope="module", params=SETTINGS)
def checks(request, spark):
    """Yield a future for each selected query. Checks run concurrently because one query leaves most cores idle."""
    session = make_session(spark, SETTINGS[request.param])
    data_dir = request.getfixturevalue(f"{request.param}_dir")

    def check_query(query_name: str) -> None:
        result_df = QUERIES[query_name](session, data_dir)
        if sql := get_reference_sql(query_name):
            assert_matches_sql(result_df, connect(data_dir), sql)
        else:
            assert bool(result_df.collect()) == (request.param != "empty")

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_query"
    ]
    # A limit of two parts triggers compaction even though a streaming query runs only three batches.
    max_parts = 2 if request.param == "awkward" else keyed_table.MAX_PARTS
    with mock.patch.object(keyed_table, "MAX_PARTS", max_parts), ThreadPoolExecutor(
        6
    ) as pool:
        yield {
            case["name"]: pool.submit(check_query, case["name"])
            for case in cases
            if case["checks"] == request.param
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query(checks, name):
    checks[name].result()
