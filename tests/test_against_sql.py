"""Check every job that has a reference SQL query against DuckDB on realistic, edge-case and empty tables.

These jobs are too small to saturate the cores, so all selected comparisons for a setup run concurrently, and each
test then reports the result of its own comparison.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from reelrank.cli import JOBS
from tests.support import SQL_FILES, assert_matches_sql, session_settings

# Disable broadcast joins so that every join uses the strategy it would use on large tables.
NON_DEFAULT_SESSION_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "Pacific/Auckland",
    "spark.sql.ansi.enabled": "false",
}

SETUPS = {
    "sample": ("sample_dir", {}),
    "odd": ("odd_dir", {}),
    "empty": ("empty_dir", {}),
    "odd_in_unusual_session": ("odd_dir", NON_DEFAULT_SESSION_CONF),
}


@pytest.fixture(scope="module", params=SETUPS)
def outcomes(spark, request):
    fixture_name, settings = SETUPS[request.param]
    input_dir = request.getfixturevalue(fixture_name)
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def compare_with_sql(name):
        assert_matches_sql(JOBS[name](spark, input_dir), input_dir, name)

    with session_settings(spark, settings), ThreadPoolExecutor(6) as pool:
        job_names = [
            params["name"]
            for params in selected_params
            if params["outcomes"] == request.param
        ]
        return {name: pool.submit(compare_with_sql, name) for name in job_names}


@pytest.mark.parametrize("name", SQL_FILES)
def test_job_matches_reference_sql(outcomes, name):
    outcomes[name].result()
