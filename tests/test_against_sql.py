"""Check every job that has reference SQL against that SQL, on sample, edge-case and empty logs."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec
from itertools import product

import pytest

from earlygame.__main__ import jobs
from earlygame.operators.clock import HALF_TIME_BUCKET
from tests.made_up_logs import make_edge_case_tables
from tests.second_opinion import assert_matches_sql

JOBS = jobs()


def collect_job_sql() -> dict[str, str]:
    """Map each job to its reference SQL: the constant named after it in the sibling `_sql` module."""
    sql_by_job = {
        "extract_hero_links": "SELECT * FROM parsed_links",
        "extract_hero_roles": "SELECT * FROM parsed_roles",
    }
    for name, job in JOBS.items():
        sql_module = f"{job.__module__}_sql"
        if find_spec(sql_module) and hasattr(import_module(sql_module), name.upper()):
            sql_by_job[name] = getattr(import_module(sql_module), name.upper())
    return sql_by_job


SQL_BY_JOB = collect_job_sql()
# Skipped on empty logs: their SQL derives the feature list from feature values, and there are none.
FEATURE_LISTING_JOBS = {"build_feature_sets", "feature_profile"}
CASES = [
    *product(["sample_logs", "awkward_logs"], SQL_BY_JOB),
    *(("empty_logs", name) for name in SQL_BY_JOB if name not in FEATURE_LISTING_JOBS),
]


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """A future for each selected case. Cases run concurrently because each leaves most cores idle."""

    def compare_with_sql(logs_dir: str, name: str) -> None:
        assert_matches_sql(JOBS[name](spark, logs_dir), logs_dir, SQL_BY_JOB[name])

    test_items = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    selected_cases = [
        (item.callspec.params["logs"], item.callspec.params["name"])
        for item in test_items
    ]
    with ThreadPoolExecutor(5) as pool:
        return {
            (logs, name): pool.submit(
                compare_with_sql, request.getfixturevalue(logs), name
            )
            for logs, name in selected_cases
        }


@pytest.mark.parametrize(("logs", "name"), CASES)
def test_job_matches_reference_sql(comparisons, logs, name):
    comparisons[logs, name].result()


@pytest.mark.parametrize(
    "name",
    ["gold_deltas", "lead_changes", "teamfight_gold_swings", "validate_match_logs"],
)
def test_job_matches_reference_sql_within_single_time_bucket(spark, logs_of, name):
    tables = make_edge_case_tables()
    for row in tables["player_time"] + tables["teamfights"]:
        for time_col in {"times", "fight_start", "fight_end"} & set(row):
            row[time_col] = row[time_col] and max(
                -HALF_TIME_BUCKET, min(row[time_col], HALF_TIME_BUCKET - 1)
            )
    logs_dir = logs_of(**tables)
    assert_matches_sql(JOBS[name](spark, logs_dir), logs_dir, SQL_BY_JOB[name])
