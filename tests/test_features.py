"""Tests for feature set output formats and for data leakage past the cutoff."""

import numpy as np
import pytest

from earlygame.game import CUTOFF_SECONDS
from earlygame.operators import features
from earlygame.operators.features import FEATURE_SETS
from earlygame.plans import feature_sets
from earlygame.plans.feature_sets_sql import DENSE_FEATURES
from earlygame.sources.logs import MatchLogs
from tests.made_up_logs import make_edge_case_tables, make_heroes
from tests.second_opinion import (
    assert_matches_sql,
    assert_same_rows,
    load_feature_matrix,
)


@pytest.mark.parametrize("name", FEATURE_SETS)
def test_vectors_contain_all_features_with_nulls_as_zero(spark, awkward_logs, name):
    match_ids, expected, _ = load_feature_matrix(awkward_logs, name)
    rows = (
        feature_sets.feature_vectors(spark, awkward_logs, name)
        .orderBy("match_id")
        .collect()
    )
    assert [row.match_id for row in rows] == match_ids.tolist()
    assert np.array([row.features.toArray() for row in rows]) == pytest.approx(expected)


def test_saved_feature_sets_preserve_order_names_and_nulls(
    spark, awkward_logs, tmp_path
):
    feature_sets.build_feature_sets(spark, awkward_logs, str(tmp_path))
    for name in FEATURE_SETS:
        path = f"{tmp_path}/cutoff_600/{name}"
        exploded_df = (
            spark.read.parquet(path)
            .selectExpr("*", "posexplode(features) AS (feature_index, feature_value)")
            .join(spark.read.parquet(f"{path}_names"), "feature_index")
            .select(
                "match_id", "feature_index", "feature_name", "feature_value", "label"
            )
        )
        assert_matches_sql(exploded_df, awkward_logs, DENSE_FEATURES[name])


def test_features_do_not_leak_data_after_cutoff(spark, awkward_logs, logs_of):
    tables = make_edge_case_tables()
    time_cols = {
        "player_time": "times",
        "objectives": "event_time",
        "teamfights": "fight_end",
    }
    for table, time_col in time_cols.items():
        tables[table] = [
            row for row in tables[table] if (row[time_col] or 0) <= CUTOFF_SECONDS
        ]
    from_full_logs, from_truncated_logs = (
        features.combined_feature_sets(MatchLogs(spark, logs_dir), FEATURE_SETS)[0]
        .cells()
        .collect()
        for logs_dir in (awkward_logs, logs_of(**tables))
    )
    assert_same_rows(from_full_logs, from_truncated_logs)


def test_wealth_over_time_matches_wealth_features_at_each_cutoff(spark, awkward_logs):
    logs = MatchLogs(spark, awkward_logs)
    combined, indices_by_cutoff = features.wealth_over_time(logs, [60, 195, 600])
    for cutoff, indices in indices_by_cutoff.items():
        expected_df = features.feature_set(logs, "features_wealth", cutoff).rows
        assert sorted(combined.with_measures(indices).rows.collect()) == sorted(
            expected_df.collect()
        )


def test_features_are_listed_when_logs_have_no_matches(spark, logs_of):
    logs_dir = logs_of(heroes=make_heroes(3))
    profile = feature_sets.feature_profile(spark, logs_dir).collect()
    assert len(profile) == 36 and {row[2:] for row in profile} == {
        (0, None, None, None)
    }
    report = feature_sets.build_feature_sets(spark, logs_dir).collect()
    assert sorted(row.width for row in report) == [6, 26, 36, 38, 38, 41, 48, 50, 50]
    assert {(row.matches, row.null_cells, row.total) for row in report} == {(0, 0, 0)}
