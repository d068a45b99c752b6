"""Query plan properties that the jobs need in order to scale to large, skewed logs."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from earlygame.__main__ import jobs
from earlygame.operators import fights, teammates
from earlygame.operators.matches import semi_join_matches
from earlygame.plans import (
    assumptions,
    assumptions_sql,
    combat_sql,
    economy,
    feature_sets,
    heroes,
)
from earlygame.plans.economy_sql import PLAYER_SAMPLES
from earlygame.sources.logs import MatchLogs
from tests.made_up_logs import make_heroes
from tests.second_opinion import assert_matches_sql, run_query

RELATIONAL_MODULES = ("economy", "combat", "team_roles", "advantages")
RELATIONAL_JOBS = [
    name
    for name, job in jobs().items()
    if job.__module__.endswith(RELATIONAL_MODULES)
    or name.startswith(("features_", "hero_", "validate_"))
]


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", RELATIONAL_JOBS)
def test_no_python_udf_cross_join_or_unpartitioned_window(spark, sample_logs, name):
    plan = get_physical_plan(jobs()[name](spark, sample_logs))
    assert not re.search("Python|InArrow|CartesianProduct|NestedLoop", plan)
    assert "SinglePartition" not in plan or name in (
        "early_signal_win_rates",
        "hero_win_rates",
    )


@pytest.mark.parametrize("name", RELATIONAL_JOBS)
def test_only_size_checked_lookup_tables_are_broadcast(
    spark, sample_logs, spark_settings, name
):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    broadcast_sources = re.findall(
        r"BroadcastExchange.*\n(.*)",
        get_physical_plan(jobs()[name](spark, sample_logs)),
    )
    assert all("LocalTableScan" in source for source in broadcast_sources)


def test_cutoff_is_pushed_down_and_columns_are_pruned(
    spark, sample_logs, spark_settings
):
    spark_settings({"spark.sql.maxMetadataStringLength": "5000"})
    plan = get_physical_plan(economy.gold_growth(spark, sample_logs))
    assert "LessThanOrEqual(times,600)" in plan and "xp_t_0" not in plan


@pytest.mark.parametrize("logs", ["tiny_logs", "awkward_logs"])
@pytest.mark.parametrize(
    "name",
    ["gold_growth", "lead_changes", "teamfight_gold_swings", "validate_match_logs"],
)
def test_time_series_jobs_are_lazy_and_scan_samples_once(spark, request, logs, name):
    logs_dir = request.getfixturevalue(logs)
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", name + logs)
    result_df = jobs()[name](spark, logs_dir)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    result_df.collect()
    assert not tracker.getJobIdsForGroup(name + logs)
    final_plan = get_physical_plan(result_df).partition("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan parquet \[match_id#\w+,times", final_plan)) == 1


def test_feature_blocks_share_one_player_time_scan(spark, sample_logs, spark_settings):
    spark_settings({"spark.sql.maxMetadataStringLength": "5000"})
    assert (
        get_physical_plan(feature_sets.features_role_gold(spark, sample_logs)).count(
            "player_time"
        )
        == 1
    )


def test_long_timeline_window_is_partitioned_by_time_bucket(spark, logs_of):
    rows = [
        {"match_id": 0, "times": -second, "gold_t_0": -second}
        for second in range(150_000)
    ]
    deltas_df = economy.gold_deltas(spark, logs_of(player_time=rows))
    assert re.search(
        r"windowspecdefinition\(match_id#\w+, era#\w+, times",
        get_physical_plan(deltas_df),
    )
    assert deltas_df.where("gold_delta = 1").count() == len(rows) - 1


def test_small_match_lookup_pushes_filter_down_to_scan(
    spark, sample_logs, spark_settings
):
    spark_settings({"spark.sql.maxMetadataStringLength": "5000"})
    results_df = MatchLogs(spark, sample_logs).match_results
    max_id = results_df.agg(F.max("match_id")).first()[0]
    matched_df = semi_join_matches(
        results_df, spark.createDataFrame([(0,), (max_id,)], "match_id BIGINT")
    )
    assert (
        f"GreaterThanOrEqual(match_id,{max_id})" in get_physical_plan(matched_df)
        and matched_df.count() == 2
    )
    sparse_ids_df = spark.range(0, 2**40, 2**30).toDF("match_id")
    assert semi_join_matches(results_df, sparse_ids_df).count() == 1


@pytest.mark.parametrize("page_bits", [0, 12, 40])
def test_early_fight_rows_do_not_depend_on_page_size(spark, awkward_logs, page_bits):
    logs = MatchLogs(spark, awkward_logs)
    counts_df = fights.early_fight_counts(logs.teamfights)
    result_df = fights.first_fight_rows(logs.teamfight_players, counts_df, page_bits)
    assert_matches_sql(result_df, awkward_logs, combat_sql.EARLY_FIGHT_ROWS)


@pytest.mark.parametrize("page_bits", [0, 12])
def test_fight_keys_do_not_depend_on_page_size(spark, awkward_logs, page_bits):
    logs = MatchLogs(spark, awkward_logs)
    result_df = fights.assign_fight_keys(
        logs.teamfights, logs.teamfight_players, page_bits
    )
    assert_matches_sql(result_df, awkward_logs, combat_sql.KEY_FIGHT_LOG)


def test_skewed_match_id_does_not_cause_pair_explosion(spark, logs_of):
    # Enumerating every pair in match 0 would produce five billion rows.
    accounts_by_match = {
        0: range(1, 100_001),
        1: [7, 9, 200_000],
        2: [*range(99_999, 100_030)],
        3: [7, 9],
    }
    players = [
        {"match_id": match, "player_slot": 128 + offset, "account_id": account}
        for match, accounts in accounts_by_match.items()
        for offset, account in enumerate(accounts)
    ]
    pairs_df = assumptions.teammate_pairs(spark, logs_of(players=players))
    assert sorted(map(tuple, pairs_df.collect())) == [(7, 9, 3), (99_999, 100_000, 2)]


def test_pair_on_both_teams_is_counted_once_per_match(spark, logs_of):
    players = [
        {"match_id": match, "player_slot": slot, "account_id": 1 + slot % 2}
        for match in (1, 2)
        for slot in (0, 1, 128, 129)
    ]
    logs_dir = logs_of(players=players)
    pairs_df = assumptions.teammate_pairs(spark, logs_dir)
    assert_matches_sql(pairs_df, logs_dir, assumptions_sql.TEAMMATE_PAIRS)


@pytest.mark.parametrize("shuffled", [False, True])
def test_long_chain_is_one_connected_component(spark, shuffled):
    accounts = (
        np.random.default_rng(0).permutation(300) if shuffled else np.arange(300)
    ).tolist()
    edges = [sorted(edge) for edge in zip(accounts, accounts[1:])] + [[1000, 1001]]
    pairs_df = spark.createDataFrame(edges, "account_a BIGINT, account_b BIGINT")
    groups_df = (
        teammates.connected_groups(pairs_df).groupBy("group_id", "group_size").count()
    )
    assert sorted(map(tuple, groups_df.collect())) == [(0, 300, 300), (1000, 2, 2)]


def test_giant_component_is_split_by_skew_join(spark, spark_settings):
    spark_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    star_edges_df = spark.range(1, 50_000).selectExpr(
        "0L AS account_a", "id AS account_b"
    )
    groups_df = teammates.connected_groups(star_edges_df)
    assert {row[1:] for row in groups_df.collect()} == {(0, 50_000)}
    assert "skew=true" in get_physical_plan(groups_df)


def test_approx_account_counts_are_accurate_and_ignore_order_and_duplicates(
    spark, tmp_path
):
    players_df = spark.range(90_000).selectExpr(
        "id AS account_id", "if(id < 40, 1L, 2L) AS hero_id"
    )
    estimates = []
    duplicated_df = (
        players_df.union(players_df).repartition(5).sortWithinPartitions(F.rand())
    )
    for df in (players_df.coalesce(1), duplicated_df):
        logs_dir = tmp_path / str(len(estimates))
        df.write.parquet(f"{logs_dir}/players.parquet")
        spark.createDataFrame(make_heroes(3)).write.parquet(
            f"{logs_dir}/heroes.parquet"
        )
        estimates.append(
            dict(heroes.approx_accounts_per_hero(spark, str(logs_dir)).collect())
        )
    assert (
        estimates[0]
        == estimates[1]
        == {1: 39, 2: pytest.approx(89_960, rel=0.03), 3: 0}
    )


@pytest.mark.parametrize("logs", ["sample_logs", "awkward_logs"])
def test_gold_percentile_rank_error_is_within_one_percent(spark, request, logs):
    logs_dir = request.getfixturevalue(logs)
    gold_values_sql = f"""
        SELECT hero_id, times // 60, list(gold)
        FROM ({PLAYER_SAMPLES}) JOIN (SELECT DISTINCT * FROM players) USING (match_id, player_slot)
        WHERE times >= 0 AND gold IS NOT NULL AND hero_id IN (SELECT hero_id FROM heroes)
        GROUP BY ALL"""
    groups = {
        (hero, minute): np.array(gold)
        for hero, minute, gold in run_query(logs_dir, gold_values_sql)
    }
    actual = heroes.approx_hero_gold_percentiles(spark, logs_dir).collect()
    assert {row[:2]: row.value_count for row in actual} == {
        k: len(v) for k, v in groups.items()
    }
    for row in actual:
        gold = groups[row[:2]]
        for percentile, value in zip(heroes.PERCENTILES, row[3:], strict=True):
            assert value in gold
            assert (
                100 * (gold < value).mean() - 1
                <= percentile
                <= 100 * (gold <= value).mean() + 1
            )
