"""Stored tables stay consistent across failures, restarts and duplicate deliveries."""

from dataclasses import replace
from datetime import datetime
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql import functions as F

from earlygame.game import WEALTH_COLUMNS
from earlygame.models.logistic import WinModel
from earlygame.operators.features import feature_set
from earlygame.plans import feature_sets, ingest, live, live_sql, win_model
from earlygame.plans.economy_sql import GOLD_GROWTH
from earlygame.sources import storage
from earlygame.sources.arrivals import ChangedSourceError
from earlygame.sources.keyed_table import KeyedTable
from earlygame.sources.logs import MatchLogs
from earlygame.streaming import feeds, live_tables
from earlygame.streaming.growth_table import GrowthTable
from tests.made_up_logs import make_arrow_table, make_heroes, make_roster
from tests.second_opinion import assert_matches_sql, assert_same_rows, run_query


class Stopped(Exception):
    """Simulates a process crash."""


def inject_upsert_failure(
    monkeypatch, failing_version: int, after_writing: bool
) -> None:
    """Make the upsert of the given version fail just before or just after it writes."""
    original_upsert = KeyedTable.upsert

    def failing_upsert(table, changes, version=None):
        should_fail = table.version() + 1 == failing_version
        if after_writing or not should_fail:
            original_upsert(table, changes, version)
        if should_fail:
            raise Stopped

    monkeypatch.setattr(KeyedTable, "upsert", failing_upsert)


@pytest.fixture
def counters(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), "id BIGINT, value INT", ["id"])


def make_constant_df(spark, value, *range_args):
    return spark.range(*range_args).withColumn("value", F.lit(value).cast("int"))


def test_upsert_replaces_by_key_and_skips_duplicate_version(spark, counters):
    assert counters.read().isEmpty()
    counters.upsert(make_constant_df(spark, 1, 0, 3))
    counters.upsert(make_constant_df(spark, None, 2, 4))
    counters.upsert(make_constant_df(spark, 9, 0, 9), version=1)
    assert_same_rows(counters.read().collect(), [(0, 1), (1, 1), (2, None), (3, None)])
    assert_same_rows(counters.read(spark.range(1, 3)).collect(), [(1, 1), (2, None)])
    assert_same_rows(counters.read(as_of=0).collect(), [(0, 1), (1, 1), (2, 1)])


def test_failed_upsert_leaves_table_unchanged(spark, counters, tmp_path):
    counters.upsert(make_constant_df(spark, 1, 0, 8))
    with pytest.raises(PySparkException, match="lost"):
        counters.upsert(
            make_constant_df(spark, F.expr("if(id = 7, raise_error('lost'), 2)"), 0, 8)
        )
    counters.upsert(make_constant_df(spark, 3, 0, 8))
    (tmp_path / f"{1:012d}-changes" / "_SUCCESS").unlink()
    assert {row.value for row in counters.read().collect()} == {1}
    counters.upsert(make_constant_df(spark, 4, 0, 4))
    assert sorted(row.value for row in counters.read().collect()) == [1] * 4 + [4] * 4


def test_snapshots_limit_versions_scanned_on_read(spark, counters):
    table = replace(counters, snapshot_after=2)
    for step in range(6):
        table.upsert(make_constant_df(spark, step, step, step + 2))
    assert_same_rows(table.read().collect(), [(i, min(i, 5)) for i in range(7)])
    assert len({file.rsplit("/", 1)[0] for file in table.read().inputFiles()}) <= 2


def test_rerun_completes_interrupted_results_upsert(
    spark, logs_of, tmp_path, monkeypatch
):
    files = [
        (2, datetime(2024, 1, 1), "match_id,duration,game_mode\n1,20,7\n3,5,"),
        (1, datetime(2024, 1, 2), "match_id,duration,game_mode\n1,30,\n2,10,"),
    ]
    logs_dir = logs_of(
        match_results=[{"match_id": match, "duration": 10} for match in (1, 2)],
        match_files=[
            dict(zip(("file_id", "received_at", "content"), file)) for file in files
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        inject_upsert_failure(patch, 1, after_writing=False)
        ingest.upsert_match_results(spark, logs_dir, str(tmp_path))
    for _ in range(2):
        merged_df = ingest.upsert_match_results(spark, logs_dir, str(tmp_path))
        assert_same_rows(
            merged_df.select("match_id", "duration", "game_mode", "status").collect(),
            [
                (1, 30, 7, "updated"),
                (2, 10, None, "unchanged"),
                (3, 5, None, "inserted"),
            ],
        )


def test_second_delivery_merges_into_stored_results(spark, logs_of, tmp_path):
    def run_upsert(match_ids: list[int], *files: tuple[int, str]) -> list:
        logs_dir = logs_of(
            match_results=[{"match_id": match, "duration": 10} for match in match_ids],
            match_files=[
                {
                    "file_id": day,
                    "received_at": datetime(2024, 1, day),
                    "content": content,
                }
                for day, content in files
            ],
        )
        merged_df = ingest.upsert_match_results(spark, logs_dir, str(tmp_path))
        return merged_df.select("match_id", "duration", "game_mode", "status").collect()

    run_upsert([1], (2, "match_id,duration\n1,20\n3,5\n4,10"))
    actual = run_upsert(
        [1, 2, 4], (3, "match_id,game_mode\n1,7\n3,7"), (1, "match_id,duration\n1,99")
    )
    changed = [(1, 20, 7, "updated"), (3, 5, 7, "inserted")]
    assert_same_rows(
        actual, [*changed, (2, 10, None, "unchanged"), (4, 10, None, "unchanged")]
    )


def test_build_from_different_logs_overwrites_feature_sets(spark, logs_of, tmp_path):
    for count in (3, 1):
        logs_dir = logs_of(
            match_results=[{"match_id": match} for match in range(count)]
        )
        report_df = feature_sets.build_feature_sets(spark, logs_dir, str(tmp_path))
        assert [row.matches for row in report_df.collect()] == [count] * 9


def test_restarted_build_writes_only_missing_feature_sets(spark, tiny_logs, tmp_path):
    report = feature_sets.build_feature_sets(spark, tiny_logs, str(tmp_path)).collect()
    features_dir = tmp_path / "cutoff_600"
    existing_files = set((features_dir / "features_wealth").iterdir())
    (features_dir / "features_fights" / "_SUCCESS").unlink()
    rerun_df = feature_sets.build_feature_sets(spark, tiny_logs, str(tmp_path))
    assert_same_rows(rerun_df.collect(), report)
    assert set((features_dir / "features_wealth").iterdir()) == existing_files
    assert (features_dir / "features_fights" / "_SUCCESS").exists()


@pytest.mark.parametrize("after_writing", [False, True])
@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (live.stream_max_wealth, live_sql.STREAM_MAX_WEALTH),
        (live.stream_first_blood, live_sql.STREAM_FIRST_BLOOD),
        (live.stream_daily_balance, live_sql.STREAM_DAILY_BALANCE),
        (live.stream_hero_win_rates, live_sql.STREAM_HERO_WIN_RATES),
    ],
    ids=["wealth", "first_blood", "balance", "heroes"],
)
def test_streams_resume(
    spark, awkward_logs, tmp_path, monkeypatch, job, sql, after_writing
):
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        inject_upsert_failure(patch, 1, after_writing)
        job(spark, awkward_logs, str(tmp_path))
    assert_matches_sql(job(spark, awkward_logs, str(tmp_path)), awkward_logs, sql)


def test_streamed_probabilities_equal_batch_scores(
    spark, sample_logs, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        inject_upsert_failure(patch, 1, after_writing=True)
        live.stream_win_probability(spark, sample_logs, str(tmp_path))
    streamed_df = live.stream_win_probability(spark, sample_logs, str(tmp_path))
    scores_df = win_model.score_matches(
        spark, sample_logs, model_dir=str(tmp_path / "model")
    )
    sample_counts_sql = """SELECT match_id, count(DISTINCT times) FILTER (times <= 600)
                 FROM player_time GROUP BY match_id HAVING max(times) >= 600"""
    sample_counts = dict(run_query(sample_logs, sample_counts_sql))
    expected = [
        (row.match_id, sample_counts[row.match_id], row.probability, row.prediction)
        for row in scores_df.collect()
        if row.match_id in sample_counts
    ]
    assert_same_rows(streamed_df.collect(), expected)


def test_backfill_ingests_new_files_and_rejects_modified_files(spark, tmp_path):
    source_dir = tmp_path / "some logs" / "match_results.parquet"
    source_dir.mkdir(parents=True)

    def ingest_and_count(filename: str, *match_ids: int) -> int:
        rows = [{"match_id": match, "start_time": 0} for match in match_ids]
        pq.write_table(make_arrow_table("match_results", rows), source_dir / filename)
        balance_df = live.stream_daily_balance(
            spark, str(source_dir.parent), f"{tmp_path}/out"
        )
        return balance_df.first().matches

    assert [ingest_and_count("first", 1), ingest_and_count("second", 2, 3)] == [1, 3]
    with pytest.raises(ChangedSourceError):
        ingest_and_count("first", 1, 4)


def test_backfill_reads_partitioned_and_empty_directories(spark, tmp_path):
    source_dir = tmp_path / "match_results.parquet"
    source_dir.mkdir()
    assert live.stream_daily_balance(spark, str(tmp_path), f"{tmp_path}/out").isEmpty()
    results_df = spark.range(2).selectExpr("id AS match_id", "0L AS start_time")
    results_df.write.mode("append").partitionBy("start_time").parquet(str(source_dir))
    assert (
        live.stream_daily_balance(spark, str(tmp_path), f"{tmp_path}/out")
        .first()
        .matches
        == 2
    )


def test_rocksdb_state_uses_bounded_rows_per_match(spark, logs_of, tmp_path):
    def count_state_rows(table: live_tables.LiveTable) -> int:
        query = table.start(availableNow=True)
        query.awaitTermination()
        (state,) = query.lastProgress["stateOperators"]
        assert "rocksdbSstFileSize" in state["customMetrics"]
        return state["numRowsTotal"]

    # Match 0 has an abnormally long timeline, so its timestamps are split across three state rows.
    sample_keys = [(0, second) for second in range(-9399, 601)] + [
        (1, 0),
        (1, 600),
        (1, 9000),
    ]
    logs_dir = logs_of(
        heroes=make_heroes(10),
        players=[player for match in range(5) for player in make_roster(match) * 2],
        match_results=[{"match_id": match, "radiant_win": True} for match in range(5)],
        player_time=[
            {"match_id": match, "times": second} for match, second in sample_keys
        ],
    )
    logs = MatchLogs(spark, logs_dir)
    output_dir = str(tmp_path)
    assert not any(spark.conf.get(name, None) for name in live_tables.STATE_SETTINGS)
    players, results, samples = (
        feeds.replay_as_stream(logs, name, output_dir, 1)
        for name in ("players", "match_results", "player_time")
    )
    assert (
        count_state_rows(
            live_tables.hero_win_stats(
                players, results, logs.heroes, f"{output_dir}/heroes"
            )
        )
        == 5
    )
    draft_features = feature_set(logs, "features_draft")
    model = WinModel((*draft_features.names, *WEALTH_COLUMNS), 0.0, (0.0,) * 50)
    probabilities = live_tables.win_probabilities(
        samples, draft_features, model, f"{output_dir}/odds"
    )
    assert count_state_rows(probabilities) == 4
    assert_same_rows(
        probabilities.table.read().collect(), [(0, 10_000, 0.5, 0), (1, 2, 0.5, 0)]
    )


def test_hero_win_stats_plan_has_no_python_udfs(spark, tiny_logs, tmp_path):
    logs = MatchLogs(spark, tiny_logs)
    streams = (
        feeds.read_file_stream(spark, name, str(tmp_path))
        for name in ("players", "match_results")
    )
    updates_df = live_tables.hero_win_stats(
        *streams, logs.heroes, str(tmp_path)
    ).updates
    plan = updates_df._jdf.queryExecution().analyzed().toString()
    assert not any(keyword in plan for keyword in ("Pandas", "Python", "Arrow"))


def test_picks_and_results_join_in_any_arrival_order(spark, logs_of, tmp_path):
    heroes_df = MatchLogs(spark, logs_of(heroes=make_heroes(2))).heroes
    batches = [
        (make_roster(1, [1]), [{"match_id": 2, "radiant_win": False}], []),
        (make_roster(2, [1, 2]), [], [(1, 1, 0, 0.0), (2, 1, 0, 0.0)]),
        (
            make_roster(2, [1]),
            [{"match_id": 1, "radiant_win": True}],
            [(1, 2, 1, 0.5), (2, 1, 0, 0.0)],
        ),
    ]
    for batch_id, (players, results, expected) in enumerate(batches):
        streams = []
        for name, rows in (("players", players), ("match_results", results)):
            (tmp_path / name).mkdir(exist_ok=True)
            pq.write_table(
                make_arrow_table(name, rows), tmp_path / name / f"{batch_id}.parquet"
            )
            streams.append(feeds.read_file_stream(spark, name, str(tmp_path / name)))
        hero_stats = live_tables.hero_win_stats(
            *streams, heroes_df, str(tmp_path / "records")
        )
        assert_same_rows(hero_stats.catch_up().collect(), expected)


def test_growth_is_up_to_date_after_each_out_of_order_batch(
    spark, awkward_logs, tmp_path
):
    growth_table = GrowthTable(spark, str(tmp_path))
    delivered = []
    for condition in [*reversed(live.SAMPLE_BATCHES), live.SAMPLE_BATCHES[1]]:
        batch_df = MatchLogs(spark, awkward_logs).player_time.where(condition)
        growth_table.deliver(batch_df, f"delivery {len(delivered)}")
        delivered.append(condition)
        delivered_cte = f"WITH player_time AS (FROM main.player_time WHERE {' OR '.join(delivered)})"
        assert_matches_sql(
            growth_table.read(), awkward_logs, f"{delivered_cte} {GOLD_GROWTH}"
        )


def test_restarted_refresh_stores_each_sample_exactly_once(
    spark, tiny_logs, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        inject_upsert_failure(patch, 2, after_writing=False)
        live.refresh_gold_growth(spark, tiny_logs, str(tmp_path))
    growth_df = live.refresh_gold_growth(spark, tiny_logs, str(tmp_path))
    assert_matches_sql(growth_df, tiny_logs, GOLD_GROWTH)
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/samples/*"), tiny_logs, "FROM player_time"
    )


def test_late_sample_deletes_rows_of_affected_match_only(spark, tmp_path, monkeypatch):
    def make_batch(*rows):
        records = [dict(zip(("match_id", "times", "gold_t_0"), row)) for row in rows]
        return spark.createDataFrame(make_arrow_table("player_time", records))

    growth_table = GrowthTable(spark, str(tmp_path))
    growth_table.deliver(
        make_batch((1, 0, 0), (1, 60, 100), (2, 0, 0), (2, 60, 100)), "first"
    )
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        inject_upsert_failure(patch, 1, after_writing=False)
        growth_table.deliver(make_batch((1, 0, 500)), "late")
    assert growth_table.read().count() == 20
    growth_table.refresh()
    assert {row.match_id for row in growth_table.read().collect()} == {2}
    assert (
        spark.read.parquet(str(tmp_path / "growth" / f"{1:012d}-changes")).count() == 1
    )


@pytest.mark.parametrize("target", ["", "players.parquet"])
def test_materialize_does_not_overwrite_non_table_paths(spark, tmp_path, target):
    (tmp_path / "players.parquet").write_text("someone's file")
    with pytest.raises(FileExistsError):
        storage.materialize(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "players.parquet").read_text() == "someone's file"


def test_output_folder_defaults_to_configured_checkpoint_dir(caplog):
    checkpoint_dirs = []
    context = SimpleNamespace(
        getCheckpointDir=lambda: None, setCheckpointDir=checkpoint_dirs.append
    )
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    output_dir = storage.resolve_output_folder(session, None, "model")
    assert output_dir.startswith("hdfs:///shared/") and output_dir in caplog.text
    assert checkpoint_dirs == ["hdfs:///shared"]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.get_scratch_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_collect_bounded_raises_above_row_limit(spark):
    assert len(storage.collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 3 rows"):
        storage.collect_bounded(spark.range(4), 3, "rows")
