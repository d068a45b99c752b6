"""Test the report jobs against hand-computed results for a small synthetic league.

Hero 1 is a carry, hero 2 a hard support and hero 3 half mid, half offlane; hero 4 is never picked.

    match  Radiant  Dire  winner   week  gold at minute 10 (other slots have 100)
    1      1, 2     3     Radiant  1st   slot 0 has 700
    2      1, 2     1     Radiant  1st   slot 128 has 101
    3      3, 3, 3  1, 2  Dire     2nd   all slots have 100
    4      1              unknown
"""

from datetime import date, datetime

import pytest

from earlygame.__main__ import jobs
from earlygame.game import FIRST_BLOOD_EVENT, GOLD_COLUMNS, SLOTS, WEALTH_COLUMNS
from tests.made_up_logs import make_heroes, make_roster, write_logs
from tests.second_opinion import assert_same_rows

FIRST_WEEK = date(1970, 1, 5)
SECOND_WEEK = date(1970, 1, 12)
SECONDS_PER_DAY = 86_400


def table(column_names: str, *rows: tuple) -> list[dict]:
    return [dict(zip(column_names.split(), row)) for row in rows]


def sample(match: int, times: int, **changes) -> dict:
    defaults = dict.fromkeys(WEALTH_COLUMNS, 0) | dict.fromkeys(GOLD_COLUMNS, 100)
    return {"match_id": match, "times": times, **defaults, **changes}


PLAYER_ROWS = table(
    "match_id player_slot hero_id account_id",
    *[(1, 0, 1, 7), (1, 1, 2, 8), (1, 128, 3, 0), (1, 128, 3, 0)],
    *[(2, 0, 1, 7), (2, 1, 2, 7), (2, 128, 1, None)],
    *[
        (3, 0, 3, 0),
        (3, 1, 3, 0),
        (3, 2, 3, 0),
        (3, 128, 1, 0),
        (3, 129, 2, 0),
        (4, 0, 1, 7),
    ],
)
INPUT_TABLES = {
    "heroes": make_heroes(4),
    "role_weights": table(
        "hero_id carry mid offlane hard_support",
        *[(1, 1.0), (2, 0.0, 0.0, 0.0, 0.9), (3, None, 0.5, 0.5)],
    ),
    "match_results": table(
        "match_id radiant_win start_time",
        *[
            (1, True, 4 * SECONDS_PER_DAY),
            (2, True, 11 * SECONDS_PER_DAY - 1),
            (3, False, 11 * SECONDS_PER_DAY),
            (4, None, 0),
        ],
    ),
    "players": PLAYER_ROWS,
    "player_time": [
        sample(1, 600, gold_t_0=700, xp_t_128=30),
        sample(1, 660, gold_t_128=900, xp_t_128=30, xp_t_0=30),
        sample(1, 720, xp_t_128=30, xp_t_0=50),
        sample(2, 600, gold_t_128=101, xp_t_129=5),
        sample(2, 600, gold_t_128=None),
        sample(3, 540, xp_t_128=1),
    ],
    "teamfights": table(
        "match_id fight_start fight_end", (1, 610, 660), (1, 610, 660), (2, 5, 9)
    ),
    "teamfight_players": table(
        "row_ord match_id player_slot deaths", (5, 2, 0, 2), (6, 2, 128, 1)
    ),
    "objectives": table(
        "match_id slot event_time subtype",
        *[(m, 5, 60, FIRST_BLOOD_EVENT) for m in (1, 3, 4)],
    ),
}
EXPECTED_ROWS_BY_JOB = {
    "richest_player_win_rate": [(1, 1, 1, 1.0), (0, 2, 1, 0.5)],
    "label_balance": [(4, 2, 1, 1, 2 / 3)],
    "matches_per_player": [(7, 3, False), (8, 1, False)],
    "lead_changes": [(1, 1, 30, 720), (2, 0, 5, None), (3, 0, 0, 540)],
    "teamfight_gold_swings": [
        (1, 610, 660, 600, 660, -1400),
        (2, 5, 9, None, 600, None),
    ],
    "win_rate_by_gold_lead": [
        (540, 0, 1, 0, 0.0),
        (600, -500, 1, 1, 1.0),
        (600, 0, 1, 0, 0.0),
        (600, 500, 1, 1, 1.0),
    ],
    "early_signal_win_rates": [
        ("first_blood", 2, 1, 0.5),
        ("fewer_fight_deaths", 1, 0, 0.0),
        ("balanced_roles", 1, 1, 1.0),
        ("richest_player", 3, 2, 2 / 3),
        ("richer_carry", 1, 0, 0.0),
    ],
    "role_gold_win_rates": [
        ("Carry", True, 2, 1, 0.5, 400.5),
        ("Carry", False, 2, 2, 1.0, 100.0),
        ("Hard_Support", False, 3, 3, 1.0, 100.0),
        ("Mid", False, 4, 0, 0.0, 100.0),
    ],
    "role_composition_weighted": [
        (1, 1, 0, 0, 0, 0.9, 0, 0.5, 0.5, 0, 0, 0.9, 0),
        (2, 1, 0, 0, 0, 0.9, 1, 0, 0, 0, 0, 0.9, 0),
        (3, 0, 1.5, 1.5, 0, 0, 1, 0, 0, 0, 0.9, 0, 0.9),
        (4, 1, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0),
    ],
    "hero_win_rates": [
        (1, "Hero 1", 4, 3, 4 / 3, 0.75, 1.0),
        (2, "Hero 2", 3, 3, 1.0, 1.0, 3**0.5),
        (3, "Hero 3", 2, 0, 2 / 3, 0.0, -(2**0.5)),
        (4, "Hero 4", 0, 0, 0.0, None, None),
    ],
    "hero_pair_win_rates": [
        (1, 2, "with", 3, 3, 1.0),
        (1, 2, "against", 1, 0, 0.0),
        (1, 3, "against", 2, 2, 1.0),
        (2, 3, "against", 2, 2, 1.0),
    ],
    "weekly_hero_trends": [
        (FIRST_WEEK, 1, 3, 2, 3 / 6, 1, 0),
        (FIRST_WEEK, 2, 2, 2, 2 / 6, 2, 0),
        (FIRST_WEEK, 3, 1, 0, 1 / 6, 3, 0),
        (SECOND_WEEK, 1, 1, 1, 1 / 3, 1, 3),
        (SECOND_WEEK, 2, 1, 1, 1 / 3, 1, 2),
        (SECOND_WEEK, 3, 1, 0, 1 / 3, 1, 1),
    ],
    "frequent_hero_sets": [("1,2", 2, 3, 3, 1.0)],
}


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    log_dir = write_logs(tmp_path_factory.mktemp("league"), **INPUT_TABLES)
    return lambda job_name: jobs()[job_name](spark, log_dir)


@pytest.mark.parametrize("name", EXPECTED_ROWS_BY_JOB)
def test_report_matches_expected_rows(report, name):
    assert_same_rows(report(name).collect(), EXPECTED_ROWS_BY_JOB[name])


def test_role_weights_break_ties_and_flag_invalid_sums(report):
    weights = report("load_role_weights").collect()
    assert len(weights) == 15
    assert sorted(row for row in weights if row.weight or row.is_major) == [
        (1, "Carry", 0, 1.0, True, True),
        (2, "Hard_Support", 4, 0.9, True, False),
        (3, "Mid", 1, 0.5, True, True),
        (3, "Offlane", 2, 0.5, False, True),
    ]


def test_preview_deduplicates_and_limits_to_ten_rows(report):
    keys = [
        (row.match_id, row.player_slot) for row in report("preview_players").collect()
    ]
    assert keys[:6] == [(1, 0), (1, 1), (1, 128), (2, 0), (2, 1), (2, 128)]
    assert keys[6:] == [(3, 0), (3, 1), (3, 2), (3, 128)]


def test_samples_with_same_timestamp_are_merged_using_max(report):
    samples = report("player_samples").collect()
    assert len(samples) == 50 and {
        (2, 600, 128, 101, 0, 0),
        (2, 600, 129, 100, 0, 5),
    } < {*samples}


def test_log_validation_reports_each_failed_check(spark, logs_of):
    log_dir = logs_of(
        heroes=make_heroes(10),
        match_results=table("match_id", (1,), (2,)),
        players=make_roster(1) + make_roster(2, [1, 1, 99, *range(4, 11)]),
        player_time=[sample(1, 0)] * 2
        + [sample(2, 0, lh_t_3=1), sample(2, 0), sample(2, 60)],
        teamfights=table("match_id", (3,)),
        objectives=table(
            "match_id slot subtype", *[(3, s, FIRST_BLOOD_EVENT) for s in (0, 1)]
        ),
    )
    expected = {
        2: "unknown_hero hero_twice conflicting_samples counter_falls",
        3: "no_result bad_roster no_samples fight_rows first_blood_twice",
    }
    actual = jobs()["validate_match_logs"](spark, log_dir).collect()
    assert_same_rows(
        actual,
        [(m, check) for m, checks in expected.items() for check in checks.split()],
    )


def test_match_file_lines_are_accepted_or_quarantined(spark, logs_of, tmp_path):
    content = 'duration,match_id\r\n"5",1\n\n5\nfive,2\n5,'
    received_at = datetime(2024, 1, 1)
    log_dir = logs_of(
        match_files=table("file_id received_at content", (9, received_at, content))
    )
    lines_df = jobs()["load_match_files"](spark, log_dir, str(tmp_path))
    invalid_rows = [
        (9, 4, "bad_shape", "5"),
        (9, 5, "bad_value", "five,2"),
        (9, 6, "no_id", "5,"),
    ]
    valid_row = (9, 2, "ok", 1, None, 5, None, None)
    assert_same_rows(
        lines_df.collect(),
        [valid_row, *(row[:3] + (None,) * 5 for row in invalid_rows)],
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quarantine").collect(), invalid_rows
    )
    assert spark.read.parquet(f"{tmp_path}/accepted").collect() == [
        (9, received_at, 2, *valid_row[3:])
    ]


def test_fight_log_rows_are_keyed_or_quarantined(spark, logs_of, tmp_path):
    match_ids = [match_id for match_id in (1, 2, 1, 2, 3) for _ in SLOTS]
    fights = [(1, 50, 60), (1, 10, 50), (1, 10, 50), (2, 10, 50), (2, 49, 60)]
    log_dir = logs_of(
        teamfights=table("match_id fight_start fight_end", *fights),
        teamfight_players=table("row_ord match_id", *zip(range(0, 150, 3), match_ids)),
    )
    jobs()["key_fight_log"](spark, log_dir, str(tmp_path))

    def read_fight_summary(table_name: str, *columns: str) -> list:
        df = spark.read.parquet(f"{tmp_path}/{table_name}")
        return sorted(
            df.groupBy("match_id", "fight_no", *columns).min("row_ord").collect()
        )

    assert read_fight_summary("keyed_fight_log", "fight_start") == [
        (1, 1, 10, 0),
        (1, 2, 50, 60),
    ]
    assert read_fight_summary("quarantine", "status") == [
        (2, 1, "bad_order", 30),
        (2, 2, "bad_order", 90),
        (3, 1, "bad_count", 120),
    ]


def test_writes_corrected_heroes_and_links_to_retry(spark, logs_of, tmp_path):
    links = "".join(
        f'<a class="heroPickerIconLink" href="/{slug}/">' for slug in ("A", "B")
    )
    log_dir = logs_of(
        heroes=table("hero_id localized_name", (23, "A"), (25, "B")),
        index_pages=table("fetch_id url html", (1, "/", links)),
        hero_pages=table(
            "fetch_id url html", (2, "/A/", '<p id="heroBioRoles">Carry</p>')
        ),
    )
    for job_name in ("prepare_players", "collect_hero_roles"):
        jobs()[job_name](spark, log_dir, str(tmp_path))
    corrected_df = spark.read.parquet(f"{tmp_path}/corrected_heroes")
    assert sorted(corrected_df.collect()) == [(23, "A"), (24, "B")]
    assert spark.read.parquet(f"{tmp_path}/links_to_retry").collect() == [("/B/",)]


def test_derived_role_weights_are_compatible_with_manual_weights(
    spark, logs_of, tmp_path
):
    # Radiant slots 1 and 2 tie for second in last hits, and one Dire player's peak is null.
    last_hits = dict(lh_t_0=50, lh_t_1=20, lh_t_2=20, lh_t_3=9, lh_t_4=1, lh_t_130=None)
    log_dir = logs_of(
        heroes=make_heroes(3),
        players=make_roster(1, [1, 2, 99, 1, None, 3]) * 2,
        player_time=[sample(1, 600, **last_hits), sample(1, 660, lh_t_3=99)],
    )
    derived_df = jobs()["derive_role_weights"](spark, log_dir, str(tmp_path))
    assert dict(derived_df["hero_id", "seats"].collect()) == {1: 2, 2: 1, 3: 0}
    written_df = spark.read.parquet(f"{tmp_path}/derived_role_weights")
    assert (
        written_df.schema
        == spark.read.parquet(f"{log_dir}/role_weights.parquet").schema
    )
    expected = [(1, 0.5, 0, 0, 0.5, 0), (2, 0, 0.5, 0.5, 0, 0), (3, *[None] * 5)]
    assert sorted(written_df.collect()) == expected
