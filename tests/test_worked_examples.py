"""Edge-case tests with small inputs and hand-computed expected results."""

import pytest
from pyspark.sql import functions as F

from earlygame.functions.columns import pairwise_products
from earlygame.game import FIRST_BLOOD_EVENT, GOLD_COLUMNS, SLOTS
from earlygame.operators.samples import time_marks
from earlygame.plans import combat, economy, feature_sets, ingest, team_roles
from tests.made_up_logs import make_heroes, make_roster
from tests.second_opinion import assert_same_rows

ONE_HERO_PER_ROLE = [
    {"hero_id": hero_id, role: 1.0}
    for hero_id, role in enumerate(
        ["carry", "mid", "offlane", "farm_support", "hard_support"], 1
    )
]


def values(df, *columns) -> list:
    """Sort by all columns and collect the given ones (scalars for one column, else tuples)."""
    rows = df.orderBy(*df.columns).select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def test_hero_id_gap_correction_is_idempotent(spark, logs_of):
    log_dir = logs_of(
        players=make_roster(1, [None, 0, 23, 24, 25, 113]), heroes=make_heroes(113)
    )
    for _ in range(2):
        prepared_df = ingest.prepare_players(spark, log_dir, output_dir=log_dir)
        assert values(prepared_df, "hero_id") == [0, 0, 23, None, 24, 112]
    assert values(prepared_df, "localized_name")[3:] == [None, "Hero 25", "Hero 113"]


def test_null_and_nan_stats_are_filled_with_zero(spark, logs_of):
    counts = enumerate([None, float("nan"), 2.5])
    players = [
        {"match_id": 1, "player_slot": slot, "action_count": count}
        for slot, count in counts
    ]
    prepared_df = ingest.prepare_players(spark, logs_of(players=players * 2))
    assert values(prepared_df, "action_count") == [0, 0, 2.5]


def test_dire_slots_start_at_50(spark, logs_of):
    players = [{"match_id": 1, "player_slot": slot} for slot in (0, 4, 49, 50, 128)]
    is_radiant = values(
        team_roles.player_roles(spark, logs_of(players=players)), "radiant_player"
    )
    assert is_radiant == [True, True, True, False, False]


def test_draft_features_encode_picks_and_skip_unknown_heroes(spark, logs_of):
    log_dir = logs_of(
        match_results=[{"match_id": 1}],
        players=make_roster(1, [0, 2, 3, 4, 5, 6, 7, 8, 9, 112]),
        heroes=make_heroes(112),
    )
    indexes = values(feature_sets.features_draft(spark, log_dir), "feature_index")
    assert indexes == [1, 2, 3, 4, 117, 118, 119, 120, 223]


def test_max_wealth_returns_peak_up_to_cutoff(spark, logs_of):
    gold_by_time = {0: 0, 540: 900, 600: 700, 660: 2000}
    rows = [
        {"match_id": 1, "times": times, "gold_t_0": gold}
        for times, gold in gold_by_time.items()
    ]
    log_dir = logs_of(player_time=rows)
    assert values(economy.max_wealth(spark, log_dir), "gold_t_0") == [900]
    assert values(economy.max_wealth(spark, log_dir, cutoff=660), "gold_t_0") == [2000]


@pytest.mark.parametrize(
    ("all_steps", "expected"),
    [
        (False, [(2, 150.0, 5000**0.5), (2, 50.0, 5000**0.5)]),
        (True, [(3, 50.0, 32500**0.5), (3, 100.0, 100.0)]),
    ],
)
def test_gold_growth_skips_steps_where_slot_0_gold_decreases(
    spark, logs_of, all_steps, expected
):
    gold_pairs = zip([0, 200, 150, 450], [0, 100, 400, 600])
    rows = [
        {"match_id": 1, "times": 60 * minute, "gold_t_0": gold_0, "gold_t_1": gold_1}
        for minute, (gold_0, gold_1) in enumerate(gold_pairs)
    ]
    growth_df = economy.gold_growth(
        spark, logs_of(player_time=rows), all_steps=all_steps
    )
    assert_same_rows(
        values(growth_df, "step_count", "growth_mean", "growth_std")[:2], expected
    )


def test_teamfight_ending_at_cutoff_is_excluded(spark, logs_of):
    deaths_per_fight = [{0: 1, 128: 4}, {0: 2}, {0: 5, 128: 5}]
    log_dir = logs_of(
        match_results=[{"match_id": 7}, {"match_id": 900001}],
        teamfights=[
            {"match_id": 7, "fight_start": 1, "fight_end": end}
            for end in (300, 599, 600)
        ],
        teamfight_players=[
            {
                "row_ord": 500 * i + slot,
                "match_id": 7,
                "player_slot": slot,
                "deaths": deaths.get(slot),
            }
            for i, deaths in enumerate(deaths_per_fight)
            for slot in SLOTS
        ],
    )
    expected = [(7, 2, 3, 4), (900001, 0, 0, 0)]
    assert_same_rows(combat.teamfight_deaths(spark, log_dir).collect(), expected)
    assert values(combat.matches_without_fights(spark, log_dir), "match_id") == [900001]


def test_first_blood_uses_earliest_event_up_to_cutoff(spark, logs_of):
    events = [
        (1, 600, 4),
        (2, 10, 5),
        (3, 601, 0),
        (4, 10, None),
        (5, 50, 7),
        (5, 90, 2),
    ]
    log_dir = logs_of(
        match_results=[{"match_id": match_id} for match_id in range(1, 6)],
        objectives=[
            {
                "match_id": match_id,
                "event_time": event_time,
                "slot": slot,
                "subtype": FIRST_BLOOD_EVENT,
            }
            for match_id, event_time, slot in events
        ],
    )
    flags = values(
        combat.first_blood(spark, log_dir), "radiant_firstblood", "dire_firstblood"
    )
    assert flags == [(1, 0), (0, 1), (0, 0), (0, 0), (0, 1)]


def test_role_check_flags_any_stacked_role_and_counts_support_roles_separately(
    spark, logs_of
):
    players = make_roster(1, [2, 2, 2, 1, 3, 5, 5, 4, 1, 2])
    result_df = team_roles.role_check(
        spark, logs_of(players=players, role_weights=ONE_HERO_PER_ROLE)
    )
    assert_same_rows(result_df.collect(), [(1, 1, 0)])


def test_gold_lead_goes_to_dire_on_tie_and_neither_team_on_missing_carry(
    spark, logs_of
):
    # Each team's first slot is its carry, except that Dire has none in match 3.
    gold_by_match = {
        1: (501, 1, 500),
        2: (500, 1, 500),
        3: (500, 1, 400),
        4: (300, 900, 500),
    }
    columns = ("gold_t_0", "gold_t_1", "gold_t_128")
    log_dir = logs_of(
        players=[
            row
            for m in gold_by_match
            for row in make_roster(m, [1, 2, 3, 4, 5, 2 if m == 3 else 1])
        ],
        player_time=[
            {"match_id": m, "times": 0, **dict(zip(columns, gold_by_match[m]))}
            for m in gold_by_match
        ],
        role_weights=ONE_HERO_PER_ROLE,
    )
    expected = [
        (1, 1, 1, 0, 1, 0),
        (2, 0, 0, 1, 0, 0),
        (3, 1, 0, 0, 0, 0),
        (4, 1, 0, 1, 0, 1),
    ]
    assert_same_rows(team_roles.gold_leads(spark, log_dir).collect(), expected)


def test_gold_diff_from_match_mean(spark, logs_of):
    sample = {
        "match_id": 1,
        "times": 60,
        **dict(zip(GOLD_COLUMNS, range(100, 1001, 100))),
    }
    result_df = team_roles.gold_vs_match_mean(
        spark, logs_of(players=make_roster(1), player_time=[sample])
    )
    assert values(result_df, "max_gold_diff_from_match_mean") == list(
        range(-450, 451, 100)
    )


def test_carry_support_feature_is_200_for_two_supports_and_no_carry(spark, logs_of):
    hero_url = "/hero/Old_Kings_Guard/"
    log_dir = logs_of(
        match_results=[{"match_id": 1}],
        players=make_roster(1, [1, 1]),
        heroes=[{"hero_id": 1, "localized_name": "Old King's  Guard"}],
        index_pages=[
            {"fetch_id": 1, "html": f'<a class="heroPickerIconLink" href="{hero_url}">'}
        ],
        hero_pages=[
            {
                "fetch_id": 1,
                "url": hero_url,
                "html": "<p id=heroBioRoles>Melee - Support</p>",
            }
        ],
    )
    features_df = feature_sets.features_roles_binary(spark, log_dir).dropna(
        subset="feature_value"
    )
    assert values(features_df, "feature_index", "feature_name", "feature_value") == [
        (0, "Old_King's_Guard_radiant", 1),
        (32, "Support_radiant", 2),
        (34, "Carry_Support_radiant", 200),
    ]


def test_pairwise_products(spark):
    products_df = spark.sql("SELECT 2 AS a, 3 AS b, 5 AS c").withColumns(
        pairwise_products("abc")
    )
    assert products_df.drop(*"abc").first().asDict() == {
        "a-x-b": 6,
        "a-x-c": 10,
        "b-x-c": 15,
    }


def test_time_marks_are_evenly_spaced_from_first_minute():
    assert time_marks(600, 60) == list(range(60, 601, 60))
    assert time_marks(600, 120) == [60, 195, 330, 465, 600]
    assert time_marks(100, 60) == [60]
    with pytest.raises(ValueError, match="time range"):
        time_marks(30, 60)


def test_long_player_gold_is_sorted_by_match_and_slot(spark, sample_logs):
    gold_df = economy.long_player_gold(spark, sample_logs)
    keys = [
        tuple(key)
        for (key,) in gold_df.select(F.struct("match_id", "player_slot")).collect()
    ]
    assert keys == sorted(keys)
