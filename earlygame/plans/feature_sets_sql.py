"""DuckDB SQL equivalents of the nine feature sets, built from one row per match and feature."""

from collections.abc import Sequence

from earlygame.game import GOLD_COLUMNS, SIDES, WEALTH_COLUMNS, WEIGHTED_ROLES
from earlygame.plans.combat_sql import FIRST_BLOOD, TEAMFIGHT_DEATHS
from earlygame.plans.economy_sql import GOLD_GROWTH, MAX_WEALTH
from earlygame.plans.team_roles_sql import (
    GOLD_LEADS,
    ROLE_CHECK,
    ROLE_COMPOSITION_WEIGHTED,
    PLAYER_SLOTS,
)
from earlygame.plans.web_roles_sql import (
    HERO_NAMES,
    ROLE_COMPOSITION_BINARY,
    ROLE_MATRIX,
    SUPPORT_PER_CARRY,
)

_NUM_HEROES = "(SELECT count(*) FROM heroes)"
_NUM_ROLES = f"(SELECT count(DISTINCT role) FROM ({ROLE_MATRIX}))"
_CARRY_SUPPORT = ["Carry_Support_radiant", "Carry_Support_dire"]


def _feature_block_sql(subquery: str, columns: Sequence[str], offset: int | str) -> str:
    """Build SQL that unpivots per-match columns into features starting `offset` after the draft."""
    return f"""
    SELECT match_id, 2 * {_NUM_HEROES} + {offset} + place AS feature_index, feature_name, feature_value
    FROM (
        SELECT match_id, unnest(range({len(columns)})) AS place,
               unnest({list(columns)}) AS feature_name,
               unnest([{", ".join(f"{name}::DOUBLE" for name in columns)}]) AS feature_value
        FROM match_results LEFT JOIN ({subquery}) USING (match_id)
    )
    """


_DRAFT = f"""
SELECT match_id, hero_rank + CASE side WHEN 'dire' THEN {_NUM_HEROES} ELSE 0 END AS feature_index,
       name || '_' || side AS feature_name, coalesce(picked, 0)::DOUBLE AS feature_value
FROM (FROM match_results, ({HERO_NAMES}), (VALUES ('radiant'), ('dire')) AS sides(side))
LEFT JOIN (SELECT DISTINCT match_id, side, hero_id, 1 AS picked FROM ({PLAYER_SLOTS}))
    USING (match_id, side, hero_id)
"""
_WEALTH = _feature_block_sql(MAX_WEALTH, WEALTH_COLUMNS, 0)
_GROWTH = _feature_block_sql(
    f"""
    PIVOT (SELECT *, 'gold_t_' || player_slot AS seat FROM ({GOLD_GROWTH}))
    ON seat IN {GOLD_COLUMNS} USING max(growth_mean) AS mean, max(growth_std) AS std
    GROUP BY match_id
    """,
    [
        f"{gold_column}_{statistic}"
        for statistic in ("mean", "std")
        for gold_column in GOLD_COLUMNS
    ],
    0,
)
_DEATHS = _feature_block_sql(
    TEAMFIGHT_DEATHS, ["radiant_net_death_count", "dire_net_death_count"], 30
)
_ROLE_COUNTS = f"""
SELECT match_id, 2 * {_NUM_HEROES} + 30 + role_ord + CASE side WHEN 'dire' THEN {_NUM_ROLES} ELSE 0 END,
       role || '_' || side, role_count::DOUBLE
FROM (
    FROM match_results, (SELECT DISTINCT role, role_ord FROM ({ROLE_MATRIX})),
         (VALUES ('radiant'), ('dire')) AS sides(side)
)
LEFT JOIN ({ROLE_COMPOSITION_BINARY}) USING (match_id, side, role)
"""
_RATIOS = _feature_block_sql(
    SUPPORT_PER_CARRY, _CARRY_SUPPORT, f"30 + 2 * {_NUM_ROLES}"
)
_ROLE_SUMS = _feature_block_sql(
    ROLE_COMPOSITION_WEIGHTED,
    [f"{role}_{side}" for side in SIDES for role in WEIGHTED_ROLES] + _CARRY_SUPPORT,
    30,
)
_FIRST_BLOOD = _feature_block_sql(
    FIRST_BLOOD, ["Dire_Firstblood", "Radiant_Firstblood"], 42
)
_STACKING = _feature_block_sql(
    ROLE_CHECK, ["too_many_of_one_radiant", "too_many_of_one_dire"], 42
)
_LEADS = _feature_block_sql(
    GOLD_LEADS, ["max_gold_comparison", "Radiant_lead", "Dire_lead", "MR", "MD"], 30
)


def _dense_features_sql(*blocks: str) -> str:
    return f"""
    SELECT match_id, feature_index::INT AS feature_index, feature_name, feature_value,
           radiant_win::INT AS label
    FROM ({" UNION ALL ".join([_DRAFT, *blocks])}) JOIN match_results USING (match_id)
    """


DENSE_FEATURES = {
    "features_draft": _dense_features_sql(),
    "features_wealth": _dense_features_sql(_WEALTH),
    "features_growth": _dense_features_sql(_GROWTH),
    "features_fights": _dense_features_sql(_WEALTH, _DEATHS),
    "features_roles_binary": _dense_features_sql(_WEALTH, _ROLE_COUNTS, _RATIOS),
    "features_roles_weighted": _dense_features_sql(_WEALTH, _ROLE_SUMS),
    "features_first_blood": _dense_features_sql(_WEALTH, _ROLE_SUMS, _FIRST_BLOOD),
    "features_role_check": _dense_features_sql(_WEALTH, _ROLE_SUMS, _STACKING),
    "features_role_gold": _dense_features_sql(_WEALTH, _LEADS),
}


def _sparse_features_sql(name: str) -> str:
    return (
        f"SELECT * FROM ({DENSE_FEATURES[name]}) WHERE feature_value IS DISTINCT FROM 0"
    )


FEATURES_DRAFT = _sparse_features_sql("features_draft")
FEATURES_WEALTH = _sparse_features_sql("features_wealth")
FEATURES_GROWTH = _sparse_features_sql("features_growth")
FEATURES_FIGHTS = _sparse_features_sql("features_fights")
FEATURES_ROLES_BINARY = _sparse_features_sql("features_roles_binary")
FEATURES_ROLES_WEIGHTED = _sparse_features_sql("features_roles_weighted")
FEATURES_FIRST_BLOOD = _sparse_features_sql("features_first_blood")
FEATURES_ROLE_CHECK = _sparse_features_sql("features_role_check")
FEATURES_ROLE_GOLD = _sparse_features_sql("features_role_gold")

BUILD_FEATURE_SETS = "\nUNION ALL\n".join(f"""
    SELECT '{name}' AS feature_set, count(DISTINCT match_id) AS matches,
           count(DISTINCT match_id) FILTER (label IS NOT NULL) AS labelled,
           count(DISTINCT feature_index)::INT AS width,
           count(*) - count(feature_value) AS null_cells,
           count(*) FILTER (feature_value <> 0) AS nonzero_cells,
           coalesce(sum(feature_value), 0) AS total
    FROM ({query})
    """ for name, query in DENSE_FEATURES.items())

FEATURE_PROFILE = f"""
SELECT feature_index, feature_name, count(*) - count(feature_value) AS null_count,
       avg(filled) AS mean, stddev_samp(filled) AS std,
       CASE WHEN min(filled) < max(filled) AND min(label) < max(label)
            THEN corr(filled, label) END AS label_corr
FROM (SELECT *, coalesce(feature_value, 0) AS filled FROM ({DENSE_FEATURES["features_wealth"]}))
WHERE label IS NOT NULL
GROUP BY feature_index, feature_name
"""
