"""DuckDB SQL equivalents of the role weight jobs in `team_roles`."""

from earlygame.game import SIDES, WEIGHTED_ROLES
from earlygame.plans.economy_sql import LONG_PLAYER_GOLD, UNPIVOTED_PLAYER_TIME

UNPIVOTED_ROLE_WEIGHTS = "\nUNION ALL\n".join(
    f"SELECT hero_id, '{role}' AS role, {position} AS role_ord,"
    f" CASE WHEN NOT isnan({role}) THEN {role} END AS cell FROM role_weights"
    for position, role in enumerate(WEIGHTED_ROLES)
)

LOAD_ROLE_WEIGHTS = f"""
SELECT hero_id, role, role_ord, coalesce(cell, 0) AS weight,
       cell IS NOT NULL AND row_number()
           OVER (PARTITION BY hero_id ORDER BY cell DESC NULLS LAST, role_ord) = 1 AS is_major,
       abs(sum(coalesce(cell, 0)) OVER (PARTITION BY hero_id) - 1) <= 0.000001 AS sums_to_one
FROM ({UNPIVOTED_ROLE_WEIGHTS})
"""

PLAYER_SLOTS = """
SELECT DISTINCT match_id, player_slot, hero_id,
       CASE WHEN player_slot < 50 THEN 'radiant' ELSE 'dire' END AS side
FROM players
"""

DERIVE_ROLE_WEIGHTS = f"""
WITH ranked AS (
    SELECT match_id, player_slot, rank() OVER falling - 1 AS first, count(*) OVER falling AS beyond
    FROM (SELECT match_id, player_slot, max(lh) AS lh FROM ({UNPIVOTED_PLAYER_TIME})
          WHERE times <= 600 GROUP BY ALL)
    WINDOW falling AS (PARTITION BY match_id, player_slot < 50 ORDER BY lh DESC)
    QUALIFY count(lh) OVER (PARTITION BY match_id, player_slot < 50) = 5
),
hero_roles AS (
    SELECT hero_id, unnest({list(WEIGHTED_ROLES)}) AS role, unnest(range(5)) AS place FROM heroes
)
SELECT hero_id, role, count(first) AS seats,
       avg((place >= first AND place < beyond)::INT / (beyond - first)) AS weight,
       any_value(by_hand.weight) AS hand_weight
FROM hero_roles
LEFT JOIN (FROM ({PLAYER_SLOTS}) JOIN ranked USING (match_id, player_slot)) USING (hero_id)
LEFT JOIN ({LOAD_ROLE_WEIGHTS}) AS by_hand USING (hero_id, role)
GROUP BY hero_id, role
"""

PLAYER_ROLES = f"""
SELECT match_id, player_slot, hero_id, side = 'radiant' AS radiant_player, role
FROM ({PLAYER_SLOTS}) LEFT JOIN (FROM ({LOAD_ROLE_WEIGHTS}) WHERE is_major) USING (hero_id)
"""

_ROLE_SUMS = ",\n".join(
    f"coalesce(sum(weight) FILTER (role = '{role}' AND side = '{side}'), 0)"
    f" AS {role.lower()}_{side}"
    for side in SIDES
    for role in WEIGHTED_ROLES
)

ROLE_COMPOSITION_WEIGHTED = f"""
SELECT match_id, {_ROLE_SUMS},
       carry_radiant * hard_support_radiant AS carry_support_radiant,
       carry_dire * hard_support_dire AS carry_support_dire
FROM ({PLAYER_SLOTS}) LEFT JOIN ({LOAD_ROLE_WEIGHTS}) USING (hero_id)
GROUP BY match_id
"""

_ROLE_SUM_COLUMNS = [f"{role}_{side}" for side in SIDES for role in WEIGHTED_ROLES]

ROLE_INTERACTIONS = f"""
WITH sums AS (
    SELECT match_id, unnest(range(10)) AS place, unnest({_ROLE_SUM_COLUMNS}) AS name,
           unnest([{", ".join(_ROLE_SUM_COLUMNS)}]) AS amount
    FROM ({ROLE_COMPOSITION_WEIGHTED})
)
SELECT match_id, a.name || '-x-' || b.name AS term, a.amount * b.amount AS product
FROM sums AS a JOIN sums AS b USING (match_id)
WHERE a.place < b.place
"""

ROLE_CHECK = f"""
SELECT match_id, bool_or(radiant_player AND seats >= 3)::INT AS too_many_of_one_radiant,
       bool_or(NOT radiant_player AND seats >= 3)::INT AS too_many_of_one_dire
FROM (
    SELECT match_id, radiant_player, role, count(role) AS seats FROM ({PLAYER_ROLES}) GROUP BY ALL
)
GROUP BY match_id
"""

GOLD_VS_MATCH_MEAN = f"""
SELECT *, max_gold - avg(max_gold) OVER (PARTITION BY match_id) AS max_gold_diff_from_match_mean
FROM ({PLAYER_ROLES}) JOIN ({LONG_PLAYER_GOLD}) USING (match_id, player_slot)
"""

GOLD_LEADS = f"""
SELECT match_id, (radiant_best > dire_best)::INT AS max_gold_comparison,
       coalesce(radiant_carry > dire_carry, false)::INT AS radiant_lead,
       coalesce(radiant_carry <= dire_carry, false)::INT AS dire_lead,
       max_gold_comparison * radiant_lead AS mr, max_gold_comparison * dire_lead AS md
FROM (
    SELECT match_id,
           max(max_gold) FILTER (radiant_player) AS radiant_best,
           max(max_gold) FILTER (NOT radiant_player) AS dire_best,
           max(max_gold) FILTER (radiant_player AND role = 'Carry') AS radiant_carry,
           max(max_gold) FILTER (NOT radiant_player AND role = 'Carry') AS dire_carry
    FROM ({GOLD_VS_MATCH_MEAN})
    GROUP BY match_id
)
"""
