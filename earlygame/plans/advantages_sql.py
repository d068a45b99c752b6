"""DuckDB reference queries for the early-advantage win rate jobs."""

from earlygame.plans.combat_sql import FIRST_BLOOD, TEAMFIGHT_DEATHS
from earlygame.plans.economy_sql import LONG_PLAYER_GOLD, WEALTH_BY_TIME_MARK
from earlygame.plans.team_roles_sql import GOLD_LEADS, GOLD_VS_MATCH_MEAN, ROLE_CHECK

DECIDED_MATCHES = "SELECT * FROM match_results WHERE radiant_win IS NOT NULL"

_RADIANT_WIN_AGGREGATES = """
count(*) AS matches, count(*) FILTER (radiant_win) AS radiant_wins,
avg(radiant_win::INT) AS radiant_win_rate
"""

RICHEST_PLAYER_WIN_RATE = f"""
SELECT (radiant_peak > dire_peak)::INT AS max_gold_comparison, {_RADIANT_WIN_AGGREGATES}
FROM ({DECIDED_MATCHES}) JOIN (
    SELECT match_id, max(max_gold) FILTER (player_slot < 50) AS radiant_peak,
           max(max_gold) FILTER (player_slot > 50) AS dire_peak
    FROM ({LONG_PLAYER_GOLD})
    GROUP BY match_id
) USING (match_id)
WHERE radiant_peak IS NOT NULL AND dire_peak IS NOT NULL
GROUP BY ALL
"""

WIN_RATE_BY_GOLD_LEAD = f"""
SELECT time_mark, (floor(ahead / 500) * 500)::BIGINT AS lead_band, {_RADIANT_WIN_AGGREGATES}
FROM ({DECIDED_MATCHES}) JOIN (
    SELECT time_mark, match_id,
           sum(CASE WHEN player_slot < 50 THEN max_gold ELSE -(max_gold::BIGINT) END) AS ahead
    FROM ({WEALTH_BY_TIME_MARK})
    GROUP BY time_mark, match_id
    HAVING count(max_gold) = 10
) USING (match_id)
GROUP BY ALL
"""

EARLY_SIGNAL_WIN_RATES = f"""
WITH holders(advantage, match_id, radiant, dire) AS (
    SELECT 'first_blood', match_id, radiant_firstblood = 1, dire_firstblood = 1 FROM ({FIRST_BLOOD})
    UNION ALL
    SELECT 'fewer_fight_deaths', match_id, radiant_net_death_count < dire_net_death_count,
           dire_net_death_count < radiant_net_death_count
    FROM ({TEAMFIGHT_DEATHS})
    UNION ALL
    SELECT 'balanced_roles', match_id, too_many_of_one_radiant < too_many_of_one_dire,
           too_many_of_one_dire < too_many_of_one_radiant
    FROM ({ROLE_CHECK})
    UNION ALL
    SELECT 'richest_player', match_id, max_gold_comparison = 1, max_gold_comparison = 0
    FROM ({GOLD_LEADS})
    UNION ALL
    SELECT 'richer_carry', match_id, radiant_lead = 1, dire_lead = 1 FROM ({GOLD_LEADS})
), held AS (
    SELECT advantage, radiant = radiant_win AS won
    FROM holders JOIN ({DECIDED_MATCHES}) USING (match_id)
    WHERE radiant OR dire
)
SELECT advantage, count(won) AS matches, count(*) FILTER (won) AS wins, avg(won::INT) AS win_rate
FROM unnest(['first_blood', 'fewer_fight_deaths', 'balanced_roles', 'richest_player',
             'richer_carry']) AS advantages(advantage)
LEFT JOIN held USING (advantage)
GROUP BY advantage
"""

ROLE_GOLD_WIN_RATES = f"""
SELECT role, max_gold_diff_from_match_mean > 0 AS above_mean, count(*) AS seats,
       count(*) FILTER (radiant_player = radiant_win) AS wins,
       avg((radiant_player = radiant_win)::INT) AS win_rate, avg(max_gold) AS mean_gold
FROM ({GOLD_VS_MATCH_MEAN}) JOIN ({DECIDED_MATCHES}) USING (match_id)
WHERE role IS NOT NULL AND max_gold IS NOT NULL
GROUP BY ALL
"""
