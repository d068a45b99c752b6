"""DuckDB reference queries for the combat jobs."""

from earlygame.plans.economy_sql import PLAYER_SAMPLES

EARLY_FIGHT_COUNTS = """
SELECT match_id, count(fight_start) AS fight_count
FROM (SELECT DISTINCT * FROM teamfights)
WHERE fight_end < 600
GROUP BY match_id
"""

EARLY_FIGHT_ROWS = f"""
SELECT row_ord, match_id, player_slot, deaths, damage
FROM teamfight_players JOIN ({EARLY_FIGHT_COUNTS}) USING (match_id)
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY row_ord) <= 10 * fight_count
"""

KEY_FIGHT_LOG = """
WITH fights AS (
    SELECT *, row_number() OVER in_order AS fight_no,
           fight_start IS NULL OR fight_start < lag(fight_end) OVER in_order AS misplaced
    FROM (SELECT DISTINCT * FROM teamfights)
    WINDOW in_order AS (PARTITION BY match_id ORDER BY fight_start NULLS LAST, fight_end NULLS LAST)
), lines AS (
    SELECT *, (row_number() OVER (PARTITION BY match_id ORDER BY row_ord) + 9) // 10 AS fight_no,
           count(*) OVER (PARTITION BY match_id) AS line_count
    FROM teamfight_players
), facts AS (
    SELECT match_id, count(*) AS fight_count, bool_or(misplaced) AS muddled FROM fights GROUP BY 1
)
SELECT row_ord, match_id, player_slot, deaths, damage, fight_no, fight_start, fight_end,
       CASE WHEN line_count != 10 * coalesce(fight_count, 0) THEN 'bad_count'
            WHEN muddled THEN 'bad_order' ELSE 'ok' END AS status
FROM lines LEFT JOIN fights USING (match_id, fight_no) LEFT JOIN facts USING (match_id)
"""

TEAMFIGHT_DEATHS = f"""
SELECT match_id, coalesce(max(fight_count), 0) AS fight_count,
       coalesce(sum(deaths) FILTER (player_slot < 50), 0)::BIGINT AS radiant_net_death_count,
       coalesce(sum(deaths) FILTER (player_slot > 50), 0)::BIGINT AS dire_net_death_count
FROM match_results
LEFT JOIN ({EARLY_FIGHT_COUNTS}) USING (match_id)
LEFT JOIN ({EARLY_FIGHT_ROWS}) USING (match_id)
GROUP BY match_id
"""

MATCHES_WITHOUT_FIGHTS = """
SELECT match_id, duration, radiant_win
FROM match_results
WHERE match_id NOT IN (SELECT match_id FROM teamfight_players)
"""

EARLIEST_FIRST_BLOOD = """
SELECT match_id, event_time, slot,
       coalesce(slot < 5, false)::INT AS radiant_firstblood,
       coalesce(slot >= 5, false)::INT AS dire_firstblood
FROM objectives
WHERE subtype = 'CHAT_MESSAGE_FIRSTBLOOD' AND event_time <= 600
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY event_time, slot NULLS LAST) = 1
"""

FIRST_BLOOD = f"""
SELECT match_id, event_time, coalesce(radiant_firstblood, 0) AS radiant_firstblood,
       coalesce(dire_firstblood, 0) AS dire_firstblood
FROM match_results LEFT JOIN ({EARLIEST_FIRST_BLOOD}) USING (match_id)
"""

TEAMFIGHT_GOLD_SWINGS = f"""
WITH leads AS (
    SELECT match_id, times,
           sum(CASE WHEN player_slot < 50 THEN gold ELSE -(gold::BIGINT) END)::BIGINT AS ahead
    FROM ({PLAYER_SAMPLES})
    GROUP BY match_id, times
    HAVING count(gold) = 10
)
SELECT match_id, fight_start, fight_end,
       max(times) FILTER (times <= fight_start) AS times_before,
       min(times) FILTER (times >= fight_end) AS times_after,
       arg_min(ahead, times) FILTER (times >= fight_end)
           - arg_max(ahead, times) FILTER (times <= fight_start) AS gold_swing
FROM teamfights LEFT JOIN leads USING (match_id)
WHERE fight_start IS NOT NULL AND fight_end IS NOT NULL
GROUP BY match_id, fight_start, fight_end
"""
