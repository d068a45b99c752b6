"""DuckDB reference queries for the model assumption checks."""

from earlygame.plans.economy_sql import PLAYER_SAMPLES

VALIDATE_MATCH_LOGS = f"""
WITH known AS (
    SELECT match_id FROM match_results UNION SELECT match_id FROM players
    UNION SELECT match_id FROM player_time UNION SELECT match_id FROM teamfights
    UNION SELECT match_id FROM teamfight_players UNION SELECT match_id FROM objectives
), full_rosters AS (
    SELECT match_id FROM players GROUP BY match_id
    HAVING list_sort(list(DISTINCT player_slot)) = [0, 1, 2, 3, 4, 128, 129, 130, 131, 132]
)
SELECT match_id, 'no_result' AS problem FROM known ANTI JOIN match_results USING (match_id)
UNION
SELECT match_id, 'bad_roster' FROM known ANTI JOIN full_rosters USING (match_id)
UNION
SELECT match_id, 'unknown_hero' FROM players ANTI JOIN heroes USING (hero_id)
UNION
SELECT match_id, 'hero_twice' FROM players JOIN heroes USING (hero_id)
GROUP BY match_id, hero_id HAVING count(DISTINCT player_slot) > 1
UNION
SELECT match_id, 'no_samples' FROM known ANTI JOIN player_time USING (match_id)
UNION
SELECT match_id, 'conflicting_samples' FROM (SELECT DISTINCT * FROM player_time)
GROUP BY match_id, times HAVING count(*) > 1
UNION
SELECT match_id, 'counter_falls' FROM ({PLAYER_SAMPLES})
WINDOW so_far AS (PARTITION BY match_id, player_slot ORDER BY times)
QUALIFY lh < max(lh) OVER so_far OR xp < max(xp) OVER so_far
UNION
SELECT match_id, 'fight_rows' FROM (
    SELECT match_id, 1 AS balance FROM teamfight_players
    UNION ALL SELECT match_id, -10 FROM (SELECT DISTINCT * FROM teamfights)
) GROUP BY match_id HAVING sum(balance) <> 0
UNION
SELECT match_id, 'first_blood_twice' FROM (SELECT DISTINCT * FROM objectives)
WHERE subtype = 'CHAT_MESSAGE_FIRSTBLOOD' GROUP BY match_id HAVING count(*) > 1
"""

LABEL_BALANCE = """
SELECT count(*) AS matches, count(*) FILTER (radiant_win) AS radiant_wins,
       count(*) FILTER (NOT radiant_win) AS dire_wins,
       count(*) FILTER (radiant_win IS NULL) AS undecided, avg(radiant_win::INT) AS radiant_win_rate
FROM match_results
"""

MATCHES_PER_PLAYER = """
SELECT account_id, count(DISTINCT match_id) AS matches, matches > 100 AS over_100
FROM players
WHERE account_id <> 0
GROUP BY account_id
"""

TEAMMATE_PAIRS = """
SELECT a.account_id AS account_a, b.account_id AS account_b, count(DISTINCT match_id) AS matches
FROM players AS a JOIN players AS b USING (match_id)
WHERE a.account_id < b.account_id AND a.account_id <> 0 AND b.account_id <> 0
  AND (a.player_slot < 50) = (b.player_slot < 50)
GROUP BY ALL
HAVING matches >= 2
"""

TEAMMATE_GROUPS = f"""
WITH RECURSIVE links AS (
    SELECT unnest([account_a, account_b]) AS here, unnest([account_b, account_a]) AS there
    FROM ({TEAMMATE_PAIRS})
), reach(account_id, here) AS (
    SELECT here, here FROM links
    UNION
    SELECT account_id, there FROM reach JOIN links USING (here)
)
SELECT account_id, min(here) AS group_id, count(*) AS group_size FROM reach GROUP BY account_id
"""
