"""DuckDB SQL equivalents of the inputs to the win prediction studies."""

PAST_RECORDS = """
WITH appearances AS (
    SELECT DISTINCT match_id, account_id, player_slot < 50 AS radiant, start_time,
           start_time::HUGEINT + duration AS end_time, (player_slot < 50) = radiant_win AS won
    FROM players JOIN match_results USING (match_id)
    WHERE radiant_win IS NOT NULL AND account_id != 0
), pasts AS (
    SELECT now.match_id, now.radiant, earlier.won
    FROM appearances AS now JOIN appearances AS earlier USING (account_id)
    WHERE earlier.match_id != now.match_id AND earlier.end_time < now.start_time
)
SELECT match_id, radiant_win::INT AS label,
       count(*) FILTER (radiant AND won) AS radiant_past_wins,
       count(*) FILTER (radiant AND NOT won) AS radiant_past_losses,
       count(*) FILTER (NOT radiant AND won) AS dire_past_wins,
       count(*) FILTER (NOT radiant AND NOT won) AS dire_past_losses
FROM match_results LEFT JOIN pasts USING (match_id)
WHERE radiant_win IS NOT NULL
GROUP BY ALL
"""
