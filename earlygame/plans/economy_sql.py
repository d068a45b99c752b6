"""DuckDB SQL equivalents of the economy jobs, with the wide log unpivoted by player slot."""

from earlygame.game import SLOTS, WEALTH_COLUMNS

UNPIVOTED_PLAYER_TIME = "\nUNION ALL\n".join(
    f"SELECT match_id, times, {slot} AS player_slot,"
    f" gold_t_{slot} AS gold, lh_t_{slot} AS lh, xp_t_{slot} AS xp FROM player_time"
    for slot in SLOTS
)

PLAYER_SAMPLES = f"""
SELECT match_id, times, player_slot, max(gold) AS gold, max(lh) AS lh, max(xp) AS xp
FROM ({UNPIVOTED_PLAYER_TIME})
GROUP BY ALL
"""

MAX_WEALTH = f"""
SELECT match_id, {", ".join(f"max({name}) AS {name}" for name in WEALTH_COLUMNS)}
FROM player_time
WHERE times <= 600
GROUP BY match_id
"""

LONG_PLAYER_GOLD = f"""
SELECT match_id, player_slot, max(gold) AS max_gold
FROM ({UNPIVOTED_PLAYER_TIME})
WHERE times <= 600
GROUP BY ALL
ORDER BY match_id, player_slot
"""

GOLD_DELTAS = f"""
SELECT *,
       bool_or(player_slot = 0 AND coalesce(gold_delta >= 0, false))
           OVER (PARTITION BY match_id, times) AS kept
FROM (
    SELECT match_id, times, player_slot, gold::BIGINT - lag(gold) OVER seat AS gold_delta
    FROM ({PLAYER_SAMPLES})
    WHERE times <= 600
    WINDOW seat AS (PARTITION BY match_id, player_slot ORDER BY times)
    QUALIFY row_number() OVER seat > 1
)
"""

GOLD_GROWTH = f"""
SELECT match_id, player_slot, count(gold_delta) AS step_count,
       avg(gold_delta - 100) AS growth_mean, stddev_samp(gold_delta - 100) AS growth_std
FROM ({GOLD_DELTAS})
WHERE kept
GROUP BY ALL
"""

WEALTH_BY_TIME_MARK = f"""
SELECT time_mark::INT AS time_mark, match_id, player_slot,
       max(gold) AS max_gold, max(lh) AS max_lh, max(xp) AS max_xp
FROM ({UNPIVOTED_PLAYER_TIME}) JOIN range(60, 601, 60) AS marks(time_mark) ON times <= time_mark
GROUP BY ALL
"""

LEAD_CHANGES = f"""
WITH leads AS (
    SELECT match_id, times,
           sum(CASE WHEN (player_slot < 50) = radiant_win THEN xp ELSE -(xp::BIGINT) END) AS ahead
    FROM ({PLAYER_SAMPLES}) JOIN match_results USING (match_id)
    WHERE radiant_win IS NOT NULL
    GROUP BY match_id, times
    HAVING count(xp) = 10
), turns AS (
    SELECT match_id
    FROM leads
    WHERE ahead <> 0
    QUALIFY sign(ahead) <> lag(sign(ahead)) OVER (PARTITION BY match_id ORDER BY times)
), outlook AS (
    SELECT *, min(ahead) OVER (PARTITION BY match_id ORDER BY times DESC) AS lowest_from_here
    FROM leads
)
SELECT match_id,
       (SELECT count(*) FROM turns WHERE turns.match_id = outlook.match_id) AS lead_changes,
       greatest(-min(ahead), 0)::BIGINT AS worst_deficit,
       min(times) FILTER (lowest_from_here > 0) AS settled_at
FROM outlook
GROUP BY match_id
"""
