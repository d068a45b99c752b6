"""DuckDB SQL for the expected contents of the live tables after all rows are ingested."""

from earlygame.plans.combat_sql import EARLIEST_FIRST_BLOOD
from earlygame.plans.economy_sql import GOLD_GROWTH, MAX_WEALTH
from earlygame.plans.heroes_sql import HERO_WIN_RATES

STREAM_MAX_WEALTH = MAX_WEALTH

STREAM_FIRST_BLOOD = EARLIEST_FIRST_BLOOD

STREAM_DAILY_BALANCE = """
SELECT DATE '1970-01-01' + (start_time // 86400)::INT AS match_date, count(*) AS matches,
       count(*) FILTER (radiant_win) AS radiant_wins,
       count(*) FILTER (NOT radiant_win) AS dire_wins,
       avg(radiant_win::INT) AS radiant_win_rate
FROM match_results
WHERE start_time BETWEEN 0 AND 253402300799
GROUP BY ALL
"""

STREAM_HERO_WIN_RATES = f"""
SELECT hero_id, picks, wins, win_rate FROM ({HERO_WIN_RATES}) WHERE picks > 0
"""

REFRESH_GOLD_GROWTH = GOLD_GROWTH
