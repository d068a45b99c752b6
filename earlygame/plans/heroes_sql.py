"""DuckDB SQL equivalents of the exact (non-approximate) hero statistics jobs."""

PICKS = """
SELECT DISTINCT match_id, start_time, player_slot < 50 AS radiant, hero_id,
       (player_slot < 50) = radiant_win AS won
FROM players JOIN heroes USING (hero_id) JOIN match_results USING (match_id)
WHERE radiant_win IS NOT NULL
"""

HERO_WIN_RATES = f"""
SELECT *, picks / nullif((SELECT count(radiant_win) FROM match_results), 0) AS pick_rate,
       wins / nullif(picks, 0) AS win_rate, (2 * wins - picks) / sqrt(nullif(picks, 0)) AS z_score
FROM (
    SELECT hero_id, localized_name, count(won) AS picks, count(*) FILTER (won) AS wins
    FROM heroes LEFT JOIN ({PICKS}) USING (hero_id)
    GROUP BY ALL
)
"""

HERO_PAIR_WIN_RATES = f"""
WITH picks AS ({PICKS})
SELECT a.hero_id AS hero_a, b.hero_id AS hero_b,
       CASE WHEN a.radiant = b.radiant THEN 'with' ELSE 'against' END AS relation,
       count(*) AS games, count(*) FILTER (a.won) AS wins, avg(a.won::INT) AS win_rate
FROM picks AS a JOIN picks AS b USING (match_id)
WHERE a.hero_id < b.hero_id
GROUP BY ALL
"""

WEEKLY_HERO_TRENDS = f"""
WITH weeks AS (
    SELECT date_trunc('week', DATE '1970-01-01' + (start_time // 86400)::INT)::DATE AS week_start,
           hero_id, count(*) AS picks, count(*) FILTER (won) AS wins
    FROM ({PICKS})
    WHERE start_time BETWEEN 0 AND 253402300799
    GROUP BY ALL
)
SELECT this.*, this.picks / sum(this.picks) OVER (PARTITION BY this.week_start) AS pick_share,
       (rank() OVER (PARTITION BY this.week_start ORDER BY this.picks DESC))::INT AS pick_rank,
       coalesce(earlier.picks, 0) AS previous_picks
FROM weeks AS this
LEFT JOIN weeks AS earlier
    ON earlier.hero_id = this.hero_id AND earlier.week_start = this.week_start - 7
"""

FREQUENT_HERO_SETS = f"""
WITH RECURSIVE picks AS ({PICKS}), subsets AS (
    SELECT match_id, radiant, won, [hero_id] AS members FROM picks
    UNION ALL
    SELECT match_id, radiant, won, list_append(members, hero_id)
    FROM subsets JOIN picks USING (match_id, radiant, won)
    WHERE hero_id > members[-1] AND len(members) < 5
)
SELECT array_to_string(members, ',') AS hero_set, len(members)::INT AS set_size,
       count(*) AS lineups, count(*) FILTER (won) AS wins, avg(won::INT) AS win_rate
FROM subsets
WHERE len(members) >= 2
GROUP BY members
HAVING lineups >= 3 AND 1000 * lineups >= (SELECT count(DISTINCT (match_id, radiant)) FROM picks)
"""
