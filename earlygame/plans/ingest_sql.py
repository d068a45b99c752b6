"""DuckDB SQL equivalents of the ingestion jobs."""

from earlygame.plans.ingest import EXPORTED_TABLES
from earlygame.sources.logs import SCHEMAS

INGEST_MATCH_LOGS = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count,"
    f" count(*) - count({name}) AS null_count,"
    f" sum({f'length({name})' if data_type == 'STRING' else name})::DOUBLE AS total FROM {table}"
    for table in EXPORTED_TABLES
    for name, data_type in map(str.split, SCHEMAS[table].split(","))
)

LOAD_MATCH_FILES = r"""
WITH lines AS (
    SELECT file_id, generate_subscripts(pieces, 1)::INT AS line_no, unnest(pieces) || ',' AS line
    FROM (SELECT file_id, string_split_regex(content, '\r?\n') AS pieces FROM match_files)
), split AS (
    SELECT *, CASE WHEN regexp_full_match(line, '(("([^"]|"")*"|[^",]*),)*') THEN [
               nullif(replace(regexp_replace(field, '^"|"$', '', 'g'), '""', '"'), '')
               FOR field IN regexp_extract_all(line, '("([^"]|"")*"|[^",]*),', 1)
           ] END AS fields
    FROM lines
), named AS (
    SELECT file_id, body.line_no, len(body.fields) = len(head.fields) AS well_shaped,
           body.fields[list_position(head.fields, 'match_id')] AS id,
           body.fields[list_position(head.fields, 'start_time')] AS started,
           body.fields[list_position(head.fields, 'duration')] AS lasted,
           body.fields[list_position(head.fields, 'game_mode')] AS played,
           lower(body.fields[list_position(head.fields, 'radiant_win')]) AS won
    FROM split AS body JOIN split AS head USING (file_id)
    WHERE head.line_no = 1 AND body.line_no > 1 AND body.line <> ','
)
SELECT file_id, line_no,
       CASE WHEN well_shaped IS NOT TRUE THEN 'bad_shape'
            WHEN won NOT IN ('true', 'false')
              OR list_bool_or([NOT regexp_full_match(x, '-?[0-9]+') OR try_cast(x AS BIGINT) IS NULL
                               FOR x IN [id, started] IF x IS NOT NULL])
              OR list_bool_or([NOT regexp_full_match(x, '-?[0-9]+') OR try_cast(x AS INT) IS NULL
                               FOR x IN [lasted, played] IF x IS NOT NULL]) THEN 'bad_value'
            WHEN id IS NULL THEN 'no_id'
            ELSE 'ok' END AS status,
       CASE status WHEN 'ok' THEN try_cast(id AS BIGINT) END AS match_id,
       CASE status WHEN 'ok' THEN try_cast(started AS BIGINT) END AS start_time,
       CASE status WHEN 'ok' THEN try_cast(lasted AS INT) END AS duration,
       CASE status WHEN 'ok' THEN try_cast(played AS INT) END AS game_mode,
       CASE status WHEN 'ok' THEN won = 'true' END AS radiant_win
FROM named
"""

_MERGED_VALUES = ",\n".join(
    f"coalesce(last(sent.{name} ORDER BY received_at, file_id, line_no)"
    f" FILTER (sent.{name} IS NOT NULL), any_value(kept.{name})) AS {name}"
    for name in ("start_time", "duration", "game_mode", "radiant_win")
)

UPSERT_MATCH_RESULTS = f"""
WITH sent AS (
    FROM ({LOAD_MATCH_FILES}) JOIN match_files USING (file_id) WHERE status = 'ok'
), merged AS (
    SELECT match_id, {_MERGED_VALUES}
    FROM match_results AS kept FULL JOIN sent USING (match_id)
    GROUP BY match_id
)
SELECT *, CASE WHEN match_id NOT IN (SELECT match_id FROM match_results) THEN 'inserted'
               WHEN match_id IN (SELECT match_id FROM (FROM merged EXCEPT FROM match_results))
               THEN 'updated'
               ELSE 'unchanged' END AS status
FROM merged
"""

PREPARE_PLAYERS = """
WITH seats AS (
    SELECT DISTINCT match_id, player_slot, coalesce(account_id, 0) AS account_id,
           nullif(coalesce(hero_id, 0), 24) - (coalesce(hero_id, 0) > 24)::INT AS hero_id,
           coalesce(kills, 0) AS kills, coalesce(deaths, 0) AS deaths,
           coalesce(assists, 0) AS assists,
           CASE WHEN NOT isnan(action_count) THEN action_count ELSE 0 END AS action_count
    FROM players
), chart AS (
    SELECT nullif(hero_id, 24) - (hero_id > 24)::INT AS hero_id, localized_name FROM heroes
)
SELECT match_id, player_slot, account_id, hero_id, localized_name,
       player_slot < 50 AS radiant_player, kills, deaths, assists, action_count
FROM seats LEFT JOIN chart USING (hero_id)
"""

SAVE_TIME_SLICE = "SELECT * FROM player_time WHERE times <= 600"

PREVIEW_PLAYERS = (
    "SELECT DISTINCT * FROM players ORDER BY match_id, player_slot LIMIT 10"
)
