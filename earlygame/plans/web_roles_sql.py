"""DuckDB SQL equivalents of the crawled role jobs in `web_roles`.

SQL cannot parse HTML, so these queries need two extra input tables: parsed_links (fetch_id,
link_no, link) and parsed_roles (fetch_id, url, role_no, role).
"""

from earlygame.game import IGNORED_PAGE_ROLES
from earlygame.plans.team_roles_sql import PLAYER_SLOTS

HERO_NAMES = r"""
SELECT hero_id, (row_number() OVER (ORDER BY hero_id) - 1)::INT AS hero_rank,
       coalesce(array_to_string(regexp_extract_all(localized_name, '[^\t-\r ]+'), '_'), '') AS name
FROM heroes
"""

COLLECT_HERO_ROLES = f"""
WITH links AS (
    SELECT DISTINCT link, string_split(link, '/')[-2] AS slug FROM parsed_links
), first_fetches AS (
    SELECT url AS link, fetch_id, string_agg(role, '|' ORDER BY role_no) AS roles
    FROM parsed_roles
    GROUP BY url, fetch_id
    QUALIFY fetch_id = min(fetch_id) OVER (PARTITION BY url)
)
SELECT link, slug,
       (SELECT max(hero_id) FROM ({HERO_NAMES}) WHERE replace(name, '''', '') = slug) AS hero_id,
       fetch_id, roles
FROM links LEFT JOIN first_fetches USING (link)
"""

ROLE_MATRIX = f"""
WITH listed AS (
    SELECT DISTINCT hero_id, role, 1 AS has_role
    FROM ({COLLECT_HERO_ROLES}) JOIN parsed_roles USING (fetch_id)
    WHERE role NOT IN {IGNORED_PAGE_ROLES}
), vocabulary AS (
    SELECT role, (row_number() OVER (ORDER BY role) - 1)::INT AS role_ord FROM listed GROUP BY role
)
SELECT hero_id, role, role_ord, coalesce(has_role, 0) AS has_role
FROM (FROM heroes, vocabulary) LEFT JOIN listed USING (hero_id, role)
"""

ROLE_COMPOSITION_BINARY = f"""
WITH matrix AS ({ROLE_MATRIX}), counts AS (
    SELECT match_id, side, role, sum(has_role) AS role_count
    FROM ({PLAYER_SLOTS}) JOIN matrix USING (hero_id)
    GROUP BY ALL
), cells AS (
    FROM (SELECT DISTINCT match_id, unnest(['radiant', 'dire']) AS side FROM players),
         (SELECT DISTINCT role FROM matrix)
)
SELECT match_id, side, role, coalesce(role_count, 0)::BIGINT AS role_count
FROM cells LEFT JOIN counts USING (match_id, side, role)
"""

SUPPORT_PER_CARRY = f"""
SELECT match_id,
       coalesce(sum(role_count) FILTER (side = 'radiant' AND role = 'Support'), 0)::DOUBLE
           / (coalesce(sum(role_count) FILTER (side = 'radiant' AND role = 'Carry'), 0) + 1e-2)
           AS carry_support_radiant,
       coalesce(sum(role_count) FILTER (side = 'dire' AND role = 'Support'), 0)::DOUBLE
           / (coalesce(sum(role_count) FILTER (side = 'dire' AND role = 'Carry'), 0) + 1e-2)
           AS carry_support_dire
FROM (SELECT DISTINCT match_id FROM players) LEFT JOIN ({ROLE_COMPOSITION_BINARY}) USING (match_id)
GROUP BY match_id
"""
