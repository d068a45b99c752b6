"""DuckDB reference queries for the corpus jobs that can be expressed in plain SQL."""


def _assignment_cte(step: int) -> str:
    return f"""
assigned_{step} AS MATERIALIZED (
    SELECT vec_id, cluster, sum((value - centre) * (value - centre))::BIGINT AS distance
    FROM cells JOIN centroids_{step} USING (place)
    GROUP BY vec_id, cluster
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)"""


def _iteration_ctes(step: int) -> str:
    return f"""{_assignment_cte(step)},
centroids_{step + 1} AS MATERIALIZED (
    SELECT cluster, place, coalesce((total - (total % n + n) % n) // n, centre)::BIGINT AS centre
    FROM centroids_{step} LEFT JOIN (
        SELECT cluster, place, sum(value) AS total, count(*) AS n
        FROM assigned_{step} JOIN cells USING (vec_id)
        GROUP BY ALL
    ) USING (cluster, place)
)"""


CENTROID_CLUSTERS = f"""
WITH kept AS (
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
),
cells AS MATERIALIZED (
    SELECT vec_id, generate_subscripts(embedding, 1) AS place,
           floor(1024 * unnest(embedding)::DOUBLE)::BIGINT AS value
    FROM kept
),
centroids_0 AS MATERIALIZED (
    SELECT cluster, place, value AS centre
    FROM cells JOIN (
        SELECT vec_id, (row_number() OVER (ORDER BY sha256('3:' || vec_id)) - 1)::INT AS cluster
        FROM kept
    ) USING (vec_id)
    WHERE cluster < 8
),
{",".join(map(_iteration_ctes, range(10)))},
{_assignment_cte(10)}
SELECT vec_id, cluster, distance,
       (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia,
       centroid_sha256
FROM assigned_10 JOIN (
    SELECT cluster, sha256(string_agg(centre, ',' ORDER BY place)) AS centroid_sha256
    FROM centroids_10
    GROUP BY cluster
) USING (cluster)
"""
