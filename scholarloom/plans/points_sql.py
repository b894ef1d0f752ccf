"""DuckDB SQL for the reports on points assigned to the saved cluster centres."""

from scholarloom.plans.common_sql import ASSIGNED_POINTS_CTE

SCATTER_POINTS = f"""
WITH {ASSIGNED_POINTS_CTE}
SELECT 'point' AS kind, point_id AS id, x, y, centre_id FROM assigned
UNION ALL SELECT 'centre', centre_id, centre[1], centre[2], centre_id FROM saved_centres
"""

SCATTER_DENSITY_GRID = f"""
WITH {ASSIGNED_POINTS_CTE}
SELECT cell_x, cell_y, sum(n)::BIGINT AS points, first(centre_id ORDER BY n DESC, centre_id) AS top_centre_id,
    max(n) AS top_points
FROM (
    SELECT floor(16 * x)::BIGINT AS cell_x, floor(16 * y)::BIGINT AS cell_y, centre_id, count(*) AS n
    FROM assigned GROUP BY ALL)
GROUP BY ALL
"""

CLUSTER_EXTREMES = f"""
WITH {ASSIGNED_POINTS_CTE}
SELECT centre_id, side, row_number() OVER (
    PARTITION BY centre_id, side ORDER BY CASE side WHEN 'nearest' THEN distance ELSE -distance END, point_id)::INT
    AS place, point_id, distance
FROM (SELECT *, unnest(['nearest', 'farthest']) AS side FROM assigned) QUALIFY place <= 20
"""

# Computes the silhouette directly from all pairwise distances, so it is only suitable for small tables.
CLUSTER_SILHOUETTE = f"""
WITH {ASSIGNED_POINTS_CTE},
spans AS (
    SELECT p.point_id, p.centre_id, q.centre_id AS other,
        avg((p.x - q.x) ** 2 + (p.y - q.y) ** 2 + (p.z - q.z) ** 2) AS span
    FROM assigned p JOIN assigned q ON p.point_id != q.point_id GROUP BY ALL),
sides AS (
    SELECT point_id, min(span) FILTER (other = centre_id) AS a, min(span) FILTER (other != centre_id) AS b
    FROM spans GROUP BY point_id),
judged AS (
    SELECT centre_id, CASE WHEN b IS NOT NULL THEN IF(a != b, (b - a) / greatest(a, b), 0) END AS value
    FROM assigned LEFT JOIN sides USING (point_id))
SELECT centre_id, count(*) AS points, avg(value) AS silhouette, (SELECT avg(value) FROM judged) AS overall
FROM judged GROUP BY centre_id
"""
