"""SQL statements of the nearest-office jobs, for DuckDB over the input tables registered as views."""

_HAVERSINE = """
3958.8 * 2 * atan2(sqrt(least(greatest(a, 0), 1)), sqrt(1 - least(greatest(a, 0), 1)))
"""

_A = """
pow(sin(radians(s.lat - r.lat) / 2), 2)
  + cos(radians(r.lat)) * cos(radians(s.lat)) * pow(sin(radians(s.lon - r.lon) / 2), 2) AS a
"""


def _nearest(sites: str, order: str) -> str:
    return f"""
r AS (SELECT id, employee_name, market_office, lat, lon, manager, cost_center FROM roster),
located AS (SELECT * FROM r WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)),
s AS ({sites}),
pairs AS (SELECT r.*, s.site_name, s.{order} AS site_rank, {_A} FROM located r, s),
ranked AS (
  SELECT *, {_HAVERSINE} AS d,
         row_number() OVER (PARTITION BY id ORDER BY {_HAVERSINE}, site_rank) AS rn
  FROM pairs
),
nearest AS (
  SELECT id, employee_name, market_office, lat, lon, manager, cost_center,
         site_name AS closest_office, d AS distance_miles
  FROM ranked WHERE rn = 1
  UNION ALL
  SELECT *, CAST(NULL AS VARCHAR), CAST(NULL AS DOUBLE) FROM r WHERE id NOT IN (SELECT id FROM located)
)
"""


ROSTER_SITES_SQL = """
SELECT market_office AS site_name, lat, lon, min(id) AS first_id
FROM roster
WHERE market_office IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)
GROUP BY market_office, lat, lon
"""

MISSING_COORDINATES_SQL = """
SELECT id, employee_name, market_office, lat, lon, manager, cost_center FROM roster
WHERE lat IS NULL OR lon IS NULL OR isnan(lat) OR isnan(lon)
"""

_OFFICE_NEAREST = "WITH" + _nearest(
    "SELECT site_name, lat, lon, site_order FROM offices WHERE lat IS NOT NULL AND lon IS NOT NULL", "site_order"
)

NEAREST_OFFICE_SQL = _OFFICE_NEAREST + "SELECT * FROM nearest"

DISTANCE_BY_OFFICE_SQL = _OFFICE_NEAREST + """
SELECT closest_office, avg(distance_miles) AS mean_distance, count(distance_miles) AS n
FROM nearest WHERE closest_office IS NOT NULL GROUP BY closest_office
"""

DISTANCE_BY_DIMENSION_SQL = _OFFICE_NEAREST + """
SELECT 'manager' AS dimension, manager AS value, closest_office, avg(distance_miles) AS mean_distance
FROM nearest WHERE manager IS NOT NULL AND closest_office IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'cost_center', cost_center, closest_office, avg(distance_miles)
FROM nearest WHERE cost_center IS NOT NULL AND closest_office IS NOT NULL GROUP BY ALL
"""

PROXIMITY_REPORT_SQL = "WITH" + _nearest(ROSTER_SITES_SQL, "first_id") + "SELECT * FROM nearest"

LISTED_OFFICE_AUDIT_SQL = _OFFICE_NEAREST + """,
same AS (
  SELECT p.id, min(""" + _HAVERSINE + """) AS listed_miles
  FROM pairs p
  WHERE lower(regexp_replace(p.site_name, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g'))
      = lower(regexp_replace(p.market_office, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g'))
  GROUP BY p.id
)
SELECT n.id, market_office, listed_miles, closest_office, distance_miles AS closest_miles,
       listed_miles <= distance_miles + 0.001 AS is_closest
FROM nearest n LEFT JOIN same USING (id) WHERE market_office IS NOT NULL AND distance_miles IS NOT NULL
"""
