"""SQL statements of the grid jobs, for DuckDB: regions by recursive label spreading (each cell collects
every label of its region, so this suits small grids only)."""

_REGIONS = """
RECURSIVE water AS (SELECT DISTINCT grid_id, r, c, weight FROM grid_cells WHERE weight > 0),
lab(grid_id, r, c, l) AS (
  SELECT grid_id, r, c, CAST(r AS BIGINT) * 2147483648 + c FROM water
  UNION
  SELECT w.grid_id, w.r, w.c, lab.l
  FROM lab JOIN water w ON w.grid_id = lab.grid_id AND abs(w.r - lab.r) + abs(w.c - lab.c) = 1
),
cell AS (SELECT grid_id, r, c, min(l) AS region FROM lab GROUP BY ALL),
regions AS (
  SELECT cell.grid_id, CAST(region // 2147483648 AS INTEGER) AS first_r, CAST(region % 2147483648 AS INTEGER) AS first_c,
         count(*) AS n_cells, CAST(sum(w.weight) AS BIGINT) AS total
  FROM cell JOIN water w USING (grid_id, r, c)
  GROUP BY ALL
)
"""

GRID_REGIONS_SQL = "WITH" + _REGIONS + "SELECT * FROM regions"

GRID_CAPACITY_SQL = "WITH" + _REGIONS + """
SELECT g.grid_id, CAST(coalesce(max(total), 0) AS BIGINT) AS max_total
FROM (SELECT DISTINCT grid_id FROM grid_cells) g LEFT JOIN regions USING (grid_id)
GROUP BY g.grid_id
"""
