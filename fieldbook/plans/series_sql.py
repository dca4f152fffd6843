"""SQL statements of the series jobs, for DuckDB over the input tables registered as views."""

SERIES_PARSE_SQL = r"""
WITH t AS (
  SELECT update_id, label,
         list_filter(list_transform(string_split(raw, ','),
                                    lambda x: regexp_replace(x, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')),
                     lambda x: length(x) > 0) AS toks
  FROM series_updates
),
v AS (
  SELECT *, len(list_filter(toks, lambda x: NOT regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))) > 0 AS bad,
         len(toks) = 0 AS empty
  FROM t
)
SELECT update_id, label, NOT bad AND NOT empty AS accepted,
       CASE WHEN NOT bad AND NOT empty THEN list_transform(toks, lambda x: CAST(x AS DOUBLE)) END AS "values",
       CASE WHEN bad THEN 'invalid token' WHEN empty THEN 'no values' END AS reason
FROM v
"""

SERIES_STATS_SQL = """
WITH v AS (SELECT label, list_filter("values", lambda x: x IS NOT NULL) AS v FROM series_base)
SELECT label, CAST(len(v) AS INTEGER) AS n, coalesce(list_sum(v), 0.0) AS total,
       CASE WHEN len(v) > 0 THEN list_sum(v) / len(v) END AS mean,
       CAST(list_aggregate(v, 'median') AS DOUBLE) AS median
FROM v
"""

SERIES_UPDATE_INGEST_SQL = f"""
WITH parsed AS ({SERIES_PARSE_SQL}),
u AS (SELECT p.*, s.submitted_at FROM parsed p JOIN series_updates s USING (update_id)),
latest AS (
  SELECT label, arg_max(update_id, (submitted_at, update_id)) AS new_id,
         arg_max("values", (submitted_at, update_id)) AS new_values
  FROM u WHERE accepted AND label IN (SELECT label FROM series_base) GROUP BY label
)
SELECT b.label, coalesce(l.new_values, b."values") AS "values", b.unit, l.new_id AS update_id
FROM series_base b LEFT JOIN latest l USING (label)
"""

SERIES_SORTED_SQL = """
WITH v AS (SELECT label, unit, list_filter("values", lambda x: x IS NOT NULL) AS v FROM series_base)
SELECT label, unit, list_sort(v) AS ascending, list_reverse_sort(v) AS descending
FROM v
"""
