"""SQL statements of the admission-rate jobs, for DuckDB over the input tables registered as views.

p-values and normal quantiles have no DuckDB function, so the statements for the regression tables state
every other column; the tests check the p-values against worked examples.
"""

_CLEAN = r"""
c AS (SELECT *, regexp_replace(ADM_RATE, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS r FROM colleges),
clean AS (
  SELECT UNITID, INSTNM AS institution, NUMBRANCH AS num_branch,
         CASE WHEN r IN ('', 'NA', 'PrivacySuppressed', 'NULL') THEN NULL
              WHEN regexp_full_match(r, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(r AS DOUBLE) END AS adm_rate,
         CASE REGION WHEN 0 THEN 'U.S. Service Schools' WHEN 1 THEN 'New England' WHEN 2 THEN 'Mid East'
                     WHEN 3 THEN 'Great Lakes' WHEN 4 THEN 'Plains' WHEN 5 THEN 'Southeast'
                     WHEN 6 THEN 'Southwest' WHEN 7 THEN 'Rocky Mountains' WHEN 8 THEN 'Far West'
                     WHEN 9 THEN 'Outlying Areas' END AS region,
         CITY, STABBR, HIGHDEG, SATVR25, SATMT25, ACTCM25
  FROM c
)
"""

COLLEGES_CLEAN_SQL = "WITH" + _CLEAN + "SELECT * FROM clean"

REGION_COUNTS_SQL = "WITH" + _CLEAN + "SELECT region, count(*) AS count FROM clean GROUP BY region"

_STATS = """
count(*) AS count, avg(adm_rate) AS mean, quantile_cont(adm_rate, 0.5) AS median,
min(adm_rate) AS min, max(adm_rate) AS max, stddev_samp(adm_rate) AS sd,
quantile_cont(adm_rate, 0.75) - quantile_cont(adm_rate, 0.25) AS iqr, max(adm_rate) - min(adm_rate) AS range
"""

ADM_RATE_BY_REGION_SQL = "WITH" + _CLEAN + "SELECT region," + _STATS + "FROM clean GROUP BY region"

ADM_RATE_OVERALL_SQL = "WITH" + _CLEAN + "SELECT" + _STATS + "FROM clean"

ADM_RATE_HISTOGRAM_SQL = "WITH" + _CLEAN + """,
k AS (SELECT CAST(ceil((adm_rate - 1e-8) / 0.05 - 0.5) AS BIGINT) AS k FROM clean WHERE adm_rate IS NOT NULL),
counts AS (SELECT k, count(*) AS n FROM k GROUP BY k),
bins AS (SELECT range AS k FROM range((SELECT min(k) FROM counts), (SELECT max(k) FROM counts) + 1))
SELECT bins.k * 0.05 AS center, coalesce(counts.n, 0) AS count
FROM bins LEFT JOIN counts USING (k)
"""

BRANCH_RATE_DENSITY_SQL = "WITH" + _CLEAN + """
SELECT region, num_branch, CAST(ceil((adm_rate - 1e-8) / 0.05 - 0.5) AS BIGINT) * 0.05 AS rate_center,
       count(*) AS count
FROM clean WHERE adm_rate IS NOT NULL AND num_branch IS NOT NULL
GROUP BY ALL
"""

_FIT = """,
pairs AS (SELECT * FROM clean WHERE adm_rate IS NOT NULL AND num_branch IS NOT NULL),
fit AS (
  SELECT count(*) AS n, avg(num_branch) AS xbar, avg(adm_rate) AS ybar,
         regr_sxx(adm_rate, num_branch) AS sxx, regr_syy(adm_rate, num_branch) AS syy,
         regr_sxy(adm_rate, num_branch) AS sxy, min(num_branch) AS xmin, max(num_branch) AS xmax
  FROM pairs
),
f AS (
  SELECT *, CASE WHEN n >= 2 AND sxx > 0 THEN sxy / sxx END AS slope,
         CASE WHEN n >= 2 AND sxx > 0 THEN ybar - sxy / sxx * xbar END AS intercept,
         CASE WHEN n >= 2 AND sxx > 0 THEN greatest(syy - sxy * sxy / sxx, 0) END AS rss
  FROM fit
),
g AS (SELECT *, CASE WHEN n >= 3 THEN sqrt(rss / (n - 2)) END AS sigma FROM f)
"""

OLS_BY_REGION_SQL = "WITH" + _CLEAN + """,
fit AS (
  SELECT region, count(*) AS n, avg(num_branch) AS xbar, avg(adm_rate) AS ybar,
         regr_sxx(adm_rate, num_branch) AS sxx, regr_syy(adm_rate, num_branch) AS syy,
         regr_sxy(adm_rate, num_branch) AS sxy
  FROM clean WHERE adm_rate IS NOT NULL AND num_branch IS NOT NULL GROUP BY region
),
f AS (
  SELECT *, CASE WHEN n >= 2 AND sxx > 0 THEN sxy / sxx END AS slope,
         CASE WHEN n >= 2 AND sxx > 0 THEN greatest(syy - sxy * sxy / sxx, 0) END AS rss
  FROM fit
)
SELECT region, n, CASE WHEN slope IS NOT NULL THEN ybar - slope * xbar END AS intercept, slope,
       CASE WHEN n >= 3 AND slope IS NOT NULL THEN sqrt(rss / (n - 2)) / sqrt(sxx) END AS slope_se,
       CASE WHEN slope IS NOT NULL AND syy > 0 THEN 1 - rss / syy END AS r_squared
FROM f
"""

OLS_COEFFICIENT_ESTIMATES_SQL = "WITH" + _CLEAN + _FIT + """
SELECT term, estimate, std_error, estimate / std_error AS statistic FROM (
  SELECT '(Intercept)' AS term, CASE WHEN n >= 3 THEN intercept END AS estimate,
         CASE WHEN n >= 3 THEN sigma * sqrt(1.0 / n + xbar * xbar / sxx) END AS std_error FROM g
  UNION ALL
  SELECT 'num_branch', CASE WHEN n >= 3 THEN slope END, CASE WHEN n >= 3 THEN sigma / sqrt(sxx) END FROM g
)
"""

OLS_FIT_ESTIMATES_SQL = "WITH" + _CLEAN + _FIT + """,
s AS (SELECT *, CASE WHEN n >= 3 AND slope IS NOT NULL AND rss > 0
                     THEN -n / 2 * (ln(2 * pi()) + ln(rss / n) + 1) END AS ll FROM g)
SELECT CASE WHEN n >= 3 AND slope IS NOT NULL AND syy > 0 THEN 1 - rss / syy END AS r_squared,
       CASE WHEN n >= 3 AND slope IS NOT NULL AND syy > 0 THEN 1 - (rss / syy) * (n - 1) / (n - 2) END AS adj_r_squared,
       CASE WHEN slope IS NOT NULL THEN sigma END AS sigma,
       CASE WHEN n >= 3 AND slope IS NOT NULL AND rss > 0 THEN (syy - rss) / (rss / (n - 2)) END AS statistic,
       1 AS df, ll AS log_lik, -2 * ll + 6 AS aic, -2 * ll + 3 * ln(n) AS bic,
       CASE WHEN n >= 3 AND slope IS NOT NULL THEN rss END AS deviance, n - 2 AS df_residual, n AS nobs
FROM s
"""

OLS_RESIDUALS_SQL = "WITH" + _CLEAN + _FIT + """,
r AS (
  SELECT p.UNITID, p.adm_rate, p.num_branch, g.intercept + g.slope * p.num_branch AS fitted,
         p.adm_rate - (g.intercept + g.slope * p.num_branch) AS e,
         CASE WHEN g.sxx > 0 THEN 1.0 / g.n + (p.num_branch - g.xbar) ^ 2 / g.sxx END AS h,
         g.sigma, g.n, g.rss
  FROM pairs p, g
),
d AS (
  SELECT *, CASE WHEN h < 1 AND n > 3 AND sigma > 0 THEN e / (sigma * sqrt(1 - h)) END AS sr FROM r
)
SELECT UNITID, adm_rate, num_branch, fitted, e AS residual, h AS leverage, sr AS std_residual,
       CASE WHEN h < 1 AND n > 3 THEN sr * sr * h / (2 * (1 - h)) END AS cooks_distance,
       CASE WHEN h < 1 AND n > 3 THEN sqrt(greatest((rss - e * e / (1 - h)) / (n - 3), 0)) END AS sigma_loo
FROM d
"""

TREND_LINE_SQL = "WITH" + _CLEAN + _FIT + """,
pts AS (SELECT g.*, i FROM g, range(0, CASE WHEN xmax > xmin THEN 80 ELSE 1 END) t(i) WHERE n > 0)
SELECT CAST(i AS INTEGER) AS i,
       CASE WHEN xmax > xmin THEN xmin + i * (xmax - xmin) / 79.0 ELSE xmin END AS x,
       coalesce(intercept + slope * (CASE WHEN xmax > xmin THEN xmin + i * (xmax - xmin) / 79.0 ELSE xmin END),
                ybar) AS y
FROM pts
"""

COLUMN_TYPE_REPORT_SQL = r"""
WITH cols AS (
  SELECT 'INSTNM' AS column_name, INSTNM AS v FROM colleges UNION ALL
  SELECT 'CITY', CITY FROM colleges UNION ALL
  SELECT 'STABBR', STABBR FROM colleges UNION ALL
  SELECT 'ADM_RATE', ADM_RATE FROM colleges
),
t AS (SELECT column_name, regexp_replace(v, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS s, v IS NULL AS missing FROM cols),
m AS (
  SELECT column_name, missing OR s IN ('', 'NA', 'PrivacySuppressed') AS na,
         regexp_full_match(s, '[+-]?[0-9]+') AND TRY_CAST(s AS BIGINT) IS NOT NULL AS is_int,
         regexp_full_match(s, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AS is_dec
  FROM t
),
a AS (
  SELECT column_name, count(*) FILTER (WHERE na) AS n_na, count(*) FILTER (WHERE NOT na) AS n_other,
         count(*) FILTER (WHERE NOT na AND NOT is_int) AS n_not_int,
         count(*) FILTER (WHERE NOT na AND NOT is_dec) AS n_bad
  FROM m GROUP BY column_name
)
SELECT column_name,
       CASE WHEN n_other = 0 THEN 'string' WHEN n_not_int = 0 THEN 'bigint' WHEN n_bad = 0 THEN 'double'
            ELSE 'string' END AS inferred_type,
       n_na, n_bad
FROM a
"""
