"""SQL statements of the matchup jobs whose results SQL can state exactly.

Written for DuckDB over the input tables registered as views under their table names; the tests compare
each job with its statement.
"""

_PLAYS_WITH_EPA = """
p AS (SELECT *, CASE WHEN isnan(epa) THEN NULL ELSE epa END AS e FROM plays)
"""

OFFENSE_METRICS_SQL = "WITH" + _PLAYS_WITH_EPA + """
SELECT season, posteam AS team, week,
       avg(e) AS off_epa,
       avg(CASE WHEN pass = 1 THEN e END) AS off_pass_epa,
       avg(CASE WHEN rush = 1 THEN e END) AS off_rush_epa,
       avg(success) AS off_success_rate,
       avg(CASE WHEN e > 0.5 THEN 1 ELSE 0 END) AS off_explosive_rate,
       avg(third_down_converted) AS off_third_down_conv,
       avg(CASE WHEN yardline_100 <= 20 THEN e END) AS off_red_zone_epa
FROM p
WHERE e IS NOT NULL AND posteam IS NOT NULL
GROUP BY season, posteam, week
"""

DEFENSE_METRICS_SQL = "WITH" + _PLAYS_WITH_EPA + """
SELECT season, defteam AS team, week,
       avg(e) AS def_epa,
       avg(CASE WHEN pass = 1 THEN e END) AS def_pass_epa,
       avg(CASE WHEN rush = 1 THEN e END) AS def_rush_epa,
       avg(success) AS def_success_rate,
       avg(CAST((qb_hit = 1) OR (sack = 1) AS INTEGER)) AS def_pressure_rate,
       1 - avg(third_down_converted) AS def_third_down_stop
FROM p
WHERE e IS NOT NULL AND defteam IS NOT NULL
GROUP BY season, defteam, week
"""

TEAM_FORM_SQL = f"""
WITH off AS ({OFFENSE_METRICS_SQL}),
def AS ({DEFENSE_METRICS_SQL}),
off_r AS (
  SELECT *,
    CASE WHEN count(off_epa) OVER w = 4 THEN avg(off_epa) OVER w END AS off_epa_roll,
    CASE WHEN count(off_pass_epa) OVER w = 4 THEN avg(off_pass_epa) OVER w END AS off_pass_epa_roll,
    CASE WHEN count(off_rush_epa) OVER w = 4 THEN avg(off_rush_epa) OVER w END AS off_rush_epa_roll,
    CASE WHEN count(off_success_rate) OVER w = 4 THEN avg(off_success_rate) OVER w END AS off_success_roll,
    CASE WHEN count(off_explosive_rate) OVER w = 4 THEN avg(off_explosive_rate) OVER w END AS off_explosive_roll,
    CASE WHEN count(off_third_down_conv) OVER w = 4 THEN avg(off_third_down_conv) OVER w END AS off_third_down_roll,
    CASE WHEN count(off_red_zone_epa) OVER w = 4 THEN avg(off_red_zone_epa) OVER w END AS off_rz_epa_roll
  FROM off
  WINDOW w AS (PARTITION BY team, season ORDER BY week ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
),
def_r AS (
  SELECT *,
    CASE WHEN count(def_epa) OVER w = 4 THEN avg(def_epa) OVER w END AS def_epa_roll,
    CASE WHEN count(def_pass_epa) OVER w = 4 THEN avg(def_pass_epa) OVER w END AS def_pass_epa_roll,
    CASE WHEN count(def_rush_epa) OVER w = 4 THEN avg(def_rush_epa) OVER w END AS def_rush_epa_roll,
    CASE WHEN count(def_success_rate) OVER w = 4 THEN avg(def_success_rate) OVER w END AS def_success_roll,
    CASE WHEN count(def_pressure_rate) OVER w = 4 THEN avg(def_pressure_rate) OVER w END AS def_pressure_roll,
    CASE WHEN count(def_third_down_stop) OVER w = 4 THEN avg(def_third_down_stop) OVER w END AS def_third_stop_roll
  FROM def
  WINDOW w AS (PARTITION BY team, season ORDER BY week ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
)
SELECT coalesce(o.team, d.team) AS team, coalesce(o.season, d.season) AS season,
       coalesce(o.week, d.week) AS week,
       o.off_epa, o.off_pass_epa, o.off_rush_epa, o.off_success_rate, o.off_explosive_rate,
       o.off_third_down_conv, o.off_red_zone_epa,
       o.off_epa_roll, o.off_pass_epa_roll, o.off_rush_epa_roll, o.off_success_roll, o.off_explosive_roll,
       o.off_third_down_roll, o.off_rz_epa_roll,
       d.def_epa, d.def_pass_epa, d.def_rush_epa, d.def_success_rate, d.def_pressure_rate, d.def_third_down_stop,
       d.def_epa_roll, d.def_pass_epa_roll, d.def_rush_epa_roll, d.def_success_roll, d.def_pressure_roll,
       d.def_third_stop_roll
FROM off_r o FULL OUTER JOIN def_r d ON o.team = d.team AND o.season = d.season AND o.week = d.week
"""

PLAYS_INGEST_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY game_id, play_id ORDER BY ingested_at DESC) AS rn FROM plays
) WHERE rn = 1
"""

SEASON_PLAYS_SCAN_SQL = "SELECT * FROM plays WHERE season IN (2024, 2025)"

GAME_OUTCOME_LABELS_SQL = """
SELECT season, week, game_id, home_team, away_team, home_score, away_score, spread_line, total_line,
       CAST(home_score > away_score AS INTEGER) AS result
FROM games
WHERE game_type = 'REG' AND season BETWEEN 2016 AND 2024 AND home_score IS NOT NULL AND away_score IS NOT NULL
"""

NEXT_WEEK_GAMES_SQL = """
WITH reg AS (SELECT * FROM games WHERE season = 2025 AND game_type = 'REG'),
wk AS (SELECT coalesce(max(CASE WHEN home_score IS NOT NULL AND away_score IS NOT NULL THEN week END), 0) + 1 AS w
       FROM reg)
SELECT season, week, game_id, home_team, away_team, gameday, gametime, spread_line
FROM reg, wk WHERE reg.week = wk.w
"""

GAME_CALENDAR_SQL = """
SELECT game_id, gameday, year(gameday) AS year, month(gameday) AS month, day(gameday) AS day,
       CAST(gameday + INTERVAL 1 DAY AS DATE) AS shifted,
       date_diff('day', DATE '2025-12-01', gameday) AS days_from_today,
       CASE WHEN gameday IS NOT NULL THEN
         CAST(month(gameday) AS VARCHAR) || '/' || CAST(day(gameday) AS VARCHAR) || '/' || CAST(year(gameday) AS VARCHAR)
       END AS label
FROM games
"""

INJURIES_OPTIONAL_LOAD_SQL = "SELECT week, team, injury_impact, season FROM injuries"

INJURY_ADJUSTED_GAMES_SQL = """
WITH inj AS (SELECT season, week, team, max(injury_impact) AS impact FROM injuries GROUP BY ALL)
SELECT g.game_id, g.season, g.week, g.home_team, g.away_team,
       coalesce(h.impact, 0.0) AS home_injury, coalesce(a.impact, 0.0) AS away_injury
FROM games g
LEFT JOIN inj h ON h.season = g.season AND h.week = g.week AND h.team = g.home_team
LEFT JOIN inj a ON a.season = g.season AND a.week = g.week AND a.team = g.away_team
WHERE g.game_type = 'REG'
"""

_ROLLS = [
    "off_epa_roll", "off_pass_epa_roll", "off_rush_epa_roll", "off_success_roll", "off_explosive_roll",
    "off_third_down_roll", "off_rz_epa_roll", "def_epa_roll", "def_pass_epa_roll", "def_rush_epa_roll",
    "def_success_roll", "def_pressure_roll", "def_third_stop_roll",
]
_HOME = ", ".join(f"h.{c} AS home_{c}" for c in _ROLLS)
_AWAY = ", ".join(f"a.{c} AS away_{c}" for c in _ROLLS)

GAME_FEATURES_SAME_WEEK_SQL = f"""
WITH panel AS ({TEAM_FORM_SQL}), labels AS ({GAME_OUTCOME_LABELS_SQL})
SELECT g.game_id, g.season, g.week, g.home_team, g.away_team, g.result, {_HOME}, {_AWAY}
FROM labels g
LEFT JOIN panel h ON h.season = g.season AND h.week = g.week AND h.team = g.home_team
LEFT JOIN panel a ON a.season = g.season AND a.week = g.week AND a.team = g.away_team
"""

GAME_FEATURES_AS_OF_SQL = f"""
WITH panel AS ({TEAM_FORM_SQL}),
reg AS (SELECT * FROM games WHERE game_type = 'REG'),
hw AS (SELECT g.game_id, max(p.week) AS wk FROM reg g JOIN panel p
       ON p.team = g.home_team AND p.season = g.season AND p.week < g.week GROUP BY g.game_id),
aw AS (SELECT g.game_id, max(p.week) AS wk FROM reg g JOIN panel p
       ON p.team = g.away_team AND p.season = g.season AND p.week < g.week GROUP BY g.game_id)
SELECT g.game_id, g.season, g.week, g.home_team, g.away_team, {_HOME}, {_AWAY}
FROM reg g
LEFT JOIN hw ON hw.game_id = g.game_id
LEFT JOIN panel h ON h.team = g.home_team AND h.season = g.season AND h.week = hw.wk
LEFT JOIN aw ON aw.game_id = g.game_id
LEFT JOIN panel a ON a.team = g.away_team AND a.season = g.season AND a.week = aw.wk
"""

_FEATURES = ", ".join([f"s.home_{c}" for c in _ROLLS] + [f"s.away_{c}" for c in _ROLLS]
                      + ["i.home_injury", "i.away_injury"])

MATCHUP_TRAINING_FRAME_SQL = f"""
WITH s AS ({GAME_FEATURES_SAME_WEEK_SQL}), i AS ({INJURY_ADJUSTED_GAMES_SQL}),
j AS (SELECT s.game_id, s.season, s.week, s.result,
             list_value({_FEATURES})::DOUBLE[] AS features
      FROM s JOIN i ON s.game_id = i.game_id)
SELECT * FROM j WHERE list_count(list_filter(features, lambda x: x IS NOT NULL AND NOT isnan(x))) = 28
"""

PLAY_FEED_AUDIT_SQL = """
WITH f AS (
  SELECT p.game_id, count(*) AS feed_rows, count(DISTINCT play_id) AS plays, max(ingested_at) AS last_received,
         count(*) FILTER (p.season <> g.season OR p.week <> g.week OR posteam NOT IN (home_team, away_team)
                          OR defteam NOT IN (home_team, away_team)) AS misfiled
  FROM plays p LEFT JOIN games g ON p.game_id = g.game_id GROUP BY p.game_id
),
v AS (SELECT game_id, count(*) AS versions FROM (SELECT DISTINCT * FROM plays) GROUP BY game_id)
SELECT coalesce(f.game_id, g.game_id) AS game_id, g.game_id IS NOT NULL AS in_schedule,
       g.game_id IS NOT NULL AND home_score IS NOT NULL AND away_score IS NOT NULL AS finished,
       coalesce(feed_rows, 0) AS feed_rows, coalesce(plays, 0) AS plays, coalesce(feed_rows - versions, 0) AS resends,
       coalesce(versions - plays, 0) AS corrections,
       CASE WHEN g.game_id IS NOT NULL THEN coalesce(misfiled, 0) END AS misfiled, last_received
FROM f JOIN v USING (game_id) FULL JOIN games g ON f.game_id = g.game_id
"""
