"""Matchup prediction: play-by-play feed -> weekly team metrics -> rolling form -> game features.

The play feed is aggregated once per (side, season, team, week); rolling form is a rows-based window per
(team, season); game features attach each team's form to the games in which it plays, either from the same
week (as the original training frame did) or strictly before the game (an as-of lookup, with no leakage).
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldbook.functions.numbers import nan_to_null
from fieldbook.operators.rolling import rolling_means
from fieldbook.session import job_table
from fieldbook.sources.files import optional_source, partition_scan, publish
from fieldbook.sources.tables import SCHEMAS, read_table, table_path

# Offense metric columns, in panel order.
OFFENSE_COLUMNS = [
    "off_epa",
    "off_pass_epa",
    "off_rush_epa",
    "off_success_rate",
    "off_explosive_rate",
    "off_third_down_conv",
    "off_red_zone_epa",
]
# Defense metric columns, in panel order.
DEFENSE_COLUMNS = [
    "def_epa",
    "def_pass_epa",
    "def_rush_epa",
    "def_success_rate",
    "def_pressure_rate",
    "def_third_down_stop",
]
# Rolling form columns and the weekly metric each one averages, in panel order.
OFFENSE_ROLLS = {
    "off_epa_roll": "off_epa",
    "off_pass_epa_roll": "off_pass_epa",
    "off_rush_epa_roll": "off_rush_epa",
    "off_success_roll": "off_success_rate",
    "off_explosive_roll": "off_explosive_rate",
    "off_third_down_roll": "off_third_down_conv",
    "off_rz_epa_roll": "off_red_zone_epa",
}
DEFENSE_ROLLS = {
    "def_epa_roll": "def_epa",
    "def_pass_epa_roll": "def_pass_epa",
    "def_rush_epa_roll": "def_rush_epa",
    "def_success_roll": "def_success_rate",
    "def_pressure_roll": "def_pressure_rate",
    "def_third_stop_roll": "def_third_down_stop",
}
ROLL_COLUMNS = list(OFFENSE_ROLLS) + list(DEFENSE_ROLLS)
PANEL_COLUMNS = (
    ["team", "season", "week"] + OFFENSE_COLUMNS + list(OFFENSE_ROLLS) + DEFENSE_COLUMNS + list(DEFENSE_ROLLS)
)
# Seasons the outcome model trains on, and the season it predicts.
TRAINING_SEASONS = (2016, 2024)
PREDICT_SEASON = 2025

_ROLE = {"off": "posteam", "def": "defteam"}


# --------------------------------------------------------------------------------------------------
# Weekly metrics and rolling form
# --------------------------------------------------------------------------------------------------


def _side_metrics(plays: DataFrame, sides: Sequence[str]) -> DataFrame:
    """One row per (side, season, team, week) with every per-side mean, from a single scan of the feed.

    Each play counts once for its offense and once for its defense; with both sides requested, the two
    roles are produced by one ``explode`` ahead of a single partially-aggregated shuffle.
    """
    epa = nan_to_null("epa")
    if len(sides) == 1:
        side_col, team_col = F.lit(sides[0]), F.col(_ROLE[sides[0]])
        base = plays.select(side_col.alias("side"), team_col.alias("team"), "*")
    else:
        roles = F.explode(
            F.array(*[F.struct(F.lit(s).alias("side"), F.col(_ROLE[s]).alias("team")) for s in sides])
        )
        base = plays.select(roles.alias("r"), "*").select("r.side", "r.team", "*").drop("r")
    kept = base.withColumn("epa", epa).where(F.col("epa").isNotNull() & F.col("team").isNotNull())
    return kept.groupBy("side", "season", "team", "week").agg(
        F.avg("epa").alias("m_epa"),
        F.avg(F.when(F.col("pass") == 1, F.col("epa"))).alias("m_pass_epa"),
        F.avg(F.when(F.col("rush") == 1, F.col("epa"))).alias("m_rush_epa"),
        F.avg("success").alias("m_success"),
        F.avg((F.col("epa") > 0.5).cast("int")).alias("m_explosive"),
        F.avg("third_down_converted").alias("m_third"),
        F.avg(F.when(F.col("yardline_100") <= 20, F.col("epa"))).alias("m_red_zone"),
        # Three-valued OR: NULL OR 1 is 1, NULL OR 0 is NULL (skipped by the mean).
        F.avg(((F.col("qb_hit") == 1) | (F.col("sack") == 1)).cast("int")).alias("m_pressure"),
    )


def _offense_exprs() -> dict[str, Column]:
    return {
        "off_epa": F.col("m_epa"),
        "off_pass_epa": F.col("m_pass_epa"),
        "off_rush_epa": F.col("m_rush_epa"),
        "off_success_rate": F.col("m_success"),
        "off_explosive_rate": F.col("m_explosive"),
        "off_third_down_conv": F.col("m_third"),
        "off_red_zone_epa": F.col("m_red_zone"),
    }


def _defense_exprs() -> dict[str, Column]:
    return {
        "def_epa": F.col("m_epa"),
        "def_pass_epa": F.col("m_pass_epa"),
        "def_rush_epa": F.col("m_rush_epa"),
        "def_success_rate": F.col("m_success"),
        "def_pressure_rate": F.col("m_pressure"),
        "def_third_down_stop": F.lit(1.0) - F.col("m_third"),
    }


def offense_metrics(plays: DataFrame) -> DataFrame:
    """Weekly offensive efficiency per (season, posteam, week): seven means over plays with epa and posteam."""
    m = _side_metrics(plays, ["off"])
    return m.select("season", "team", "week", *[e.alias(n) for n, e in _offense_exprs().items()])


def defense_metrics(plays: DataFrame) -> DataFrame:
    """Weekly defensive efficiency per (season, defteam, week): six means over the plays defended."""
    m = _side_metrics(plays, ["def"])
    return m.select("season", "team", "week", *[e.alias(n) for n, e in _defense_exprs().items()])


def team_form_from_metrics(metrics: DataFrame) -> DataFrame:
    """Rolling form and the offense/defense merge, from per-side weekly metrics.

    ``metrics`` has columns side, season, team, week and the ``m_*`` means (see ``_side_metrics``).
    Each side rolls over its own rows per (team, season); the sides are then merged per team-week with a
    grouping (a full outer join without a second pair of shuffles).
    """
    off = F.col("side") == "off"
    dfn = F.col("side") == "def"
    named = metrics.select(
        "side",
        "team",
        "season",
        "week",
        *[F.when(off, e).alias(n) for n, e in _offense_exprs().items()],
        *[F.when(dfn, e).alias(n) for n, e in _defense_exprs().items()],
    )
    rolled = named.select(
        "*",
        *rolling_means({**OFFENSE_ROLLS, **DEFENSE_ROLLS}, ["side", "team", "season"], ["week"]),
    )
    value_cols = OFFENSE_COLUMNS + list(OFFENSE_ROLLS) + DEFENSE_COLUMNS + list(DEFENSE_ROLLS)
    merged = rolled.groupBy("team", "season", "week").agg(
        *[F.max(F.when(F.col("side") == ("off" if c.startswith("off") else "def"), F.col(c))).alias(c)
          for c in value_cols]
    )
    return merged.select(*PANEL_COLUMNS)


def team_form(plays: DataFrame) -> DataFrame:
    """Each team's weekly offense and defense metrics with four-row rolling form, all seasons at once."""
    return team_form_from_metrics(_side_metrics(plays, ["off", "def"]))


# --------------------------------------------------------------------------------------------------
# Feed loading
# --------------------------------------------------------------------------------------------------


def current_plays(plays: DataFrame) -> DataFrame:
    """The current version of each (game_id, play_id): the row with the latest ``ingested_at``.

    Exact resends collapse; corrections replace the earlier version whole. The pick is ``max`` over a
    struct led by ``ingested_at``, a partial aggregate, so resends are collapsed before the shuffle; ties on
    ``ingested_at`` fall to the remaining columns, which makes the choice deterministic.
    """
    cols = [c for c in plays.columns if c not in ("game_id", "play_id", "ingested_at")]
    latest = plays.groupBy("game_id", "play_id").agg(F.max(F.struct("ingested_at", *cols)).alias("v"))
    return latest.select(
        *[F.col("game_id") if c == "game_id" else F.col("play_id") if c == "play_id" else F.col(f"v.{c}")
          for c in plays.columns]
    )


def publish_current_plays(current: DataFrame, path: str) -> DataFrame:
    """Publish the current-play table partitioned by season, and return it read back.

    Rows are dealt by ranges of season and game, so a large season is written by many tasks.
    """
    return publish(current.repartitionByRange("season", "game_id"), path, ["season"])


def season_plays(spark: SparkSession, path: str, seasons: Iterable[int] = (2024, 2025)) -> DataFrame:
    """Plays of the listed seasons only; the season filter is pushed into the scan."""
    return partition_scan(spark, path, SCHEMAS["plays"], "season", seasons)


# --------------------------------------------------------------------------------------------------
# Schedule
# --------------------------------------------------------------------------------------------------


def outcome_label(home_score: str = "home_score", away_score: str = "away_score") -> Column:
    """1 if the home side outscored the away side, else 0 (a tie is 0)."""
    return (F.col(home_score) > F.col(away_score)).cast("int")


def game_outcome_labels(games: DataFrame, seasons: tuple[int, int] = TRAINING_SEASONS) -> DataFrame:
    """Finished regular-season games of the training seasons with a home-win label."""
    lo, hi = seasons
    done = games.where(
        (F.col("game_type") == "REG")
        & F.col("season").between(lo, hi)
        & F.col("home_score").isNotNull()
        & F.col("away_score").isNotNull()
    )
    return done.select(
        "season", "week", "game_id", "home_team", "away_team", "home_score", "away_score",
        "spread_line", "total_line", outcome_label().alias("result"),
    )


def predict_week(games: DataFrame, season: int = PREDICT_SEASON) -> DataFrame:
    """One row (season, week): one past the last week of ``season`` with any finished regular game, or 1."""
    reg = games.where((F.col("season") == season) & (F.col("game_type") == "REG"))
    done_week = F.max(F.when(F.col("home_score").isNotNull() & F.col("away_score").isNotNull(), F.col("week")))
    return reg.agg((F.coalesce(done_week, F.lit(0)) + 1).alias("week")).select(
        F.lit(season).cast("int").alias("season"), F.col("week").cast("int").alias("week")
    )


def next_week_games(games: DataFrame, season: int = PREDICT_SEASON) -> DataFrame:
    """Regular-season games of the week to predict next (see ``predict_week``)."""
    target = predict_week(games, season)
    reg = games.where((F.col("season") == season) & (F.col("game_type") == "REG"))
    return reg.join(F.broadcast(target), ["season", "week"], "inner").select(
        "season", "week", "game_id", "home_team", "away_team", "gameday", "gametime", "spread_line"
    )


def game_calendar(games: DataFrame, shift: int = 1, today: str | _dt.date = "2025-12-01") -> DataFrame:
    """Calendar fields of each game day: parts, a shifted date, the signed day gap to ``today``, M/D/YYYY."""
    d = F.col("gameday")
    today_lit = F.lit(str(today)).cast("date")
    return games.select(
        "game_id",
        "gameday",
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.date_add(d, shift).alias("shifted"),
        F.datediff(d, today_lit).alias("days_from_today"),
        F.concat_ws("/", F.month(d), F.dayofmonth(d), F.year(d)).alias("label"),
    ).withColumn("label", F.when(d.isNotNull(), F.col("label")))


# --------------------------------------------------------------------------------------------------
# Game features
# --------------------------------------------------------------------------------------------------


def _role_columns(prefix: str) -> list[Column]:
    return [F.col(f"{prefix}.{c}").alias(f"{prefix}_{c}") for c in ROLL_COLUMNS]


def game_features_same_week(labels: DataFrame, panel: DataFrame) -> DataFrame:
    """Finished games with both teams' rolling form from the game's own week (this includes the game)."""
    form = panel.select("team", "season", "week", *ROLL_COLUMNS)
    g = labels.alias("g")
    home = form.alias("home")
    away = form.alias("away")
    joined = g.join(
        home,
        (F.col("g.season") == F.col("home.season")) & (F.col("g.week") == F.col("home.week"))
        & (F.col("g.home_team") == F.col("home.team")),
        "left",
    ).join(
        away,
        (F.col("g.season") == F.col("away.season")) & (F.col("g.week") == F.col("away.week"))
        & (F.col("g.away_team") == F.col("away.team")),
        "left",
    )
    return joined.select(
        "g.game_id", "g.season", "g.week", "g.home_team", "g.away_team", "g.result",
        *_role_columns("home"), *_role_columns("away"),
    )


def asof_form(probes: DataFrame, panel: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """For each probe (probe_id, team, season, week), the team's latest panel row of the same season with
    a week strictly before the probe's week.

    Probes and panel rows are stacked and ordered by (week, kind) within (team, season), probes sorting
    before panel rows of the same week; the last panel struct strictly above each probe is the answer.
    This is one sort per (team, season), with no pairing of probes against panel rows.
    """
    feat = panel.select(
        F.lit(None).cast("string").alias("probe_id"), "team", "season", "week", F.lit(1).alias("kind"),
        F.struct(*value_cols).alias("v"),
    )
    probe = probes.select(
        F.col("probe_id").cast("string"), "team", "season", "week", F.lit(0).alias("kind"),
        F.lit(None).cast(feat.schema["v"].dataType).alias("v"),
    )
    w = (Window.partitionBy("team", "season").orderBy("week", "kind")
         .rowsBetween(Window.unboundedPreceding, -1))
    stacked = feat.unionByName(probe).withColumn("prev", F.last("v", ignorenulls=True).over(w))
    return stacked.where(F.col("kind") == 0).select("probe_id", *[F.col(f"prev.{c}").alias(c) for c in value_cols])


def game_features_as_of(games: DataFrame, panel: DataFrame) -> DataFrame:
    """Regular-season games (played or not) with both teams' latest form from strictly earlier weeks."""
    reg = games.where(F.col("game_type") == "REG").select("game_id", "season", "week", "home_team", "away_team")
    probes = reg.select(
        F.explode(F.array(
            F.struct(F.concat(F.col("game_id"), F.lit("|home")).alias("probe_id"), F.col("home_team").alias("team")),
            F.struct(F.concat(F.col("game_id"), F.lit("|away")).alias("probe_id"), F.col("away_team").alias("team")),
        )).alias("p"), "season", "week",
    ).select("p.probe_id", "p.team", "season", "week")
    found = asof_form(probes, panel, ROLL_COLUMNS)
    found = found.select(
        F.regexp_extract("probe_id", r"^(.*)\|(home|away)$", 1).alias("game_id"),
        F.regexp_extract("probe_id", r"^(.*)\|(home|away)$", 2).alias("role"),
        *ROLL_COLUMNS,
    )
    wide = found.groupBy("game_id").agg(
        *[F.max(F.when(F.col("role") == role, F.col(c))).alias(f"{role}_{c}")
          for role in ("home", "away") for c in ROLL_COLUMNS]
    )
    return reg.join(wide, "game_id", "left").select(
        "game_id", "season", "week", "home_team", "away_team",
        *[f"{role}_{c}" for role in ("home", "away") for c in ROLL_COLUMNS],
    )


def injury_adjusted_games(games: DataFrame, injuries: DataFrame) -> DataFrame:
    """Regular-season games with each team's largest reported injury impact for the game week (0 if none)."""
    reg = games.where(F.col("game_type") == "REG").select("game_id", "season", "week", "home_team", "away_team")
    inj = injuries.groupBy("season", "week", "team").agg(F.max("injury_impact").alias("impact"))
    h = inj.alias("h")
    a = inj.alias("a")
    g = reg.alias("g")
    joined = g.join(
        h, (F.col("g.season") == F.col("h.season")) & (F.col("g.week") == F.col("h.week"))
        & (F.col("g.home_team") == F.col("h.team")), "left",
    ).join(
        a, (F.col("g.season") == F.col("a.season")) & (F.col("g.week") == F.col("a.week"))
        & (F.col("g.away_team") == F.col("a.team")), "left",
    )
    return joined.select(
        "g.game_id", "g.season", "g.week", "g.home_team", "g.away_team",
        F.coalesce(F.col("h.impact"), F.lit(0.0)).alias("home_injury"),
        F.coalesce(F.col("a.impact"), F.lit(0.0)).alias("away_injury"),
    )


FEATURE_COLUMNS = [f"home_{c}" for c in ROLL_COLUMNS] + [f"away_{c}" for c in ROLL_COLUMNS] + [
    "home_injury",
    "away_injury",
]


def feature_array(cols: Sequence[str] = FEATURE_COLUMNS) -> Column:
    """The ordered features as ``array<double>`` with NaN turned into NULL."""
    return F.array(*[nan_to_null(F.col(c).cast("double")) for c in cols])


def matchup_training_frame(same_week: DataFrame, injury_games: DataFrame) -> DataFrame:
    """Model input: 28 ordered numeric features and the label, for games with no missing feature."""
    inj = injury_games.select("game_id", "home_injury", "away_injury")
    joined = same_week.join(inj, "game_id", "inner")
    framed = joined.select("game_id", "season", "week", "result", feature_array().alias("features"))
    return framed.where(~F.exists("features", lambda x: x.isNull()))


def play_feed_audit(plays: DataFrame, games: DataFrame) -> DataFrame:
    """What is wrong with the play feed, per game of the feed or the schedule.

    Counts the feed's rows, distinct plays, exact resends, corrections (further versions of a play), and rows filed under
    another season, week or team than the schedule's. Counts shrink from rows to versions to plays to games, so one long
    game never meets in one task as rows.
    """
    schedule = games.select(
        "game_id", F.struct("season", "week", "home_team", "away_team").alias("g"),
        (F.col("home_score").isNotNull() & F.col("away_score").isNotNull()).alias("finished"),
    )
    versions = plays.groupBy(*plays.columns).agg(F.count(F.lit(1)).alias("rows")).join(schedule, "game_id", "left")
    teams = [F.col(t).isNotNull() & ~F.col(t).isin(F.col("g.home_team"), F.col("g.away_team")) for t in ("posteam", "defteam")]
    wrong = (F.col("season") != F.col("g.season")) | (F.col("week") != F.col("g.week")) | teams[0] | teams[1]
    by_play = versions.groupBy("game_id", "play_id").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("versions"), F.max("ingested_at").alias("last"),
        F.sum(F.when(wrong, F.col("rows")).otherwise(0)).alias("misfiled"),
    )
    by_game = by_play.groupBy("game_id").agg(
        F.sum("rows").alias("feed_rows"), F.count(F.lit(1)).alias("plays"), F.sum("versions").alias("versions"),
        F.sum("misfiled").alias("misfiled"), F.max("last").alias("last_received"),
    )
    none, known = F.lit(0).cast("bigint"), F.col("finished").isNotNull()
    return by_game.join(schedule, "game_id", "full").select(
        "game_id",
        known.alias("in_schedule"),
        F.coalesce("finished", F.lit(False)).alias("finished"),
        F.coalesce("feed_rows", none).alias("feed_rows"),
        F.coalesce("plays", none).alias("plays"),
        F.coalesce(F.col("feed_rows") - F.col("versions"), none).alias("resends"),
        F.coalesce(F.col("versions") - F.col("plays"), none).alias("corrections"),
        F.when(known, F.coalesce("misfiled", none)).alias("misfiled"),
        "last_received",
    )


# --------------------------------------------------------------------------------------------------
# Jobs over a data folder
# --------------------------------------------------------------------------------------------------


def injuries_source(spark: SparkSession, root: str) -> DataFrame:
    """The optional injury table; a missing source reads as a typed empty table."""
    return optional_source(spark, table_path(root, "injuries"), SCHEMAS["injuries"])


def team_form_job(spark: SparkSession, root: str) -> DataFrame:
    """The team-week panel, published as a table."""
    return publish(team_form(read_table(spark, root, "plays")), job_table(spark, "team_form", root))


def offense_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    return offense_metrics(read_table(spark, root, "plays"))


def defense_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    return defense_metrics(read_table(spark, root, "plays"))


def plays_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """The current version of every play, published as a table partitioned by season."""
    return publish_current_plays(current_plays(read_table(spark, root, "plays")), job_table(spark, "current_plays", root))


def play_feed_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return play_feed_audit(read_table(spark, root, "plays"), read_table(spark, root, "games"))


def season_plays_scan_job(spark: SparkSession, root: str) -> DataFrame:
    return season_plays(spark, table_path(root, "plays"), (2024, 2025))


def game_outcome_labels_job(spark: SparkSession, root: str) -> DataFrame:
    return game_outcome_labels(read_table(spark, root, "games"))


def next_week_games_job(spark: SparkSession, root: str) -> DataFrame:
    return next_week_games(read_table(spark, root, "games"))


def game_calendar_job(spark: SparkSession, root: str) -> DataFrame:
    return game_calendar(read_table(spark, root, "games"))


def injuries_optional_load_job(spark: SparkSession, root: str) -> DataFrame:
    return injuries_source(spark, root)


def injury_adjusted_games_job(spark: SparkSession, root: str) -> DataFrame:
    return injury_adjusted_games(read_table(spark, root, "games"), injuries_source(spark, root))


def game_features_same_week_job(spark: SparkSession, root: str) -> DataFrame:
    games = read_table(spark, root, "games")
    return game_features_same_week(game_outcome_labels(games), team_form(read_table(spark, root, "plays")))


def game_features_as_of_job(spark: SparkSession, root: str) -> DataFrame:
    games = read_table(spark, root, "games")
    return game_features_as_of(games, team_form(read_table(spark, root, "plays")))


def matchup_training_frame_job(spark: SparkSession, root: str) -> DataFrame:
    games = read_table(spark, root, "games")
    same = game_features_same_week(game_outcome_labels(games), team_form(read_table(spark, root, "plays")))
    return matchup_training_frame(same, injury_adjusted_games(games, injuries_source(spark, root)))


def season_calendar(games: DataFrame, month: int = 9, day: int = 1) -> DataFrame:
    """Each game's day within its season, counted from a date built of the season's year, ``month`` and ``day``,
    and the days since both teams' previous game day of the season. Parts that form no date give nulls."""
    parts = F.concat_ws("-", F.col("season").cast("string"), F.lit(f"{month:02d}"), F.lit(f"{day:02d}"))
    days = games.select("season", "gameday", F.explode(F.array("home_team", "away_team")).alias("team")).distinct()
    before = F.lag("gameday").over(Window.partitionBy("season", "team").orderBy("gameday"))
    rest = days.withColumn("rest", F.date_diff("gameday", before))
    out = games.withColumn("season_start", F.try_to_timestamp(parts, F.lit("yyyy-MM-dd")).cast("date"))
    for side in ("home", "away"):
        own = rest.withColumnsRenamed({"team": f"{side}_team", "rest": f"{side}_rest_days"})
        out = out.join(own, ["season", "gameday", f"{side}_team"], "left")
    return out.select(
        "game_id", "season", "gameday", "season_start", F.date_diff("gameday", "season_start").alias("season_day"),
        "home_rest_days", "away_rest_days",
    )


def season_calendar_job(spark: SparkSession, root: str) -> DataFrame:
    return season_calendar(read_table(spark, root, "games"))
