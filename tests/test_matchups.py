from fieldbook.plans import matchups as m
from fieldbook.plans import matchups_sql as q
from tests.compare import assert_same, assert_same_multiset, duck


def test_team_form_matches_sql(spark, sf001):
    assert_same(m.team_form_job(spark, sf001), duck(q.TEAM_FORM_SQL, sf001), ["team", "season", "week"])


def test_offense_defense_match_sql(spark, sf001):
    assert_same(m.offense_metrics_job(spark, sf001), duck(q.OFFENSE_METRICS_SQL, sf001), ["season", "team", "week"])
    assert_same(m.defense_metrics_job(spark, sf001), duck(q.DEFENSE_METRICS_SQL, sf001), ["season", "team", "week"])


def test_team_form_odd_rows(spark, odd_root):
    assert_same(m.team_form_job(spark, odd_root), duck(q.TEAM_FORM_SQL, odd_root), ["team", "season", "week"])


def test_current_plays_are_published_by_season(spark, odd_root):
    first = m.plays_ingest_job(spark, odd_root)
    again = m.plays_ingest_job(spark, odd_root)
    assert first.schema.names == m.read_table(spark, odd_root, "plays").schema.names
    assert all("/season=" in f for f in again.inputFiles())
    keys = again.select("game_id", "play_id")
    assert first.count() == again.count() == keys.distinct().count() > 0
    assert first.exceptAll(again).isEmpty()
