from datetime import date

from fieldbook.plans.matchups import season_calendar


def test_season_days_and_rest(spark):
    """Made-up games: across New Year, a leap day, and a team's second game."""
    games = spark.createDataFrame(
        [("a", 2023, date(2023, 9, 1), "AAAA", "BBBB"), ("b", 2023, date(2023, 9, 8), "CCCC", "AAAA"),
         ("c", 2023, date(2024, 3, 1), "AAAA", "BBBB")],
        "game_id string, season int, gameday date, home_team string, away_team string",
    )
    found = {r["game_id"]: tuple(r)[3:] for r in season_calendar(games).collect()}
    assert found == {
        "a": (date(2023, 9, 1), 0, None, None),
        "b": (date(2023, 9, 1), 7, None, 7),
        "c": (date(2023, 9, 1), 182, 175, 182),
    }
    assert {tuple(r)[3:5] for r in season_calendar(games, 2, 29).collect()} == {(None, None)}
