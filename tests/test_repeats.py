"""Equal rows of the fact are stored, copied and indexed once, and read as often as they occur."""

from datetime import date, datetime, timezone

from pyspark.sql import functions as F
from diamondmart.plans import daily, dimensions, facts, staging
from diamondmart.sources.feeds import GAME_FEED_SCHEMA

LOADED = datetime(2019, 9, 30, tzinfo=timezone.utc)


def _games(spark, rows):
    """Made-up games: (id, day of September, home id, home name, away name, home runs)."""
    return spark.createDataFrame([{
        "gameId": game, "startTime": datetime(2019, 9, day, 18, tzinfo=timezone.utc), "homeTeamId": home_id, "awayTeamId": f"id of {away}",
        "homeTeamName": home, "awayTeamName": away, "homeCurrentTotalRuns": runs, "awayCurrentTotalRuns": 1,
        "updatedAt": datetime(2019, 9, day, 22, tzinfo=timezone.utc), "ingestSeq": day} for game, day, home_id, home, away, runs in rows], GAME_FEED_SCHEMA)


def _held(wh, name="fct_games"):
    return wh.spark.read.parquet(wh.path(name)).count()


def test_full_and_counted_facts_agree(spark):
    games = _games(spark, [("a", 1, "r1", "Rays", "Mets", 3), ("b", 2, "r2", "Rays", "Rays", 4), ("c", 3, "s", None, "Mets", 5)])
    teams = dimensions.dim_teams(staging.stg_teams(games)).where("team_name <> 'Mets'")
    full = facts.fct_games(staging.stg_games(games), teams, LOADED)
    pairs = {r[0]: r[1] for r in teams.groupBy("team_name").count().collect()}
    assert {r[0]: r[1] for r in full.groupBy("game_id").count().collect()} == {"a": pairs["Rays"], "b": pairs["Rays"] ** 2, "c": 1}
    assert facts.counted_games(staging.stg_games(games), teams, LOADED).agg(F.count("*")).first()[0] == 3
