"""Game facts: staged games enriched with each side's focus flag and division.

The team dimension is joined twice, by team *name*, in the home and away
roles.  A name held by several (id, name) pairs multiplies rows, exactly as a
left join does; the uniqueness assertion on the fact reports it.  Such rows are
equal, so the ``counted_`` forms hold them once with their number, as they are stored.  The
dimension is a fixed set of clubs, so it is broadcast after its row count is
checked and the fact itself is never shuffled for the join.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diamondmart.operators.joins import broadcast_if, persist_small
from diamondmart.operators.repeats import REPEATS, in_full

FCT_GAMES_COLUMNS = [
    "game_id", "game_date", "season_year", "season_month", "home_team", "away_team",
    "home_is_redsox", "away_is_redsox", "home_team_division", "away_team_division",
    "home_runs", "away_runs", "total_runs", "run_differential", "winning_team", "win_type",
    "venue_id", "venue_name", "attendance", "durationMinutes", "game_type", "loaded_at",
]
FCT_POSTSEASON_COLUMNS = [
    "game_id", "game_date", "season_year", "home_team", "away_team", "home_runs", "away_runs",
    "winning_team", "game_type", "home_is_redsox", "away_is_redsox", "home_team_division",
    "away_team_division", "loaded_at",
]


def load_time_literal(load_time: datetime | None):
    """The audit timestamp: a fixed instant when given, else the query's start time."""
    return F.current_timestamp() if load_time is None else F.lit(load_time).cast("timestamp")


def with_teams(games: DataFrame, dim_teams: DataFrame) -> DataFrame:
    """Left-join the team list in the home and the away role, on the exact name; ``REPEATS`` counts the equal rows this gives."""
    teams, small = persist_small(dim_teams.groupBy("team_name", "is_redsox", "division").agg(F.count("*").alias("pairs")))
    home = broadcast_if(teams.select(F.col("team_name").alias("_home_name"),
                                     F.col("is_redsox").alias("home_is_redsox"),
                                     F.col("division").alias("home_team_division"), F.col("pairs").alias("_home_pairs")), small)
    away = broadcast_if(teams.select(F.col("team_name").alias("_away_name"),
                                     F.col("is_redsox").alias("away_is_redsox"),
                                     F.col("division").alias("away_team_division"), F.col("pairs").alias("_away_pairs")), small)
    return (games.join(home, games["home_team"] == home["_home_name"], "left")
            .join(away, F.col("away_team") == away["_away_name"], "left")
            .withColumn(REPEATS, F.coalesce("_home_pairs", F.lit(1)) * F.coalesce("_away_pairs", F.lit(1)))
            .drop("_home_name", "_away_name", "_home_pairs", "_away_pairs"))


def fct_games(stg_games: DataFrame, dim_teams: DataFrame, load_time: datetime | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Regular-season fact: one row per staged row and team match, tagged REGULAR; ``keep`` names staged columns to carry along."""
    return in_full(counted_games(stg_games, dim_teams, load_time, keep))


def counted_games(stg_games: DataFrame, dim_teams: DataFrame, load_time: datetime | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """``fct_games`` with the equal rows of a staged row held once, and their number in ``REPEATS``."""
    enriched = with_teams(stg_games, dim_teams)
    return enriched.select(*[
        F.lit("REGULAR").alias(c) if c == "game_type"
        else load_time_literal(load_time).alias(c) if c == "loaded_at"
        else F.col(c)
        for c in FCT_GAMES_COLUMNS], *keep, REPEATS)


def fct_postseason_games(stg_postseason: DataFrame, dim_teams: DataFrame,
                         load_time: datetime | None = None) -> DataFrame:
    """Postseason fact: staged postseason rows with each side's flag and division."""
    return in_full(counted_postseason_games(stg_postseason, dim_teams, load_time))


def counted_postseason_games(stg_postseason: DataFrame, dim_teams: DataFrame, load_time: datetime | None = None) -> DataFrame:
    """``fct_postseason_games`` with the equal rows of a staged row held once, and their number in ``REPEATS``."""
    enriched = with_teams(stg_postseason, dim_teams)
    return enriched.select(*[
        load_time_literal(load_time).alias(c) if c == "loaded_at" else F.col(c)
        for c in FCT_POSTSEASON_COLUMNS], REPEATS)
