"""Season aggregates: standings, raw-row team stats and the focus club's seasons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from diamondmart.functions.dates import utc_year
from diamondmart.operators.repeats import times
from diamondmart.operators.sides import per_side
from diamondmart.settings import FOCUS_TEAM

STANDINGS_COLUMNS = [
    "season_year", "team", "home_games", "away_games", "total_games", "total_wins", "total_losses",
    "win_pct", "total_runs_scored", "total_runs_conceded", "run_differential", "avg_home_attendance",
    "total_home_attendance", "season_rank",
]


def rounded_rate(wins: Column, games: Column) -> Column:
    """wins / games rounded half away from zero to 3 places, in exact integer arithmetic."""
    thousandths = F.floor((wins * 2000 + games) / (games * 2))
    return (thousandths / F.lit(1000.0)).cast("double")


def agg_team_season_stats(fct_games: DataFrame) -> DataFrame:
    """Season standings per (season, team) from every fact row, in one scan and one shuffle.

    Each game becomes a home row and an away row; one conditional aggregate
    builds both sides.  A team's row exists only when it played at home; its
    away side matches the same non-null name and season, and an unmatched away
    side makes every total null.  win_pct is rounded to 3 places and ranked per
    season, descending, with nulls last.  Partial aggregation keeps a hot club
    from concentrating rows in one task.  Equal fact rows that are held once count as often as they occur.
    """
    sides = per_side(
        fct_games.withColumn("_times", times(fct_games)), ["season_year", "winning_team", "_times"],
        home={"team": F.col("home_team"), "scored": F.col("home_runs"), "conceded": F.col("away_runs"),
              "attendance": F.col("attendance")},
        away={"team": F.col("away_team"), "scored": F.col("away_runs"), "conceded": F.col("home_runs"),
              "attendance": F.lit(None).cast("long")})
    home, away = F.col("is_home"), ~F.col("is_home")
    won = F.col("winning_team") == F.col("team")
    known = F.col("attendance").isNotNull()

    def rows(which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, F.col("_times"))), F.lit(0))

    def total(which: Column, c: str) -> Column:
        return F.sum(F.when(which, F.col(c) * F.col("_times")))

    g = (sides.groupBy("season_year", "team")
         .agg(rows(home).alias("home_games"),
              rows(away).alias("_away_games"),
              rows(home & won).alias("_home_wins"),
              rows(away & won).alias("_away_wins"),
              total(home, "scored").alias("_home_scored"),
              total(away, "scored").alias("_away_scored"),
              total(home, "conceded").alias("_home_conceded"),
              total(away, "conceded").alias("_away_conceded"),
              (total(known, "attendance") / F.sum(F.when(known, F.col("_times")))).alias("avg_home_attendance"),
              total(known, "attendance").alias("total_home_attendance"))
         .where(F.col("home_games") > 0))
    matched = F.col("team").isNotNull() & (F.col("_away_games") > 0)

    def away_side(c: str) -> Column:
        return F.when(matched, F.col(c))

    totals = g.select(
        "season_year", "team", "home_games",
        away_side("_away_games").alias("away_games"),
        (F.col("home_games") + away_side("_away_games")).alias("total_games"),
        (F.col("_home_wins") + away_side("_away_wins")).alias("total_wins"),
        (F.col("_home_scored") + away_side("_away_scored")).alias("total_runs_scored"),
        (F.col("_home_conceded") + away_side("_away_conceded")).alias("total_runs_conceded"),
        "avg_home_attendance", "total_home_attendance")
    season = Window.partitionBy("season_year").orderBy(F.col("win_pct").desc_nulls_last())
    return (totals
            .withColumn("total_losses", F.col("total_games") - F.col("total_wins"))
            .withColumn("win_pct", rounded_rate(F.col("total_wins"), F.col("total_games")))
            .withColumn("run_differential", F.col("total_runs_scored") - F.col("total_runs_conceded"))
            .withColumn("season_rank", F.rank().over(season).cast("long"))
            .select(*STANDINGS_COLUMNS))


def agg_team_stats(raw_games: DataFrame) -> DataFrame:
    """Per (season, team) from every raw row: games, runs and wins from final runs.

    Rows staging drops are kept; only a null club name is skipped, so a null
    season is possible.  avg_runs_scored is the plain mean of the home mean and
    the away mean (whichever exist), not runs over games.  One scan, one shuffle.
    """
    sides = per_side(
        raw_games.select(utc_year(F.col("startTime")).alias("season_year"), "homeTeamName", "awayTeamName",
                         "homeFinalRuns", "awayFinalRuns"),
        ["season_year"],
        home={"team": F.col("homeTeamName"), "own": F.col("homeFinalRuns").cast("long"),
              "other": F.col("awayFinalRuns").cast("long")},
        away={"team": F.col("awayTeamName"), "own": F.col("awayFinalRuns").cast("long"),
              "other": F.col("homeFinalRuns").cast("long")})
    g = (sides.where(F.col("team").isNotNull())
         .groupBy("season_year", "team")
         .agg(F.count("*").alias("total_games"),
              F.sum("own").alias("total_runs_scored"),
              F.avg(F.when(F.col("is_home"), F.col("own"))).alias("_home_mean"),
              F.avg(F.when(~F.col("is_home"), F.col("own"))).alias("_away_mean"),
              F.count_if(F.col("own") > F.col("other")).alias("total_wins")))
    hm, am = F.col("_home_mean"), F.col("_away_mean")
    n = hm.isNotNull().cast("int") + am.isNotNull().cast("int")
    mean = F.when(n > 0, (F.coalesce(hm, F.lit(0.0)) + F.coalesce(am, F.lit(0.0))) / n)
    return (g.select("season_year", "team", "total_games", "total_runs_scored",
                     mean.alias("avg_runs_scored"), "total_wins")
            .orderBy(F.col("season_year").desc_nulls_last(), F.col("total_wins").desc()))


FOCUS_SEASON_COLUMNS = [
    "season_year", "total_games", "total_wins", "total_losses", "win_pct", "total_runs_scored",
    "total_runs_conceded", "run_differential", "home_games", "away_games", "avg_home_attendance",
    "total_home_attendance", "league_rank",
]


def team_trend_window() -> Window:
    """Each team's standings rows in season order; trends count rows, not years."""
    return Window.partitionBy("team").orderBy("season_year")


def agg_focus_team_performance(standings: DataFrame, focus_team: str = FOCUS_TEAM) -> DataFrame:
    """The focus club's seasons with the change in win rate and its three-row trailing mean."""
    w = team_trend_window()
    return (standings.where(F.col("team") == F.lit(focus_team))
            .withColumn("league_rank", F.col("season_rank"))
            .select(*FOCUS_SEASON_COLUMNS,
                    (F.col("win_pct") - F.lag("win_pct", 1).over(w)).alias("win_pct_change"),
                    F.avg("win_pct").over(w.rowsBetween(-2, 0)).alias("win_pct_3yr_avg"))
            .orderBy("season_year"))
