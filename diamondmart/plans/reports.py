"""Report-page queries: overview, team ranking, head-to-head and game results."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from diamondmart.operators.joins import broadcast_if, persist_small
from diamondmart.plans.dashboards import DASH_LEAGUE_COMPARISON_SQL
from diamondmart.plans.dimensions import DIM_TEAMS_SQL
from diamondmart.plans.sqltext import with_ctes
from diamondmart.settings import FOCUS_TEAM


def report_overview(standings: DataFrame, focus_team: str = FOCUS_TEAM,
                    first_season: int = 2012, last_season: int = 2018) -> DataFrame:
    """The focus club's seasons in a range, with runs against the league mean of each season.

    The season mean is taken over every standings row before the club filter.
    """
    season = Window.partitionBy("season_year")
    s = standings.withColumn("league_avg_runs", F.avg("total_runs_scored").over(season))
    return (s.where((F.col("team") == F.lit(focus_team))
                    & F.col("season_year").between(first_season, last_season))
            .select("season_year", "total_games", "total_wins", "win_pct", "season_rank", "total_runs_scored",
                    "league_avg_runs",
                    (F.col("total_runs_scored") - F.col("league_avg_runs")).alias("runs_vs_league_avg"))
            .orderBy("season_year"))


def report_team_ranking(team_stats: DataFrame, dim_teams: DataFrame, division: str = "AL East",
                        season: int = 2016, min_games: int = 30) -> DataFrame:
    """Clubs of one division in one season ranked by mean runs, with games and win rate."""
    divisions, small = persist_small(dim_teams.select(F.col("team_name").alias("team"), "division").distinct())
    rows = (team_stats.where((F.col("season_year") == season) & (F.col("total_games") >= min_games))
            .join(broadcast_if(divisions, small), "team", "left")
            .where(F.col("division") == F.lit(division)))
    w = Window.partitionBy("season_year", "division").orderBy(F.col("avg_runs_per_game").desc_nulls_last())
    return (rows.select("season_year", "team", "division", "total_games",
                        F.col("avg_runs_scored").alias("avg_runs_per_game"),
                        (F.col("total_wins") / F.col("total_games")).alias("win_pct"))
            .withColumn("runs_rank", F.rank().over(w).cast("long"))
            .orderBy("runs_rank", "team"))


def report_head_to_head(league_comparison: DataFrame, season: int = 2016,
                        teams: tuple[str, ...] = ("Yankees", "Rays", "Orioles", "Red Sox")) -> DataFrame:
    """Chosen clubs' season records beside the focus club's, with the comparison label."""
    return (league_comparison.where((F.col("season_year") == season) & F.col("team").isin(list(teams)))
            .select("team", "win_pct", "season_rank", "win_pct_vs_avg", "redsox_win_pct", "redsox_rank",
                    "vs_redsox_comparison"))


def report_game_results(dash_games: DataFrame, dash_postseason: DataFrame) -> DataFrame:
    """The focus club's regular and postseason results in one list, in date order."""
    cols = ["game_id", "game_date", "season_year", "game_type", "redsox_location", "opponent", "redsox_runs",
            "opponent_runs", "redsox_result"]
    return (dash_games.select(*cols).unionByName(dash_postseason.select(*cols))
            .orderBy("game_date", "game_id"))


# DuckDB statements of the same results, over the season standings and the team stats as views of those names.

REPORT_OVERVIEW_SQL = """
SELECT season_year, total_games, total_wins, win_pct, season_rank, total_runs_scored, league_avg_runs,
       total_runs_scored - league_avg_runs AS runs_vs_league_avg
FROM (SELECT *, avg(total_runs_scored) OVER (PARTITION BY season_year) AS league_avg_runs FROM standings)
WHERE team = 'Red Sox' AND season_year BETWEEN 2012 AND 2018"""

REPORT_TEAM_RANKING_SQL = with_ctes({"dt": DIM_TEAMS_SQL}, """
SELECT season_year, team, division, total_games, avg_runs_per_game, win_pct,
       rank() OVER (ORDER BY avg_runs_per_game DESC NULLS LAST) AS runs_rank
FROM (SELECT ts.season_year, ts.team, d.division, ts.total_games, ts.avg_runs_scored AS avg_runs_per_game,
             CAST(ts.total_wins AS DOUBLE) / ts.total_games AS win_pct
      FROM team_stats ts LEFT JOIN (SELECT DISTINCT team_name, division FROM dt) d ON ts.team = d.team_name
      WHERE ts.season_year = 2016 AND ts.total_games >= 30 AND d.division = 'AL East')""")

REPORT_HEAD_TO_HEAD_SQL = with_ctes({"c": DASH_LEAGUE_COMPARISON_SQL}, """
SELECT team, win_pct, season_rank, win_pct_vs_avg, redsox_win_pct, redsox_rank, vs_redsox_comparison
FROM c WHERE season_year = 2016 AND team IN ('Yankees', 'Rays', 'Orioles', 'Red Sox')""")
