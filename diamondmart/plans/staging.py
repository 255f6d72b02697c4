"""Staging: clean, typed views of the raw feeds.

Staging never deduplicates: repeated deliveries stay repeated, as the
downstream standings count rows.  Rows without a game id or start time are
dropped (see ``quality.rejected_source_rows`` for the quarantine list).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diamondmart.functions.dates import utc_date, utc_month, utc_year
from diamondmart.functions.scores import winning_team, win_type
from diamondmart.settings import FOCUS_TEAM


#: Raw columns that staged games are made from.
GAME_COLUMNS = ["gameId", "startTime", "homeTeamName", "awayTeamName", "homeCurrentTotalRuns", "awayCurrentTotalRuns",
                "venueId", "venueName", "attendance", "durationMinutes"]


def stg_games(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Regular-season games with date parts, winner, total runs and absolute margin.

    ``keep`` names raw columns (such as ``ingestSeq``) to carry along at the end.
    """
    h = F.col("homeCurrentTotalRuns").cast("long")
    a = F.col("awayCurrentTotalRuns").cast("long")
    ts = F.col("startTime")
    return (raw.where(F.col("gameId").isNotNull() & ts.isNotNull())
            .select(F.col("gameId").alias("game_id"),
                    utc_date(ts).alias("game_date"),
                    utc_year(ts).alias("season_year"),
                    utc_month(ts).alias("season_month"),
                    ts.alias("game_timestamp"),
                    F.col("homeTeamName").alias("home_team"),
                    F.col("awayTeamName").alias("away_team"),
                    h.alias("home_runs"),
                    a.alias("away_runs"),
                    winning_team(F.col("homeTeamName"), F.col("awayTeamName"), h, a).alias("winning_team"),
                    win_type(h, a).alias("win_type"),
                    (h + a).alias("total_runs"),
                    F.abs(h - a).alias("run_differential"),
                    F.col("venueId").alias("venue_id"),
                    F.col("venueName").alias("venue_name"),
                    F.col("attendance").cast("long").alias("attendance"),
                    F.col("durationMinutes").cast("long").alias("durationMinutes"),
                    *keep))


def stg_postseason(raw: DataFrame) -> DataFrame:
    """Postseason games scored like the regular season and tagged POSTSEASON."""
    h = F.col("homeCurrentTotalRuns").cast("long")
    a = F.col("awayCurrentTotalRuns").cast("long")
    ts = F.col("startTime")
    return (raw.where(F.col("gameId").isNotNull() & ts.isNotNull())
            .select(F.col("gameId").alias("game_id"),
                    utc_date(ts).alias("game_date"),
                    utc_year(ts).alias("season_year"),
                    F.col("homeTeamName").alias("home_team"),
                    F.col("awayTeamName").alias("away_team"),
                    h.alias("home_runs"),
                    a.alias("away_runs"),
                    winning_team(F.col("homeTeamName"), F.col("awayTeamName"), h, a).alias("winning_team"),
                    F.lit("POSTSEASON").alias("game_type")))


def stg_schedules(raw: DataFrame) -> DataFrame:
    """Schedule entries with an id; a null start time stays as a null date."""
    return (raw.where(F.col("gameId").isNotNull())
            .select(F.col("gameId").alias("game_id"),
                    utc_date(F.col("startTime")).alias("game_date"),
                    F.col("homeTeamName").alias("home_team"),
                    F.col("awayTeamName").alias("away_team"),
                    F.col("status")))


def stg_teams(raw: DataFrame, focus_team: str = FOCUS_TEAM) -> DataFrame:
    """Distinct (id, name) pairs from either side of every raw row, with the focus flag.

    Both sides come from one scan (an inline of two structs); the distinct is a
    partial aggregate, so only a handful of pairs per task reach the shuffle.
    """
    pairs = raw.select(F.inline(F.array(
        F.struct(F.col("homeTeamId").alias("team_id"), F.col("homeTeamName").alias("team_name")),
        F.struct(F.col("awayTeamId").alias("team_id"), F.col("awayTeamName").alias("team_name")))))
    return (pairs.where(F.col("team_name").isNotNull())
            .distinct()
            .select("team_id", "team_name",
                    (F.col("team_name") == F.lit(focus_team)).alias("is_redsox")))


# DuckDB statements of the same results.

def stg_games_sql(source: str, keep: str = "") -> str:
    """Staged regular-season rows of ``source`` (a table name or a parenthesised query)."""
    return f"""
SELECT {keep}gameId AS game_id,
       CAST(timezone('UTC', startTime) AS DATE) AS game_date,
       CAST(year(timezone('UTC', startTime)) AS BIGINT) AS season_year,
       CAST(month(timezone('UTC', startTime)) AS BIGINT) AS season_month,
       startTime AS game_timestamp,
       homeTeamName AS home_team,
       awayTeamName AS away_team,
       CAST(homeCurrentTotalRuns AS BIGINT) AS home_runs,
       CAST(awayCurrentTotalRuns AS BIGINT) AS away_runs,
       CASE WHEN homeCurrentTotalRuns > awayCurrentTotalRuns THEN homeTeamName
            WHEN awayCurrentTotalRuns > homeCurrentTotalRuns THEN awayTeamName
            ELSE 'TIE' END AS winning_team,
       CASE WHEN homeCurrentTotalRuns > awayCurrentTotalRuns THEN 'HOME'
            WHEN awayCurrentTotalRuns > homeCurrentTotalRuns THEN 'AWAY'
            ELSE 'TIE' END AS win_type,
       CAST(homeCurrentTotalRuns + awayCurrentTotalRuns AS BIGINT) AS total_runs,
       CAST(abs(homeCurrentTotalRuns - awayCurrentTotalRuns) AS BIGINT) AS run_differential,
       venueId AS venue_id,
       venueName AS venue_name,
       CAST(attendance AS BIGINT) AS attendance,
       CAST(durationMinutes AS BIGINT) AS durationMinutes
FROM {source}
WHERE gameId IS NOT NULL AND startTime IS NOT NULL"""


STG_GAMES_SQL = stg_games_sql("games_wide")

STG_POSTSEASON_SQL = """
SELECT gameId AS game_id,
       CAST(timezone('UTC', startTime) AS DATE) AS game_date,
       CAST(year(timezone('UTC', startTime)) AS BIGINT) AS season_year,
       homeTeamName AS home_team,
       awayTeamName AS away_team,
       CAST(homeCurrentTotalRuns AS BIGINT) AS home_runs,
       CAST(awayCurrentTotalRuns AS BIGINT) AS away_runs,
       CASE WHEN homeCurrentTotalRuns > awayCurrentTotalRuns THEN homeTeamName
            WHEN awayCurrentTotalRuns > homeCurrentTotalRuns THEN awayTeamName
            ELSE 'TIE' END AS winning_team,
       'POSTSEASON' AS game_type
FROM games_post_wide
WHERE gameId IS NOT NULL AND startTime IS NOT NULL"""

STG_SCHEDULES_SQL = """
SELECT gameId AS game_id,
       CAST(timezone('UTC', startTime) AS DATE) AS game_date,
       homeTeamName AS home_team,
       awayTeamName AS away_team,
       status
FROM schedules
WHERE gameId IS NOT NULL"""

def stg_teams_sql(source: str) -> str:
    return f"""
SELECT team_id, team_name, team_name = 'Red Sox' AS is_redsox
FROM (SELECT homeTeamId AS team_id, homeTeamName AS team_name FROM {source} WHERE homeTeamName IS NOT NULL
      UNION
      SELECT awayTeamId, awayTeamName FROM {source} WHERE awayTeamName IS NOT NULL)"""


STG_TEAMS_SQL = stg_teams_sql("games_wide")
