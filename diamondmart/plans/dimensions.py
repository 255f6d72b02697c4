"""Dimensions: the team list with division and league, and the calendar."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diamondmart.functions.labels import DIVISIONS_BY_SHORT_NAME, division, league_short
from diamondmart.plans.staging import stg_teams_sql
from diamondmart.settings import CALENDAR_DAYS, CALENDAR_START


def dim_teams(stg_teams: DataFrame) -> DataFrame:
    """Each (id, name) pair with its division and league, matched on the exact short name."""
    name = F.col("team_name")
    return stg_teams.select("team_id", "team_name", "is_redsox",
                            division(name).alias("division"), league_short(name).alias("league"))


def dim_dates(spark: SparkSession, start: date = CALENDAR_START, days: int = CALENDAR_DAYS) -> DataFrame:
    """Calendar of ``days`` consecutive days from ``start``.

    Its size is fixed by the parameters, never by the data, so joining it by
    broadcast is always safe.  The default spine of 10,951 days ends on
    2029-12-24; the range filter up to 2030-12-31 is part of the calendar definition.
    """
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    dow = F.dayofweek(F.col("date")).cast("long")
    cal = spark.range(0, days, numPartitions=1).select(d.alias("date"))
    return (cal.where(F.col("date").between(F.lit(date(2000, 1, 1)), F.lit(date(2030, 12, 31))))
            .select("date",
                    F.year("date").cast("long").alias("year"),
                    F.month("date").cast("long").alias("month"),
                    F.dayofmonth("date").cast("long").alias("day"),
                    F.date_format("date", "MMMM").alias("month_name"),
                    F.date_format("date", "MMM").alias("month_short"),
                    F.date_format("date", "EEEE").alias("day_name"),
                    F.date_format("date", "EEE").alias("day_short"),
                    dow.alias("day_of_week"),
                    F.dayofyear("date").cast("long").alias("day_of_year"),
                    F.quarter("date").cast("long").alias("quarter"),
                    F.concat(F.lit("Q"), F.quarter("date").cast("string"), F.lit(" "),
                             F.year("date").cast("string")).alias("quarter_label"),
                    dow.isin(1, 7).alias("is_weekend"),
                    F.month("date").between(3, 10).alias("is_baseball_season")))


def _in_list(names: list[str]) -> str:
    return ", ".join("'" + n.replace("'", "''") + "'" for n in names)


_DIVISION_CASE = "CASE " + " ".join(
    f"WHEN team_name IN ({_in_list(names)}) THEN '{div}'" for div, names in DIVISIONS_BY_SHORT_NAME.items()
) + " ELSE 'Unknown' END"
_AL_NAMES = [n for div in ("AL East", "AL Central", "AL West") for n in DIVISIONS_BY_SHORT_NAME[div]]

def dim_teams_sql(source: str) -> str:
    return f"""
SELECT team_id, team_name, is_redsox,
       {_DIVISION_CASE} AS division,
       CASE WHEN team_name IN ({_in_list(_AL_NAMES)}) THEN 'AL' ELSE 'NL' END AS league
FROM ({stg_teams_sql(source)})"""


DIM_TEAMS_SQL = dim_teams_sql("games_wide")

_LAST_DAY = CALENDAR_START + timedelta(days=CALENDAR_DAYS - 1)

DIM_DATES_SQL = f"""
SELECT d AS date,
       CAST(year(d) AS BIGINT) AS year, CAST(month(d) AS BIGINT) AS month, CAST(day(d) AS BIGINT) AS day,
       strftime(d, '%B') AS month_name, strftime(d, '%b') AS month_short,
       strftime(d, '%A') AS day_name, strftime(d, '%a') AS day_short,
       CAST(dayofweek(d) + 1 AS BIGINT) AS day_of_week,
       CAST(dayofyear(d) AS BIGINT) AS day_of_year,
       CAST(quarter(d) AS BIGINT) AS quarter,
       'Q' || quarter(d) || ' ' || year(d) AS quarter_label,
       dayofweek(d) IN (0, 6) AS is_weekend,
       month(d) BETWEEN 3 AND 10 AS is_baseball_season
FROM (SELECT CAST(range AS DATE) AS d
      FROM range(DATE '{CALENDAR_START.isoformat()}', DATE '{_LAST_DAY.isoformat()}' + INTERVAL 1 DAY,
                 INTERVAL 1 DAY))"""
