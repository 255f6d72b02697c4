"""Data-quality assertions: each returns its violating rows, and an empty result passes.

The 39 assertions are the nine uniqueness checks, 23 not-null checks and five
accepted-value checks below, plus negative runs on the fact and win rates
outside [0, 1] on the standings.  ``quality_report`` counts the failures of
all 39 in one table so a run can stop when any is non-zero.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from diamondmart.operators.repeats import times

UNIQUE_CHECKS = [
    ("games_wide", "gameId"), ("stg_games", "game_id"), ("stg_postseason", "game_id"),
    ("stg_teams", "team_id"), ("dim_teams", "team_id"), ("dim_dates", "date"),
    ("fct_games", "game_id"), ("fct_postseason_games", "game_id"),
    ("agg_focus_team_performance", "season_year"),
]
NOT_NULL_CHECKS = [
    ("games_wide", "gameId"), ("games_wide", "startTime"), ("schedules", "gameId"),
    ("games_post_wide", "gameId"),
    ("stg_games", "game_id"), ("stg_games", "game_date"), ("stg_games", "home_team"),
    ("stg_games", "away_team"), ("stg_games", "home_runs"), ("stg_games", "away_runs"),
    ("stg_teams", "team_id"), ("stg_teams", "team_name"), ("stg_schedules", "game_id"),
    ("stg_postseason", "game_id"), ("dim_teams", "team_id"), ("dim_teams", "team_name"),
    ("dim_dates", "date"), ("fct_games", "game_id"), ("fct_games", "game_date"),
    ("fct_games", "home_runs"), ("fct_games", "away_runs"), ("fct_postseason_games", "game_id"),
    ("agg_focus_team_performance", "season_year"),
]
ACCEPTED_VALUES_CHECKS = [
    ("stg_games", "win_type", ["HOME", "AWAY", "TIE"]),
    ("fct_games", "win_type", ["HOME", "AWAY", "TIE"]),
    ("dim_teams", "league", ["AL", "NL"]),
    ("fct_games", "game_type", ["REGULAR"]),
    ("fct_postseason_games", "game_type", ["POSTSEASON"]),
]
REPORT = "check string, dataset string, column_name string, failures long, passed boolean"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def unique_violations(df: DataFrame, dataset: str, column: str) -> DataFrame:
    """Non-null values that occur in two or more rows, with their count."""
    return (df.where(F.col(column).isNotNull()).groupBy(column).agg(F.sum(times(df)).alias("count")).where(F.col("count") > 1)
            .select(F.lit(dataset).alias("dataset"), F.lit(column).alias("column_name"),
                    F.col(column).cast("string").alias("value"), F.col("count").alias("occurrences")))


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([unique_violations(tables[d], d, c) for d, c in UNIQUE_CHECKS])


def _null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per not-null check with its null count; one aggregate per dataset covers all its columns."""
    by_dataset: dict[str, list[str]] = {}
    for d, c in NOT_NULL_CHECKS:
        by_dataset.setdefault(d, []).append(c)
    frames = []
    for d, cols in by_dataset.items():
        counts = tables[d].agg(*[F.count_if(F.col(c).isNull()).alias(f"_{i}") for i, c in enumerate(cols)])
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_{i}").alias("null_rows"))
                          for i, c in enumerate(cols)])
        frames.append(counts.select(F.lit(d).alias("dataset"), F.inline(pairs)))
    return _union(frames)


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """Checked (dataset, column) pairs that have null rows, with the count."""
    return _null_counts(tables).where(F.col("null_rows") > 0)


def accepted_values_violations(df: DataFrame, dataset: str, column: str, accepted: list[str]) -> DataFrame:
    c = F.col(column)
    return (df.where(c.isNotNull() & ~c.isin(accepted)).groupBy(column).count()
            .select(F.lit(dataset).alias("dataset"), F.lit(column).alias("column_name"),
                    c.cast("string").alias("value"), F.col("count").alias("rows")))


def check_accepted_values(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([accepted_values_violations(tables[d], d, c, v) for d, c, v in ACCEPTED_VALUES_CHECKS])


def assert_no_negative_runs(fct_games: DataFrame) -> DataFrame:
    """Fact rows where either side's runs are negative; null runs pass."""
    return (fct_games.where((F.col("home_runs") < 0) | (F.col("away_runs") < 0))
            .select("game_id", "home_runs", "away_runs"))


def assert_win_pct_valid_range(standings: DataFrame) -> DataFrame:
    """Standings rows with a win rate outside [0, 1]; null passes."""
    return (standings.where((F.col("win_pct") < 0) | (F.col("win_pct") > 1))
            .select("team", "season_year", "win_pct"))


def quality_report(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame | None:
    """Failure count of each assertion on the given datasets, failing or not; all 39 if every dataset is given, None if none has any.

    Each dataset is read once for all of its not-null, accepted-value and row
    assertions (one global aggregate); each uniqueness check is one grouped
    count.  Datasets may hold equal rows once with their number; every row counts.
    """
    def rows_where(failing: Column) -> Callable[[DataFrame], Column]:
        return lambda df: F.coalesce(F.sum(F.when(failing, times(df))), F.lit(0))

    frames = []
    for d, c in (check for check in UNIQUE_CHECKS if check[0] in tables):
        n = unique_violations(tables[d], d, c).agg(F.count(F.lit(1)).alias("failures"))
        frames.append(n.select(F.lit("unique").alias("check"), F.lit(d).alias("dataset"),
                               F.lit(c).alias("column_name"), "failures"))
    per_dataset: dict[str, list[tuple[str, str | None, Callable[[DataFrame], Column]]]] = {}
    for d, c in NOT_NULL_CHECKS:
        per_dataset.setdefault(d, []).append(("not_null", c, rows_where(F.col(c).isNull())))
    for d, c, values in ACCEPTED_VALUES_CHECKS:
        outside = F.when(F.col(c).isNotNull() & ~F.col(c).isin(values), F.col(c))
        per_dataset.setdefault(d, []).append(("accepted_values", c, lambda df, outside=outside: F.count_distinct(outside)))
    per_dataset.setdefault("fct_games", []).append(
        ("no_negative_runs", None, rows_where((F.col("home_runs") < 0) | (F.col("away_runs") < 0))))
    per_dataset.setdefault("agg_team_season_stats", []).append(
        ("win_pct_range", None, rows_where((F.col("win_pct") < 0) | (F.col("win_pct") > 1))))
    for d, checks in ((d, checks) for d, checks in per_dataset.items() if d in tables):
        counts = tables[d].agg(*[count(tables[d]).alias(f"_{i}") for i, (_, _, count) in enumerate(checks)])
        rows = F.array(*[F.struct(F.lit(check).alias("check"), F.lit(d).alias("dataset"),
                                  F.lit(col).cast("string").alias("column_name"),
                                  F.col(f"_{i}").cast("long").alias("failures"))
                         for i, (check, col, _) in enumerate(checks)])
        frames.append(counts.select(F.inline(rows)))
    if not frames:
        return None
    return _union(frames).select("check", "dataset", "column_name", "failures",
                                 (F.col("failures") == 0).alias("passed"))


class QualityGateError(RuntimeError):
    """Raised when a run is asked to stop on failing assertions."""


def enforce(report: DataFrame) -> None:
    """Stop dependent loads when any assertion fails (only the failing rows reach the driver)."""
    enforce_rows(report.where(~F.col("passed")).collect())


def enforce_rows(report: list[Row]) -> None:
    """``enforce`` for the collected rows of a report."""
    failing = [r for r in report if not r["passed"]]
    if failing:
        detail = "; ".join(f"{r['check']} {r['dataset']}.{r['column_name']}: {r['failures']}" for r in failing)
        raise QualityGateError(f"{len(failing)} assertions failed: {detail}")


def rejected_source_rows(regular: DataFrame, postseason: DataFrame, schedules: DataFrame) -> DataFrame:
    """Source rows that staging drops, with the reason; repeats kept."""
    def dropped(df: DataFrame, source: str, need_start: bool) -> DataFrame:
        bad = F.col("gameId").isNull() | (F.col("startTime").isNull() if need_start else F.lit(False))
        reason = F.when(F.col("gameId").isNull(), F.lit("null gameId")).otherwise(F.lit("null startTime"))
        return df.where(bad).select(F.lit(source).alias("source"), reason.alias("reason"),
                                    "gameId", "startTime", "ingestSeq")
    return _union([dropped(regular, "games_wide", True), dropped(postseason, "games_post_wide", True),
                   dropped(schedules, "schedules", False)])


# DuckDB statement of the rejected rows.

REJECTED_SOURCE_ROWS_SQL = """
SELECT 'games_wide' AS source, CASE WHEN gameId IS NULL THEN 'null gameId' ELSE 'null startTime' END AS reason,
       gameId, startTime, ingestSeq FROM games_wide WHERE gameId IS NULL OR startTime IS NULL
UNION ALL
SELECT 'games_post_wide', CASE WHEN gameId IS NULL THEN 'null gameId' ELSE 'null startTime' END,
       gameId, startTime, ingestSeq FROM games_post_wide WHERE gameId IS NULL OR startTime IS NULL
UNION ALL
SELECT 'schedules', 'null gameId', gameId, startTime, ingestSeq FROM schedules WHERE gameId IS NULL"""
