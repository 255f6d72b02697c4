"""Game outcome and the focus club's point of view."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def winning_team(home_team: Column, away_team: Column, home_runs: Column, away_runs: Column) -> Column:
    """Winner's name, or 'TIE' when the runs are equal or either is null."""
    return (F.when(home_runs > away_runs, home_team)
            .when(away_runs > home_runs, away_team)
            .otherwise(F.lit("TIE")))


def win_type(home_runs: Column, away_runs: Column) -> Column:
    return (F.when(home_runs > away_runs, F.lit("HOME"))
            .when(away_runs > home_runs, F.lit("AWAY"))
            .otherwise(F.lit("TIE")))


def is_true(c: Column) -> Column:
    """TRUE only for a true value; null counts as not true."""
    return F.coalesce(c, F.lit(False))


def focus_side(home_flag: Column, away_flag: Column, when_home: Column, when_away: Column) -> Column:
    """Pick the focus club's value: home when its home flag is true, else away."""
    return (F.when(is_true(home_flag), when_home)
            .when(is_true(away_flag), when_away))
