"""Season races between clubs: standard club names, daily division standings, previews, strengths and title dates.

All of them rest on counted games: the latest version of each game that is closed and has a winner and two
different known clubs.  Days and clubs of a season are few, so games are first reduced to totals for each club and day;
windows run over those totals alone.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from diamondmart.functions import labels as L
from diamondmart.functions.dates import utc_date, utc_year
from diamondmart.operators.joins import broadcast_if, persist_small
from diamondmart.operators.latest import latest_version
from diamondmart.operators.sides import per_side

CLUBS = [name for names in L.DIVISIONS_BY_SHORT_NAME.values() for name in names]


def club(name: Column) -> Column:
    """The standard short name that a club's name is or ends with, whatever its case and outer spaces; null if there is none."""
    ending = F.regexp_extract(F.lower(F.trim(name)), rf"(?:^| )({'|'.join(c.lower() for c in CLUBS)})\z", 1)
    return F.create_map(*[F.lit(text) for c in CLUBS for text in (c.lower(), c)])[ending]


def club_names(feeds: list[DataFrame]) -> DataFrame:
    """Every spelling of a club name in the feeds, with its club, division, league and number of appearances."""
    names = [feed.select(F.explode(F.array("homeTeamName", "awayTeamName")).alias("team_name")) for feed in feeds]
    counted = (reduce(DataFrame.unionByName, names).where("team_name is not null")
               .groupBy("team_name").agg(F.count("*").alias("appearances")).withColumn("club", club(F.col("team_name"))))
    return counted.select("team_name", "club", L.division(F.col("club")).alias("division"),
                          L.league_short(F.col("club")).alias("league"), "appearances")


def _is(status: str) -> Column:
    return F.lower(F.trim("status")) == status


def counted_games(raw_games: DataFrame) -> DataFrame:
    """(game_id, season_year, game_date, home, away, home_won) of the games that count."""
    latest = latest_version(raw_games.select("gameId", "startTime", F.col("gameStatus").alias("status"), "homeTeamName", "awayTeamName",
                                             "homeCurrentTotalRuns", "awayCurrentTotalRuns", "updatedAt", "ingestSeq"),
                            "gameId", ["updatedAt", "ingestSeq"])
    runs = F.col("homeCurrentTotalRuns"), F.col("awayCurrentTotalRuns")
    return (latest.where(_is("closed") & F.col("startTime").isNotNull() & (runs[0] != runs[1]))
            .select(F.col("gameId").alias("game_id"), utc_year(F.col("startTime")).alias("season_year"), utc_date(F.col("startTime")).alias("game_date"),
                    club(F.col("homeTeamName")).alias("home"), club(F.col("awayTeamName")).alias("away"), (runs[0] > runs[1]).alias("home_won"))
            .where("home <> away"))


def club_days(games: DataFrame, *by: str) -> DataFrame:
    """Wins and losses of each club on each day with games; ``by`` may add the ``opponent``."""
    sides = per_side(games, ["season_year", "game_date"],
                     home={"team": F.col("home"), "opponent": F.col("away"), "won": F.col("home_won")},
                     away={"team": F.col("away"), "opponent": F.col("home"), "won": ~F.col("home_won")})
    return (sides.groupBy("season_year", "game_date", "team", *by)
            .agg(F.count_if("won").alias("wins"), F.count_if(~F.col("won")).alias("losses")))


def running_records(days: DataFrame) -> DataFrame:
    """Wins and losses so far of every club of a season on every day with games, days off included."""
    dates = days.groupBy("season_year").agg(F.collect_set("game_date").alias("dates"))
    grid = days.select("season_year", "team").distinct().join(dates, "season_year").select("season_year", "team", F.explode("dates").alias("game_date"))
    so_far = Window.partitionBy("season_year", "team").orderBy("game_date")
    return (grid.join(days, ["season_year", "team", "game_date"], "left")
            .select("season_year", "game_date", "team", L.division(F.col("team")).alias("division"),
                    *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in ("wins", "losses")]))


def division_race(raw_games: DataFrame) -> DataFrame:
    """Every club's wins, losses, games behind and place in its division after every day with games."""
    table = Window.partitionBy("season_year", "game_date", "division")
    balance = F.col("wins") - F.col("losses")
    return (running_records(club_days(counted_games(raw_games)))
            .withColumn("games_behind", (F.max(balance).over(table) - balance) / F.lit(2.0))
            .withColumn("place", F.rank().over(table.orderBy("games_behind")).cast("long")))


def upcoming_games(raw_schedules: DataFrame) -> DataFrame:
    """(game_id, season_year, game_date, home_team, away_team) of games whose latest schedule entry is still to be played."""
    latest = latest_version(raw_schedules, "gameId", ["updatedAt", "ingestSeq"])
    return (latest.where(_is("scheduled") & F.col("startTime").isNotNull())
            .select(F.col("gameId").alias("game_id"), utc_year(F.col("startTime")).alias("season_year"), utc_date(F.col("startTime")).alias("game_date"),
                    club(F.col("homeTeamName")).alias("home_team"), club(F.col("awayTeamName")).alias("away_team")))


def records_before(points: DataFrame, days: DataFrame, by: list[str]) -> DataFrame:
    """Wins and losses of each (season_year, *by) before each ``game_date`` of ``points``; games of that day do not count."""
    keys = ["season_year", *by]
    rows = days.select(*keys, "game_date", "wins", "losses").unionByName(
        points.select(*keys, "game_date").distinct().withColumns({"wins": F.lit(0).cast("long"), "losses": F.lit(0).cast("long")}))
    rows = rows.groupBy(*keys, "game_date").agg(F.sum("wins").alias("wins"), F.sum("losses").alias("losses"))
    before = Window.partitionBy(*keys).orderBy(F.unix_date("game_date")).rangeBetween(Window.unboundedPreceding, -1)
    return rows.select(*keys, "game_date", *[F.sum(c).over(before).alias(c) for c in ("wins", "losses")])


def scheduled_games_preview(raw_schedules: DataFrame, raw_games: DataFrame) -> DataFrame:
    """Coming games with both clubs' records of the season so far and their earlier meetings."""
    games = upcoming_games(raw_schedules)
    meetings, small = persist_small(club_days(counted_games(raw_games), "opponent"))
    totals = meetings.groupBy("season_year", "game_date", "team").agg(F.sum("wins").alias("wins"), F.sum("losses").alias("losses"))
    sides = games.select("season_year", "game_date", F.explode(F.array("home_team", "away_team")).alias("team")).where("team is not null")
    records = records_before(sides, totals, ["team"])
    pairs = games.select("season_year", "game_date", F.col("home_team").alias("team"), F.col("away_team").alias("opponent")).dropna()

    def beside(rows: DataFrame, found: DataFrame, names: dict[str, str]) -> DataFrame:
        found = broadcast_if(found.select("season_year", "game_date", *[F.col(c).alias(n) for c, n in names.items()]), small)
        return rows.join(found, ["season_year", "game_date", *[n for n in names.values() if n.endswith("team")]], "left")

    games = beside(games, records, {"team": "home_team", "wins": "home_wins", "losses": "home_losses"})
    games = beside(games, records, {"team": "away_team", "wins": "away_wins", "losses": "away_losses"})
    games = beside(games, records_before(pairs, meetings, ["team", "opponent"]),
                   {"team": "home_team", "opponent": "away_team", "wins": "home_wins_vs_away", "losses": "away_wins_vs_home"})
    counts = ["home_wins", "home_losses", "away_wins", "away_losses", "home_wins_vs_away", "away_wins_vs_home"]
    return games.select("game_id", "game_date", "home_team", "away_team", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])


def _strengths(meetings: pd.DataFrame) -> pd.DataFrame:
    """Strengths of one season's clubs from their wins and losses against each opponent.

    Each club's expected wins, with one win and one loss against a fixed strength of 1 added, are made equal to its
    wins by Newton's method on the logarithms of the strengths.
    """
    teams = np.array(sorted(set(meetings["team"])))
    won = np.zeros((len(teams), len(teams)))
    won[np.searchsorted(teams, meetings["team"]), np.searchsorted(teams, meetings["opponent"])] = meetings["wins"]
    played, wins = won + won.T, won.sum(1)
    level = np.zeros(len(teams))
    for _ in range(100):
        chance = 1 / (1 + np.exp(level[None, :] - level[:, None]))
        even = 1 / (1 + np.exp(-level))
        missing = wins + 1 - (played * chance).sum(1) - 2 * even
        spread = played * chance * (1 - chance)
        step = np.linalg.solve(np.diag(spread.sum(1) + 2 * even * (1 - even)) - spread, missing)
        level += np.clip(step, -1, 1)
        if np.abs(step).max() < 1e-9:
            break
    strength = np.exp(level)
    return pd.DataFrame({"season_year": meetings["season_year"].iat[0], "team": teams, "games": played.sum(1).astype(int), "wins": wins.astype(int),
                         "strength": strength, "opponent_strength": played @ strength / played.sum(1)})


def club_strength(raw_games: DataFrame) -> DataFrame:
    """Strength of every club in each season, in which a club of strength s beats one of t with chance s / (s + t).

    A season is fitted from one row for each pair of clubs, however many games there are.
    """
    sides = club_days(counted_games(raw_games), "opponent").groupBy("season_year", "team", "opponent").agg(F.sum("wins").alias("wins"))
    return sides.groupBy("season_year").applyInPandas(
        _strengths, "season_year long, team string, games long, wins long, strength double, opponent_strength double")


def division_title_dates(raw_games: DataFrame, raw_schedules: DataFrame) -> DataFrame:
    """Season totals of every club, and the first day on which its division was won for certain or out of reach."""
    games = counted_games(raw_games)
    days = running_records(club_days(games))
    season = Window.partitionBy("season_year", "team")
    coming = (upcoming_games(raw_schedules).where("home_team <> away_team").join(games.select("game_id"), "game_id", "left_anti")
              .select("season_year", F.explode(F.array("home_team", "away_team")).alias("team"))
              .groupBy("season_year", "team").agg(F.count("*").alias("coming")))
    open_games = F.max(F.col("wins") + F.col("losses")).over(season) - F.col("wins") - F.col("losses") + F.coalesce("coming", F.lit(0))
    days = (days.join(coming, ["season_year", "team"], "left").withColumn("open", open_games)
            .withColumn("best", F.col("wins") - F.col("losses") + F.col("open")).withColumn("worst", F.col("wins") - F.col("losses") - F.col("open")))
    # The two best and two worst ends of a division tell each club those of its rivals.
    table = Window.partitionBy("season_year", "game_date", "division").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    days = days.withColumns({end: F.sort_array(F.collect_list(column).over(table), asc=False) for end, column in (("bests", "best"), ("worsts", "worst"))})

    def of_rivals(ends: str, own: str) -> Column:
        return F.when(F.get(ends, F.lit(0)) == F.col(own), F.get(ends, F.lit(1))).otherwise(F.get(ends, F.lit(0)))

    won = F.coalesce(F.col("worst") > of_rivals("bests", "best"), F.lit(True))
    lost = F.coalesce(F.col("best") < of_rivals("worsts", "worst"), F.lit(False))
    return (days.groupBy("season_year", "team", "division")
            .agg(F.max("wins").alias("wins"), F.max("losses").alias("losses"),
                 F.min(F.when(won, F.col("game_date"))).alias("clinched_on"), F.min(F.when(lost, F.col("game_date"))).alias("eliminated_on")))
