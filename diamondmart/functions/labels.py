"""Classification rules as Column expressions.

Each rule is an ordered list of (condition, label) pairs folded into a CASE
chain: the first true condition wins and a null condition falls through to
the default label.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Divisions of the thirty clubs by short name, in the league's usual order.
DIVISIONS_BY_SHORT_NAME = {
    "AL East": ["Red Sox", "Yankees", "Blue Jays", "Rays", "Orioles"],
    "AL Central": ["White Sox", "Indians", "Tigers", "Royals", "Twins"],
    "AL West": ["Astros", "Angels", "Athletics", "Mariners", "Rangers"],
    "NL East": ["Braves", "Marlins", "Mets", "Phillies", "Nationals"],
    "NL Central": ["Cubs", "Reds", "Brewers", "Pirates", "Cardinals"],
    "NL West": ["Diamondbacks", "Rockies", "Dodgers", "Padres", "Giants"],
}
AL_DIVISIONS = ("AL East", "AL Central", "AL West")

# Division lookup of the league-comparison dashboard, which lists the AL East and
# AL Central by short name and the other four divisions by full club name.
DIVISIONS_AS_DASHBOARD_SPELLS = {
    "AL East": ["Red Sox", "Yankees", "Blue Jays", "Rays", "Orioles"],
    "AL Central": ["White Sox", "Indians", "Tigers", "Royals", "Twins"],
    "AL West": ["Houston Astros", "Los Angeles Angels", "Oakland Athletics", "Seattle Mariners",
                "Texas Rangers"],
    "NL East": ["Atlanta Braves", "Miami Marlins", "New York Mets", "Philadelphia Phillies",
                "Washington Nationals"],
    "NL Central": ["Chicago Cubs", "Cincinnati Reds", "Milwaukee Brewers", "Pittsburgh Pirates",
                   "St. Louis Cardinals"],
    "NL West": ["Arizona Diamondbacks", "Colorado Rockies", "Los Angeles Dodgers", "San Diego Padres",
                "San Francisco Giants"],
}
# American League clubs by full name as the league-comparison dashboard spells them.
AMERICAN_LEAGUE_FULL_NAMES = [
    "Boston Red Sox", "New York Yankees", "Toronto Blue Jays", "Tampa Bay Rays", "Baltimore Orioles",
    "Chicago White Sox", "Cleveland Guardians", "Detroit Tigers", "Kansas City Royals", "Minnesota Twins",
    "Houston Astros", "Los Angeles Angels", "Oakland Athletics", "Seattle Mariners", "Texas Rangers",
]


def classify(rules: Sequence[tuple[Column, str]], default: str) -> Column:
    """Searched CASE: first true condition wins, else the default label."""
    expr = None
    for cond, label in rules:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def at_least(value: Column, steps: Sequence[tuple[float, str]], default: str) -> Column:
    """Threshold ladder: the first step whose bound the value reaches."""
    return classify([(value >= float(bound), label) for bound, label in steps], default)


def at_most(value: Column, steps: Sequence[tuple[float, str]], default: str) -> Column:
    return classify([(value <= float(bound), label) for bound, label in steps], default)


def division(team: Column, table: dict[str, list[str]] = DIVISIONS_BY_SHORT_NAME) -> Column:
    return classify([(team.isin(names), div) for div, names in table.items()], "Unknown")


def league_short(team: Column) -> Column:
    """'AL' for the fifteen AL short names, else 'NL' (unlisted names included)."""
    al = [n for div in AL_DIVISIONS for n in DIVISIONS_BY_SHORT_NAME[div]]
    return classify([(team.isin(al), "AL")], "NL")


def league_full(team: Column) -> Column:
    return classify([(team.isin(AMERICAN_LEAGUE_FULL_NAMES), "American League")], "National League")


# Focus-season tier on the rounded win rate, and the playoff cut on season rank.
def focus_performance_tier(win_pct: Column) -> Column:
    return at_least(win_pct, [(0.600, "Excellent"), (0.550, "Good"), (0.500, "Average"),
                              (0.450, "Below Average")], "Poor")


def focus_playoff_status(rank: Column) -> Column:
    return classify([(rank <= 6, "Made Playoffs")], "Missed Playoffs")


# League-comparison tier on a percentile and its playoff label.
def percentile_tier(pct: Column) -> Column:
    return at_least(pct, [(90, "Elite"), (75, "Excellent"), (60, "Good"), (40, "Average"),
                          (25, "Below Average")], "Poor")


def league_playoff_status(rank: Column) -> Column:
    return classify([(rank <= 6, "Playoff Team")], "Non-Playoff")


# Team-analysis tiers on mean runs, games and the unrounded win rate.
def offense_tier(avg_runs: Column) -> Column:
    return at_least(avg_runs, [(5.5, "Excellent Offense"), (4.5, "Good Offense"), (4.0, "Average Offense"),
                               (3.5, "Below Average Offense")], "Poor Offense")


def games_tier(games: Column) -> Column:
    return at_least(games, [(162, "Full Season"), (100, "Most Season"), (50, "Half Season")], "Limited Games")


def win_rate_tier(win_rate: Column) -> Column:
    return at_least(win_rate, [(0.600, "Elite Win Rate"), (0.500, "Excellent Win Rate"),
                               (0.400, "Above Average Win Rate")], "Poor Win Rate")


def team_grade(games: Column, avg_runs: Column) -> Column:
    return classify([((games >= 150) & (avg_runs >= 5.0), "Elite Team"),
                     ((games >= 140) & (avg_runs >= 4.5), "Strong Team"),
                     ((games >= 120) & (avg_runs >= 4.0), "Good Team"),
                     (games >= 100, "Average Team")], "Below Average Team")


def consistency_rating(avg_runs: Column, win_rate: Column) -> Column:
    return classify([((avg_runs >= 5.0) & (win_rate >= 0.600), "Elite Consistency"),
                     ((avg_runs >= 4.5) & (win_rate >= 0.500), "Good Consistency"),
                     ((avg_runs >= 4.0) & (win_rate >= 0.400), "Average Consistency")], "Inconsistent")


# Game-level categories on total runs and the absolute margin.
def scoring_category(total_runs: Column) -> Column:
    return at_most(total_runs, [(5, "Low Scoring"), (10, "Normal Scoring"), (15, "High Scoring")],
                   "Very High Scoring")


def competitive_category(margin: Column) -> Column:
    return at_least(margin, [(10, "Blowout"), (5, "Comfortable Win"), (2, "Close Game")], "Very Close")


# Postseason round codes, with their game-level variants.
ROUND_NAMES = [(("WC", "WC-G"), "Wild Card"), (("DS", "DS-G"), "Division Series"),
               (("CS", "CS-G"), "Championship Series"), (("WS", "WS-G"), "World Series")]


def playoff_round(code: Column) -> Column:
    return classify([(code.isin(list(codes)), name) for codes, name in ROUND_NAMES], "Other")


def game_significance(winning_team: Column, code: Column, is_focus_game: Column, focus_team: str) -> Column:
    won = winning_team == F.lit(focus_team)
    return classify([(won & (code == "WS"), "Won World Series"),
                     (won & code.isin("CS", "CS-G"), "Won League Championship"),
                     (won & code.isin("DS", "DS-G"), "Won Division Series"),
                     (won & code.isin("WC", "WC-G"), "Won Wild Card"),
                     (is_focus_game, "Lost Playoff Game")], "Non-Red Sox Playoff Game")
