"""Classification ladders at, just below and just above each bound."""

import pytest
from pyspark.sql import functions as F

from diamondmart.functions import labels as L


def _label(spark, fn, *values):
    cols = [F.lit(v) for v in values]
    return spark.range(1).select(fn(*cols).alias("x")).first()["x"]


@pytest.mark.parametrize("value, expected", [
    (0.600, "Excellent"), (0.599, "Good"), (0.550, "Good"), (0.549, "Average"), (0.500, "Average"),
    (0.499, "Below Average"), (0.450, "Below Average"), (0.449, "Poor"), (None, "Poor")])
def test_focus_tier(spark, value, expected):
    assert _label(spark, lambda c: L.focus_performance_tier(c.cast("double")), value) == expected


@pytest.mark.parametrize("value, expected", [
    (90.0, "Elite"), (89.9, "Excellent"), (75.0, "Excellent"), (60.0, "Good"), (59.9, "Average"), (40.0, "Average"),
    (25.0, "Below Average"), (24.9, "Poor"), (None, "Poor")])
def test_percentile_tier(spark, value, expected):
    assert _label(spark, lambda c: L.percentile_tier(c.cast("double")), value) == expected


@pytest.mark.parametrize("total, expected", [
    (5, "Low Scoring"), (6, "Normal Scoring"), (10, "Normal Scoring"), (11, "High Scoring"), (15, "High Scoring"),
    (16, "Very High Scoring"), (None, "Very High Scoring")])
def test_scoring_category(spark, total, expected):
    assert _label(spark, lambda c: L.scoring_category(c.cast("long")), total) == expected


@pytest.mark.parametrize("margin, expected", [
    (10, "Blowout"), (9, "Comfortable Win"), (5, "Comfortable Win"), (4, "Close Game"), (2, "Close Game"),
    (1, "Very Close"), (0, "Very Close"), (None, "Very Close")])
def test_competitive_category(spark, margin, expected):
    assert _label(spark, lambda c: L.competitive_category(c.cast("long")), margin) == expected


@pytest.mark.parametrize("games, runs, expected", [
    (150, 5.0, "Elite Team"), (150, 4.99, "Strong Team"), (140, 4.5, "Strong Team"), (139, 4.5, "Good Team"),
    (120, 4.0, "Good Team"), (120, 3.99, "Average Team"), (100, 1.0, "Average Team"), (99, 9.0, "Below Average Team")])
def test_team_grade(spark, games, runs, expected):
    assert _label(spark, lambda g, r: L.team_grade(g.cast("long"), r.cast("double")), games, runs) == expected


@pytest.mark.parametrize("runs, rate, expected", [
    (5.0, 0.6, "Elite Consistency"), (5.0, 0.59, "Good Consistency"), (4.5, 0.5, "Good Consistency"),
    (4.49, 0.9, "Average Consistency"), (4.0, 0.4, "Average Consistency"), (3.99, 0.9, "Inconsistent")])
def test_consistency(spark, runs, rate, expected):
    assert _label(spark, lambda a, b: L.consistency_rating(a.cast("double"), b.cast("double")), runs, rate) == expected


@pytest.mark.parametrize("code, expected", [
    ("WC", "Wild Card"), ("WC-G", "Wild Card"), ("DS-G", "Division Series"), ("CS", "Championship Series"),
    ("WS", "World Series"), ("ws", "Other"), (None, "Other"), ("POSTSEASON", "Other")])
def test_playoff_round(spark, code, expected):
    assert _label(spark, lambda c: L.playoff_round(c.cast("string")), code) == expected


@pytest.mark.parametrize("winner, code, expected", [
    ("Red Sox", "WS", "Won World Series"), ("Red Sox", "WS-G", "Lost Playoff Game"),
    ("Red Sox", "CS-G", "Won League Championship"), ("Red Sox", "DS", "Won Division Series"),
    ("Red Sox", "WC", "Won Wild Card"), ("Yankees", "WS", "Lost Playoff Game"),
    ("Red Sox", "POSTSEASON", "Lost Playoff Game")])
def test_game_significance(spark, winner, code, expected):
    got = _label(spark, lambda w, c: L.game_significance(w, c, F.lit(True), "Red Sox"), winner, code)
    assert got == expected


@pytest.mark.parametrize("name, division, league", [
    ("Red Sox", "AL East", "AL"), ("Twins", "AL Central", "AL"), ("Rangers", "AL West", "AL"),
    ("Mets", "NL East", "NL"), ("Giants", "NL West", "NL"), ("Boston Red Sox", "Unknown", "NL"),
    ("red sox", "Unknown", "NL"), ("Harbor Hawks", "Unknown", "NL")])
def test_short_name_lookups(spark, name, division, league):
    assert _label(spark, lambda c: L.division(c), name) == division
    assert _label(spark, lambda c: L.league_short(c), name) == league


@pytest.mark.parametrize("name, division, league", [
    ("Red Sox", "AL East", "National League"), ("Houston Astros", "AL West", "American League"),
    ("Boston Red Sox", "Unknown", "American League"), ("Giants", "Unknown", "National League")])
def test_dashboard_name_lookups(spark, name, division, league):
    assert _label(spark, lambda c: L.division(c, L.DIVISIONS_AS_DASHBOARD_SPELLS), name) == division
    assert _label(spark, lambda c: L.league_full(c), name) == league
