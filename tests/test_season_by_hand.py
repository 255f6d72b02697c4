"""The mart over a small made-up season, with every expected row worked out by hand."""

from datetime import datetime, timezone

import pytest

from diamondmart import jobs
from diamondmart.plans import daily, quality
from diamondmart.session import new_work_dir
from diamondmart.sources import feeds
from diamondmart.sources.feeds import GAME_FEED_SCHEMA

#: (id, year, day of July, home, away, current runs of both, final runs of both, attendance); the sides' ids are their names, but for one.
GAMES = [
    ("a", 2018, 1, "Red Sox", "Rays", 5, 3, 6, 3, 100),
    ("b", 2018, 2, "Red Sox", "Rays", 2, 4, 2, 4, 201),
    ("c", 2018, 3, "Rays", "Red Sox", 1, 7, 1, 7, None),
    ("d", 2018, 4, "Rays", "Mets", 3, 3, 4, 3, 50),
    ("d", 2018, 4, "Rays", "Mets", 3, 3, 4, 3, 50),
    ("e", 2018, 5, "Mets", "Red Sox", -1, 2, 0, 2, 10),
    (None, 2018, 6, "Mets", "Rays", 1, 0, 1, 0, 10),
    ("f", 2019, 1, "Red Sox", "Mets", 4, 1, 4, 1, 300),
    ("g", 2019, 2, "Mets", "Red Sox", None, None, None, None, None),
]


def season(spark):
    names = [f.name for f in GAME_FEED_SCHEMA.fields]
    rows = []
    for seq, (gid, year, day, home, away, h, a, final_h, final_a, seats) in enumerate(GAMES):
        when = datetime(year, 7, day, 18, tzinfo=timezone.utc)
        known = {"gameId": gid, "startTime": when, "gameStatus": "closed", "homeTeamName": home, "awayTeamName": away, "homeTeamId": home,
                 "awayTeamId": away, "homeCurrentTotalRuns": h, "awayCurrentTotalRuns": a, "homeFinalRuns": final_h, "awayFinalRuns": final_a,
                 "attendance": seats, "updatedAt": when, "ingestSeq": seq}
        rows.append(tuple(known.get(n) for n in names))
    return spark.createDataFrame(rows, GAME_FEED_SCHEMA)


@pytest.fixture(scope="module")
def folder(spark):
    path = new_work_dir(spark, "season")
    games = season(spark)
    games.write.parquet(f"{path}/games_wide.parquet")
    games.where("gameId in ('a', 'c', 'd')").write.parquet(f"{path}/games_post_wide.parquet")
    games.selectExpr("gameId", "startTime", "homeTeamName", "awayTeamName", "gameStatus AS status", "updatedAt", "ingestSeq").write.parquet(
        f"{path}/schedules.parquet")
    return path


def test_facts(spark, folder):
    rows = jobs.fct_games(spark, folder).select("game_id", "home_is_redsox", "away_is_redsox", "home_team_division", "away_team_division",
                                                "total_runs", "run_differential", "winning_team", "win_type", "game_type").collect()
    assert sorted(map(tuple, rows)) == [
        ("a", True, False, "AL East", "AL East", 8, 2, "Red Sox", "HOME", "REGULAR"),
        ("b", True, False, "AL East", "AL East", 6, 2, "Rays", "AWAY", "REGULAR"),
        ("c", False, True, "AL East", "AL East", 8, 6, "Red Sox", "AWAY", "REGULAR"),
        ("d", False, False, "AL East", "NL East", 6, 0, "TIE", "TIE", "REGULAR"),
        ("d", False, False, "AL East", "NL East", 6, 0, "TIE", "TIE", "REGULAR"),
        ("e", False, True, "NL East", "AL East", 1, 3, "Red Sox", "AWAY", "REGULAR"),
        ("f", True, False, "AL East", "NL East", 5, 3, "Red Sox", "HOME", "REGULAR"),
        ("g", False, True, "NL East", "AL East", None, None, "TIE", "TIE", "REGULAR")]
    rows = jobs.fct_postseason_games(spark, folder).select("game_id", "season_year", "winning_team", "game_type", "away_is_redsox").collect()
    assert sorted(map(tuple, rows)) == [("a", 2018, "Red Sox", "POSTSEASON", False), ("c", 2018, "Red Sox", "POSTSEASON", True),
                                        ("d", 2018, "TIE", "POSTSEASON", False), ("d", 2018, "TIE", "POSTSEASON", False)]


def test_standings_count_rows(spark, folder):
    rows = [tuple(r) for r in jobs.agg_team_season_stats(spark, folder).orderBy("season_year", "season_rank").collect()]
    assert rows == [
        # season, club, games at home, away and in all, wins, losses, rate, runs scored, conceded, difference, attendance (mean, sum), rank
        (2018, "Red Sox", 2, 2, 4, 3, 1, 0.75, 16, 7, 9, 150.5, 301, 1),
        (2018, "Rays", 3, 2, 5, 1, 4, 0.2, 14, 20, -6, 50.0, 100, 2),
        (2018, "Mets", 1, 2, 3, 0, 3, 0.0, 5, 8, -3, 10.0, 10, 3),
        (2019, "Red Sox", 1, 1, 2, 1, 1, 0.5, None, None, None, 300.0, 300, 1),
        (2019, "Mets", 1, 1, 2, 0, 2, 0.0, None, None, None, None, None, 2)]


def test_latest_versions_count_once(spark, folder):
    rows = {r.team: (r.total_games, r.total_wins) for r in jobs.standings_from_latest_versions(spark, folder).where("season_year = 2018").collect()}
    assert rows == {"Red Sox": (4, 3), "Rays": (4, 1), "Mets": (2, 0)}


def test_team_stats_use_final_runs_of_all_rows(spark, folder):
    rows = {(r.season_year, r.team): tuple(r)[2:] for r in jobs.agg_team_stats(spark, folder).collect()}
    assert rows == {(2018, "Red Sox"): (4, 17, (4 + 4.5) / 2, 3), (2018, "Rays"): (6, 16, (3 + 7 / 3) / 2, 3), (2018, "Mets"): (4, 7, (0.5 + 3) / 2, 1),
                    (2019, "Red Sox"): (2, 4, 4.0, 1), (2019, "Mets"): (2, 1, 1.0, 0)}


def test_focus_club_seasons(spark, folder):
    rows = [(r.season_year, r.win_pct, r.league_rank, r.win_pct_change, r.win_pct_3yr_avg) for r in jobs.agg_focus_team_performance(spark, folder).collect()]
    assert rows == [(2018, 0.75, 1, None, 0.75), (2019, 0.5, 1, -0.25, 0.625)]
    rows = [(r.season_year, r.win_pct_change, r.win_pct_2yr_change, r.performance_tier, r.playoff_status)
            for r in jobs.dash_focus_overview(spark, folder).orderBy("season_year").collect()]
    assert rows == [(2018, None, None, "Excellent", "Made Playoffs"), (2019, -0.25, None, "Average", "Made Playoffs")]


FAILURES = {
    ("unique", "games_wide", "gameId"): 1, ("unique", "stg_games", "game_id"): 1, ("unique", "stg_postseason", "game_id"): 1,
    ("unique", "fct_games", "game_id"): 1, ("unique", "fct_postseason_games", "game_id"): 1,
    ("not_null", "games_wide", "gameId"): 1, ("not_null", "schedules", "gameId"): 1, ("not_null", "stg_games", "home_runs"): 1,
    ("not_null", "stg_games", "away_runs"): 1, ("not_null", "fct_games", "home_runs"): 1, ("not_null", "fct_games", "away_runs"): 1,
    ("no_negative_runs", "fct_games", None): 1}


def test_assertions_count_their_failures(spark, folder):
    rows = jobs.quality_report(spark, folder).collect()
    assert len(rows) == 39 and all(r.passed == (r.failures == 0) for r in rows)
    assert {tuple(r)[:3]: r.failures for r in rows if r.failures} == FAILURES
    assert sorted(map(tuple, jobs.check_unique(spark, folder).where("dataset = 'fct_games'").collect())) == [("fct_games", "game_id", "d", 2)]
    assert {(r.dataset, r.column_name): r.null_rows for r in jobs.check_not_null(spark, folder).collect()} == {
        key[1:]: n for key, n in FAILURES.items() if key[0] == "not_null"}
    assert jobs.check_accepted_values(spark, folder).count() == 0
    assert [tuple(r) for r in jobs.assert_no_negative_runs(spark, folder).collect()] == [("e", -1, 2)]
    assert jobs.assert_win_pct_valid_range(spark, folder).count() == 0
    draws = season(spark).selectExpr("gameId AS game_id", "'DRAW' AS win_type")
    assert [tuple(r)[2:] for r in quality.accepted_values_violations(draws, "fct_games", "win_type", ["TIE"]).collect()] == [("DRAW", 9)]


def build(spark, games, root, **options):
    sources = {feeds.REGULAR: games, feeds.POSTSEASON: games.limit(0), feeds.SCHEDULES: games.limit(0).withColumnRenamed("gameStatus", "status")}
    return daily.gated_full_build(spark, sources, root, datetime(2019, 9, 23, tzinfo=timezone.utc), **options)


def test_everything_behind_a_failed_check_is_skipped_and_stays(spark):
    root = new_work_dir(spark, "gated")
    sound = season(spark).where("gameId in ('a', 'b', 'c')")
    assert {r.status for r in build(spark, sound, root).collect()} == {"passed"}
    wh = daily.Warehouse(spark, root)
    before = {name: sorted(map(str, wh.read(name).collect())) for name in daily.DATASETS if name not in daily.STAGING_VIEWS}
    # A made-up game with negative runs breaks an assertion on the fact alone.
    states = {r.dataset: tuple(r)[1:] for r in build(spark, season(spark).where("gameId in ('a', 'b', 'c', 'e')"), root).collect()}
    skipped = {"agg_team_season_stats", "agg_focus_team_performance", "dash_focus_overview", "dash_league_comparison", "dash_game_analysis"}
    assert {name for name, state in states.items() if state == ("skipped", None, None)} == skipped
    assert states["fct_games"] == ("failed", 4, 1) and states["dash_team_analysis"][0] == "passed"
    assert all(sorted(map(str, wh.read(name).collect())) == before[name] for name in skipped)
    # A repeated game is found in the feed itself, so only what does not read it is built.
    states = {r.dataset: r.status for r in build(spark, season(spark), root).collect()}
    assert {name for name, status in states.items() if status != "skipped"} == {
        "raw_games_post_wide", "raw_schedules", "stg_postseason", "stg_schedules", "dim_dates"}
