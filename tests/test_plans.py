"""Physical plans: broadcast joins, pushed-down scans, shared window exchanges and JVM-only expressions."""

from diamondmart import jobs
from diamondmart.plans import staging
from diamondmart.sources.feeds import read_feed
from tests.conftest import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_joins_teams_by_broadcast_without_shuffling_games(spark):
    p = plan(jobs._fct_games(spark, data_dir("sf0.001")))
    assert p.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in p


def test_staging_scan_reads_only_needed_columns_and_pushes_filters(spark):
    raw = read_feed(spark, data_dir("sf0.001"), "games_wide")
    p = plan(staging.stg_games(raw).select("game_id", "home_runs"))
    assert "PushedFilters: [IsNotNull(gameId), IsNotNull(startTime)]" in p
    assert "ReadSchema: struct<gameId:string,startTime:timestamp,homeCurrentTotalRuns:bigint" in p
    assert "venueName" not in p


def test_standings_scan_the_games_once(spark):
    """Both sides come from one scan of the game rows (the team list has its own, small scan)."""
    p = plan(jobs._standings(spark, data_dir("sf0.001")))
    game_scans = [line for line in p.splitlines() if "FileScan parquet" in line and "homeCurrentTotalRuns" in line]
    assert len(game_scans) == 1
    assert "inline(array(struct(is_home" in p


def test_no_python_evaluation_in_any_query(spark):
    src = data_dir("sf0.001")
    for name in ["dash_game_analysis", "dash_team_analysis", "replay_daily_loads", "schedule_vs_results",
                 "quality_report", "duplicate_game_report"]:
        p = plan(getattr(jobs, name)(spark, src))
        assert "EvalPython" not in p and "PythonUDF" not in p, name


def test_incremental_reads_prune_month_folders(spark):
    from datetime import date

    from diamondmart.session import new_work_dir
    from diamondmart.sources.tables import read_table_months, read_table_since, write_by_month
    fct = jobs._fct_games(spark, data_dir("sf0.001"))
    path = new_work_dir(spark, "pruning")
    write_by_month(fct, path, "game_date", "game_month", ["home_team", "season_year"], "game_id")
    for df, expected in [(read_table_months(spark, path, "game_month", fct.schema, [date(2019, 9, 1)]),
                          "(game_month#"),
                         (read_table_since(spark, path, "game_month", date(2019, 9, 14)), ">= 2019-09-01")]:
        scan = [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines()
                if "FileScan parquet" in line][0]
        assert "PartitionFilters: [isnotnull(game_month" in scan
        assert expected in scan


def test_the_incremental_dashboard_builds_the_fact_once(spark, monkeypatch):
    built, counted_games = [], jobs.facts.counted_games
    monkeypatch.setattr(jobs.facts, "counted_games", lambda *args: built.append(args) or counted_games(*args))
    jobs.dash_game_analysis_incremental(spark, data_dir("sf0.001"))
    # Once from the feed and once from the next delivery.
    assert len(built) == 2
