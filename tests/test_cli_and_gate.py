"""The command line builds the warehouse, and the quality gate stops a run on failing assertions."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from diamondmart import cli, jobs
from diamondmart.plans import daily, quality
from diamondmart.session import new_work_dir
from diamondmart.sources import feeds
from diamondmart.sources.files import Files
from tests.conftest import data_dir


def test_cli_full_build_prints_every_dataset(spark, capsys):
    root = new_work_dir(spark, "cli-warehouse")
    assert cli.main(["full-build", "--source", data_dir("sf0.001"), "--warehouse", root,
                     "--load-time", "2019-09-23T06:00:00+00:00"]) == 0
    lines = [line.split("\t") for line in capsys.readouterr().out.strip().splitlines()]
    assert [name for name, _ in lines] == daily.DATASETS
    assert all(int(rows) >= 0 for _, rows in lines)


def test_gate_stops_on_failing_assertions(spark):
    report = jobs.quality_report(spark, data_dir("odd"))
    with pytest.raises(quality.QualityGateError, match="unique games_wide.gameId"):
        quality.enforce(report)


def test_full_build_can_stop_on_failure(spark):
    src = data_dir("odd")
    sources = {n: feeds.read_feed(spark, src, n) for n in (feeds.REGULAR, feeds.POSTSEASON, feeds.SCHEDULES)}
    from datetime import datetime, timezone
    root = new_work_dir(spark, "gate-warehouse")
    with pytest.raises(quality.QualityGateError):
        daily.daily_full_build(spark, sources, root, datetime(2019, 9, 23, tzinfo=timezone.utc), stop_on_failure=True)
    written = set(Files(spark).children(root))
    # The game feeds fail their own checks, so nothing that reads them is written.
    assert {name for name in written if not name.startswith("_")} <= {"raw_schedules", "dim_dates", "rejected_source_rows", "quality_report"}


def test_stored_tables_are_checked_copied_and_restored(spark, capsys):
    """Damage to a stored fact is found by the check and undone from the day's copy."""
    root, backups = new_work_dir(spark, "upkeep-warehouse"), new_work_dir(spark, "upkeep-backups")
    assert cli.main(["full-build", "--source", data_dir("sf0.001"), "--warehouse", root]) == 0
    assert cli.main(["snapshot", "--warehouse", root, "--snapshots", backups, "--day", "2019-09-23"]) == 0
    wh = daily.Warehouse(spark, root)
    good = wh.read("fct_games").count()
    negative = lambda: daily.check_warehouse(spark, root).where("check = 'no_negative_runs'").first()["failures"]
    before = negative()
    wh.write("fct_games", wh.read("fct_games").withColumn("home_runs", F.lit(-1).cast("long")).limit(50))
    assert negative() == 50
    assert cli.main(["check", "--warehouse", root]) == 2
    assert cli.main(["restore", "--warehouse", root, "--snapshots", backups, "--day", "2019-09-25", "--tables", "fct_games"]) == 0
    assert wh.read("fct_games").count() == good and negative() == before
    with pytest.raises(ValueError, match="no snapshot to restore"):
        daily.restore_tables(spark, root, backups, ["fct_games"], date(2019, 10, 30))
    capsys.readouterr()
    assert cli.main(["expire", "--snapshots", backups, "--day", "2019-10-30"]) == 0
    assert capsys.readouterr().out == ""


def test_failed_replace_leaves_the_old_table(spark):
    wh = daily.Warehouse(spark, new_work_dir(spark, "replace-warehouse"))
    games = spark.sql("SELECT 'a' game_id, DATE'2018-07-01' game_date, 'Mets' home_team, 2018 season_year")
    broken = games.withColumn("game_id", F.raise_error(F.lit("stopped midway")).cast("string"))
    for name in ("fct_games", "dim_teams"):
        wh.write(name, games)
        with pytest.raises(Exception, match="stopped midway"):
            wh.write(name, broken)
        assert wh.read(name).count() == 1
        wh.write(name, games.withColumn("game_date", F.lit(date(2018, 8, 1))))
        assert [r.game_date for r in wh.read(name).collect()] == [date(2018, 8, 1)]


def test_daily_runs_are_repeatable(spark):
    """Rerunning the full build, and the next day's run, over the same warehouse changes nothing."""
    from datetime import datetime, timezone
    src = data_dir("sf0.001")
    sources = {n: feeds.read_feed(spark, src, n) for n in (feeds.REGULAR, feeds.POSTSEASON, feeds.SCHEDULES)}
    root = new_work_dir(spark, "rerun-warehouse")
    t0, t1 = datetime(2019, 9, 23, 6, tzinfo=timezone.utc), datetime(2019, 9, 24, 6, tzinfo=timezone.utc)
    counts = lambda df: sorted(tuple(r) for r in df.collect())
    first = counts(daily.daily_full_build(spark, sources, root, t0))
    assert counts(daily.daily_full_build(spark, sources, root, t0)) == first
    day2 = dict(sources)
    day2[feeds.REGULAR] = daily.game_feed_with_updates(sources[feeds.REGULAR],
                                                       feeds.read_feed(spark, src, feeds.UPDATES))
    after = counts(daily.daily_incremental_run(spark, day2, root, t1))
    fact = spark.read.parquet(f"{root}/fct_games").drop("game_month")
    before_rerun = sorted(tuple(r) for r in fact.collect())
    assert counts(daily.daily_incremental_run(spark, day2, root, t1)) == after
    assert sorted(tuple(r) for r in spark.read.parquet(f"{root}/fct_games").drop("game_month").collect()) \
        == before_rerun
