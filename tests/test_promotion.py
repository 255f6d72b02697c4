"""Test builds are compared row by row, repeats counted, and take production's place even after a stop."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from diamondmart import cli, jobs
from diamondmart.plans import daily, promotion
from diamondmart.session import new_work_dir
from diamondmart.settings import FIRST_LOAD_TIME
from diamondmart.sources import feeds
from diamondmart.sources.files import Files


def test_repeats_and_nulls_count_in_changes(spark):
    kind = "a string, b int, loaded_at int"
    before = spark.createDataFrame([("x", 1, 1), ("x", 1, 1), ("x", 1, 1), (None, None, 1), ("y ", 2, 1)], kind)
    after = spark.createDataFrame([("x", 1, 2), (None, None, 2), (None, None, 2), ("y", 2, 2)], kind)
    assert promotion.changed_rows("t", before, after).first() == ("t", 5, 4, 3, 2)
    assert promotion.changed_rows("t", before, before.limit(0)).first() == ("t", 5, 0, 5, 0)
    assert promotion.changed_rows("t", after.limit(0), after.limit(0)).first() == ("t", 0, 0, 0, 0)
    assert promotion.changed_rows("t", before, before.withColumn("c", F.lit(None).cast("int"))).first() == ("t", 5, 5, 0, 0)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_changes_equal_a_plain_comparison(spark, folder, request):
    source = request.getfixturevalue(folder)
    found = {r.table_name: tuple(r)[1:] for r in jobs.promote_dev_build(spark, source).collect()}
    assert list(found) == promotion.MART_TABLES and found["dim_dates"][2:] == (0, 0)

    sources = {n: feeds.read_feed(spark, source, n) for n in (feeds.REGULAR, feeds.POSTSEASON)}
    games = sources[feeds.REGULAR]
    both = games.union(feeds.read_feed(spark, source, feeds.UPDATES).select(games.columns))
    names = ["dim_teams", "fct_games", "agg_team_season_stats", "agg_team_stats"]
    count = lambda feed: {name: Counter(map(tuple, df.drop("loaded_at").collect())) for name, df in daily.build_tables(
        spark, sources | {feeds.REGULAR: feed}, new_work_dir(spark, "plain"), names, FIRST_LOAD_TIME).items()}
    old, new = count(games), count(both)
    for name in names:
        assert found[name] == (old[name].total(), new[name].total(), (old[name] - new[name]).total(), (new[name] - old[name]).total())


def _tables(spark, root, value):
    for name in ("dim_teams", "agg_team_stats"):
        daily.Warehouse(spark, root).write(name, spark.range(value).select(F.lit(value).alias("v")))
    return root


def _rows(spark, root):
    return [daily.Warehouse(spark, root).read(name).count() for name in ("dim_teams", "agg_team_stats")]


@pytest.mark.parametrize("stop_at", range(1, 8))
def test_a_stopped_promotion_is_completed(spark, monkeypatch, stop_at):
    names = ["dim_teams", "agg_team_stats"]
    live, test = (_tables(spark, new_work_dir(spark, "promotion"), n) for n in (2, 3))
    rename, calls = Files.rename, []

    def stopping(self, src, dst):
        calls.append(src)
        if len(calls) == stop_at:
            raise OSError("stopped by the test")
        rename(self, src, dst)

    with monkeypatch.context() as m:
        m.setattr(Files, "rename", stopping)
        try:
            promotion.promote(spark, live, test, names)
        except OSError:
            pass
    promotion.finish_promotion(spark, live)
    if stop_at == 1:  # nothing was planned yet
        assert _rows(spark, live) == [2, 2] and _rows(spark, test) == [3, 3]
        return
    assert _rows(spark, live) == [3, 3]
    (replaced,) = Files(spark).children(f"{live}/_replaced")
    assert _rows(spark, f"{live}/_replaced/{replaced}") == [2, 2]


def test_command_line_promotes_and_brings_back(spark, capsys):
    live, test = (_tables(spark, new_work_dir(spark, "promotion"), n) for n in (2, 3))
    options = ["--warehouse", live, "--tables", "dim_teams", "agg_team_stats", "--test-build"]
    assert cli.main(["compare", *options, test]) == 0 and _rows(spark, live) == [2, 2]
    assert cli.main(["promote", *options, test]) == 0 and _rows(spark, live) == [3, 3]
    assert capsys.readouterr().out.splitlines() == ["dim_teams\t2\t3\t2\t3", "agg_team_stats\t2\t3\t2\t3"] * 2
    with pytest.raises(ValueError, match="lacks dim_teams"):
        promotion.promote(spark, live, test, ["dim_teams"])
    (replaced,) = Files(spark).children(f"{live}/_replaced")
    promotion.promote(spark, live, f"{live}/_replaced/{replaced}", ["dim_teams", "agg_team_stats"])
    assert _rows(spark, live) == [2, 2]
