"""Feed schema checks run before anything is written, and raw loads keep every row."""

import os

import pytest
from pyspark.sql import functions as F

from diamondmart import jobs
from diamondmart.plans import daily
from diamondmart.session import new_work_dir
from diamondmart.sources import feeds
from tests.conftest import data_dir


def test_schema_check_reports_missing_and_mistyped_columns(spark):
    games = feeds.read_feed(spark, data_dir("sf0.001"), "games_wide")
    # Made-up broken feed: one required column dropped, one run column stored as text.
    broken = games.drop("venueId").withColumn("attendance", F.col("attendance").cast("string"))
    rows = feeds.source_schema_check(spark, {"games_wide": broken}).collect()
    assert sorted(tuple(r) for r in rows) == [("games_wide", "attendance", "wrong type", "string"),
                                              ("games_wide", "venueId", "missing", None)]
    # Extra or reordered columns never change the result.
    reordered = games.select(*reversed(games.columns)).withColumn("extra", F.lit(1))
    assert feeds.source_schema_check(spark, {"games_wide": reordered}).count() == 0


def test_raw_load_refuses_a_broken_feed_before_writing(spark):
    games = feeds.read_feed(spark, data_dir("sf0.001"), "games_wide").drop("homeTeamId")
    path = new_work_dir(spark, "raw-broken")
    with pytest.raises(ValueError, match="homeTeamId"):
        daily.load_raw(games, feeds.REGULAR, path)
    assert not os.path.exists(path.removeprefix("file:"))


def test_raw_load_keeps_the_multiset_of_rows(spark):
    src = data_dir("odd")
    loaded = jobs.load_raw_games(spark, src)
    original = feeds.read_feed(spark, src, "games_wide")
    assert loaded.columns == original.columns
    assert loaded.exceptAll(original).count() == 0 and original.exceptAll(loaded).count() == 0


def test_dates_are_utc_whatever_the_session_zone(spark):
    from diamondmart.oracles import ORACLE_SQL
    from tests.oracle import assert_same
    src = data_dir("odd")
    saved = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        for name in ("stg_games", "replay_daily_loads", "load_raw_games"):
            assert_same(getattr(jobs, name)(spark, src), src, ORACLE_SQL[name])
    finally:
        spark.conf.set("spark.sql.session.timeZone", saved)


def test_calendar_matches_its_statement(spark):
    from diamondmart.plans import dimensions
    from tests.oracle import assert_same
    cal = dimensions.dim_dates(spark)
    assert cal.count() == 10951
    assert cal.agg({"date": "max"}).first()[0].isoformat() == "2029-12-24"
    assert_same(cal, data_dir("sf0.001"), dimensions.DIM_DATES_SQL)
