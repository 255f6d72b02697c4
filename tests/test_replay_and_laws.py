"""Brute-force and law checks for queries without a single SQL statement of their own."""

from datetime import date, datetime, timezone

import pandas as pd
from pyspark.sql import functions as F

from diamondmart import jobs
from diamondmart.plans import analysis, staging
from diamondmart.sources.feeds import read_feed
from tests.conftest import data_dir


def brute_force_replay(rows: pd.DataFrame) -> list[tuple]:
    """Run the strict high-water upsert one arrival day at a time."""
    target = None
    for day in sorted(rows["arrival_date"].unique()):
        batch = rows[rows["arrival_date"] == day]
        if target is None:
            target = batch.copy()
            continue
        mark = target["game_date"].max()
        kept = batch[batch["game_date"] > mark]
        target = pd.concat([target[~target["game_id"].isin(kept["game_id"])], kept])
    cols = ["game_id", "game_date", "home_team", "away_team", "home_runs", "away_runs", "arrival_date"]
    return sorted(tuple(r) for r in target[cols].itertuples(index=False, name=None))


def _utc(y, m, d, h=12):
    return datetime(y, m, d, h, tzinfo=timezone.utc)


def test_replay_matches_day_by_day_loop_on_built_rows(spark):
    # Made-up deliveries: repeats on one day, a correction that arrives later, a late game and a move.
    rows = [
        ("g1", date(2019, 4, 1), "Red Sox", "Rays", 1, 0, _utc(2019, 4, 1)),
        ("g1", date(2019, 4, 1), "Red Sox", "Rays", 1, 0, _utc(2019, 4, 1)),
        ("g2", date(2019, 4, 2), "Mets", "Cubs", 3, 2, _utc(2019, 4, 2)),
        ("g1", date(2019, 4, 1), "Red Sox", "Rays", 5, 0, _utc(2019, 4, 3)),   # correction, ignored
        ("g3", date(2019, 3, 30), "Reds", "Cubs", None, 2, _utc(2019, 4, 4)),  # late game, ignored
        ("g2", date(2019, 4, 9), "Mets", "Cubs", 4, 2, _utc(2019, 4, 9)),      # moved later, replaces
        ("g4", date(2019, 4, 9), None, "Cubs", 0, 0, _utc(2019, 4, 9, 23)),
    ]
    df = spark.createDataFrame(rows, "game_id string, game_date date, home_team string, away_team string, "
                                     "home_runs long, away_runs long, updatedAt timestamp")
    got = sorted(tuple(r) for r in analysis.replay_daily_loads(df).collect())
    pdf = pd.DataFrame(rows, columns=["game_id", "game_date", "home_team", "away_team", "home_runs", "away_runs",
                                      "updatedAt"])
    pdf["arrival_date"] = [u.date() for u in pdf["updatedAt"]]
    expected = brute_force_replay(pdf)
    norm = lambda rs: [tuple(None if (isinstance(v, float) and v != v) else v for v in r) for r in rs]
    assert norm(got) == norm(expected)


def test_replay_matches_loop_on_feed(spark):
    src = data_dir("sf0.001")
    staged = staging.stg_games(read_feed(spark, src, "games_wide"), keep=("updatedAt",))
    got = sorted(tuple(r) for r in analysis.replay_daily_loads(staged).collect())
    pdf = staged.withColumn("arrival_date", F.to_date("updatedAt")).toPandas()
    pdf["game_date"] = [d for d in pdf["game_date"]]
    expected = brute_force_replay(pdf)
    assert len(got) == len(expected)
    assert [r[0] for r in got] == [r[0] for r in expected]


def test_standings_laws_on_odd_tables(spark):
    src = data_dir("odd")
    standings = jobs._standings(spark, src).toPandas()
    both = standings.dropna(subset=["total_games"])
    assert (both["total_wins"] + both["total_losses"] == both["total_games"]).all()
    assert standings["win_pct"].dropna().between(0, 1).all()
    splits = jobs.team_home_away_splits(spark, src).toPandas()
    merged = both.merge(splits, on=["season_year", "team"])
    assert (merged["home_wins"] + merged["away_wins"] == merged["total_wins"]).all()


def test_pairwise_and_monthly_laws(spark):
    src = data_dir("odd")
    pairs = jobs.pairwise_game_records(spark, src).toPandas()
    assert (pairs["games"] == pairs["team_a_wins"] + pairs["team_b_wins"] + pairs["ties"]).all()
    assert (pairs["team_a"] < pairs["team_b"]).all()
    monthly = jobs.team_monthly_records(spark, src).groupBy("season_year", "team").agg(F.sum("games").alias("g"))
    splits = jobs.team_home_away_splits(spark, src).select(
        "season_year", "team", (F.col("home_games") + F.col("away_games")).alias("g"))
    assert monthly.exceptAll(splits).count() == 0 and splits.exceptAll(monthly).count() == 0


def test_rejected_rows_complete_staging(spark):
    src = data_dir("odd")
    rejected = jobs.rejected_source_rows(spark, src).groupBy("source").count().collect()
    counts = {r["source"]: r["count"] for r in rejected}
    for name, staged in [("games_wide", jobs.stg_games), ("games_post_wide", jobs.stg_postseason),
                         ("schedules", jobs.stg_schedules)]:
        assert staged(spark, src).count() + counts.get(name, 0) == read_feed(spark, src, name).count()


def test_ignored_rows_and_kept_rows_make_the_batch(spark):
    src = data_dir("odd")
    ignored = jobs.ignored_late_rows(spark, src).count()
    mark = staging.stg_games(read_feed(spark, src, "games_wide")).agg(F.max("game_date")).first()[0]
    kept = staging.stg_games(read_feed(spark, src, "game_updates")).where(F.col("game_date") > F.lit(mark)).count()
    assert ignored + kept == staging.stg_games(read_feed(spark, src, "game_updates")).count()


def test_approximate_games_within_five_percent(spark):
    src = data_dir("sf0.01")
    approx = {r["season_year"]: r["approx_games"] for r in jobs.approx_games_per_season(spark, src).collect()}
    exact = {r["season_year"]: r["n"] for r in
             jobs.stg_games(spark, src).groupBy("season_year").agg(F.count_distinct("game_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for season, n in exact.items():
        assert abs(approx[season] - n) <= 0.05 * n


def test_latest_version_picks_greatest_update_then_sequence(spark):
    rows = [("g", _utc(2019, 1, 1), 1, "old"), ("g", _utc(2019, 1, 2), 2, "new"), ("g", _utc(2019, 1, 2), 3, "newest"),
            ("h", _utc(2019, 1, 1), 4, "only"), (None, _utc(2019, 1, 5), 5, "no id")]
    df = spark.createDataFrame(rows, "gameId string, updatedAt timestamp, ingestSeq long, v string")
    got = sorted((r["gameId"], r["v"]) for r in analysis.dedup_latest_games(df).collect())
    assert got == [("g", "newest"), ("h", "only")]


def test_quality_checks_fail_on_dirty_tables(spark):
    src = data_dir("odd")
    report = {(r["check"], r["dataset"], r["column_name"]): r["failures"]
              for r in jobs.quality_report(spark, src).collect()}
    assert len(report) == 39
    assert report[("unique", "games_wide", "gameId")] > 0
    assert report[("not_null", "games_wide", "startTime")] > 0
    assert report[("no_negative_runs", "fct_games", None)] > 0
    assert report[("accepted_values", "fct_games", "win_type")] == 0

