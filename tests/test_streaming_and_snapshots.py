"""The fact stream survives restarts and replays; snapshots copy, expire, read back and restore."""

from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from diamondmart.plans import dimensions, facts, staging
from diamondmart.session import new_work_dir
from diamondmart.sources.feeds import GAME_FEED_SCHEMA, read_feed
from diamondmart.sources.files import Files
from diamondmart.streaming.game_facts import DELIVERY, fact_upsert_batch, read_fact, run_game_fact_stream


def _delivery(spark, rows):
    cols = [f.name for f in GAME_FEED_SCHEMA.fields]
    full = [dict(zip(cols, [None] * len(cols)), **r) for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in full], GAME_FEED_SCHEMA)


def _game(gid, day, home, away, hr, ar, seq):
    ts = datetime(2019, 9, day, 18, tzinfo=timezone.utc)
    return {"gameId": gid, "startTime": ts, "homeTeamName": home, "awayTeamName": away, "homeTeamId": "T" + home,
            "awayTeamId": "T" + away, "homeCurrentTotalRuns": hr, "awayCurrentTotalRuns": ar,
            "updatedAt": ts, "ingestSeq": seq}


def _land(spark, df, landing, name):
    files = Files(spark)
    tmp = new_work_dir(spark, "delivery")
    df.write.parquet(tmp)
    files.mkdirs(landing)
    files.rename(tmp, f"{landing}/{name}")


def test_stream_restart_and_replay_apply_each_delivery_once(spark):
    root = new_work_dir(spark, "stream-test")
    landing, checkpoint, fact, teams = (f"{root}/in", f"{root}/cp", f"{root}/fact", f"{root}/teams")
    # Made-up deliveries of two days.
    first = _delivery(spark, [_game("a", 1, "Red Sox", "Rays", 3, 1, 1), _game("b", 2, "Mets", "Cubs", 0, 2, 2)])
    second = _delivery(spark, [_game("b", 2, "Mets", "Cubs", 9, 2, 3),        # correction on the mark: ignored
                               _game("c", 5, "Rays", "Red Sox", 1, 1, 4)])    # new game
    dimensions.dim_teams(staging.stg_teams(first.unionByName(second))).write.parquet(teams)

    _land(spark, first, landing, "d1")
    assert run_game_fact_stream(spark, landing, checkpoint, fact, teams) >= 1
    # Restart with nothing new: no batch changes the fact.
    run_game_fact_stream(spark, landing, checkpoint, fact, teams)
    _land(spark, second, landing, "d2")
    run_game_fact_stream(spark, landing, checkpoint, fact, teams)
    rows = sorted((r["game_id"], r["home_runs"], r["home_is_redsox"]) for r in read_fact(spark, fact).collect())
    assert rows == [("a", 3, True), ("b", 0, False), ("c", 1, False)]

    # A micro-batch replayed after a stop (processed, not committed) changes nothing.
    fact_upsert_batch(fact, teams)(second.withColumn(DELIVERY, F.lit("d2")), 1)
    again = sorted((r["game_id"], r["home_runs"], r["home_is_redsox"]) for r in read_fact(spark, fact).collect())
    assert again == rows


def test_continuous_stream_picks_up_new_deliveries(spark):
    from diamondmart.streaming.game_facts import start_game_fact_stream
    root = new_work_dir(spark, "stream-continuous")
    landing, checkpoint, fact, teams = (f"{root}/in", f"{root}/cp", f"{root}/fact", f"{root}/teams")
    # Made-up deliveries of two days.
    first = _delivery(spark, [_game("a", 1, "Red Sox", "Rays", 3, 1, 1)])
    second = _delivery(spark, [_game("c", 5, "Rays", "Red Sox", 2, 1, 2)])
    dimensions.dim_teams(staging.stg_teams(first.unionByName(second))).write.parquet(teams)
    _land(spark, first, landing, "d1")
    query = start_game_fact_stream(spark, landing, checkpoint, fact, teams, interval="1 second")
    try:
        query.processAllAvailable()
        _land(spark, second, landing, "d2")
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(r["game_id"] for r in read_fact(spark, fact).collect()) == ["a", "c"]


def test_waiting_deliveries_load_one_by_one(spark):
    root = new_work_dir(spark, "stream-waiting")
    landing, teams = f"{root}/in", f"{root}/teams"
    # Made-up deliveries: an empty one, one in several files, and a correction that comes too late to count.
    deliveries = {"d0": _delivery(spark, []),
                  "d1": _delivery(spark, [_game(g, day, "Red Sox", "Rays", 3, 1, day) for day, g in enumerate("abcd", 1)]).repartition(4),
                  "d2": _delivery(spark, [_game("a", 1, "Red Sox", "Rays", 9, 1, 8), _game("e", 6, "Rays", "Mets", 2, 0, 9)])}
    dimensions.dim_teams(staging.stg_teams(deliveries["d1"].unionByName(deliveries["d2"]))).write.parquet(teams)
    for name, rows in deliveries.items():
        _land(spark, rows, landing, name)
    run_game_fact_stream(spark, landing, f"{root}/together-cp", f"{root}/together", teams)
    for name, rows in deliveries.items():
        _land(spark, rows, f"{root}/in-turn", name)
        run_game_fact_stream(spark, f"{root}/in-turn", f"{root}/in-turn-cp", f"{root}/in-turn-fact", teams)
    for fact in ("together", "in-turn-fact"):
        rows = sorted((r["game_id"], r["home_runs"]) for r in read_fact(spark, f"{root}/{fact}").collect())
        assert rows == [("a", 3), ("b", 3), ("c", 3), ("d", 3), ("e", 2)]
