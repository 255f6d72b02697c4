"""Dashboards and streaks over small made-up seasons with rows worked out by hand."""

from datetime import date, datetime, timezone

from diamondmart import jobs
from diamondmart.plans import facts
from diamondmart.session import new_work_dir
from diamondmart.sources.feeds import GAME_FEED_SCHEMA


def feed(spark, games):
    """Rows of (game id, day in July 2018, home, away, home runs, away runs, sequence, status)."""
    names = [f.name for f in GAME_FEED_SCHEMA.fields]
    rows = []
    for gid, day, home, away, h, a, seq, status in games:
        when = datetime(2018, 7, day, 18, tzinfo=timezone.utc)
        known = {"gameId": gid, "startTime": when, "gameStatus": status, "homeTeamName": home, "awayTeamName": away,
                 "homeTeamId": f"{home}-{seq % 2}", "awayTeamId": f"{away}-0", "homeCurrentTotalRuns": h, "awayCurrentTotalRuns": a,
                 "homeFinalRuns": h, "awayFinalRuns": a, "updatedAt": when, "ingestSeq": seq,
                 "venueId": f"{home}-park", "venueName": f"{home} Park"}
        rows.append(tuple(known.get(n) for n in names))
    return spark.createDataFrame(rows, GAME_FEED_SCHEMA)


def test_streaks_count_each_finished_game_once(spark):
    games = [(str(day), day, "Rays", "Mets", *((3, 1) if day < 5 else (1, 3)), day, "closed") for day in range(1, 8)]
    games += [games[0], games[1], ("3", 3, "Rays", "Mets", 5, 4, 20, "closed"), ("p", 4, "Rays", "Mets", None, None, 21, "postponed")]
    folder = new_work_dir(spark, "streaks")
    feed(spark, games).write.parquet(f"{folder}/games_wide.parquet")
    rows = {r.team: (r.streaks, r.longest_win_streak, r.longest_losing_streak) for r in jobs.team_streaks(spark, folder).collect()}
    assert rows == {"Rays": (2, 4, 3), "Mets": (2, 3, 4)}


def test_home_advantage_counts_each_finished_game_once(spark):
    games = [("a", 1, "Rays", "Mets", 1, 2, 1, "closed"), ("a", 1, "Rays", "Mets", 3, 2, 2, "closed"), ("b", 2, "Rays", "Cubs", 4, 0, 3, "closed"),
             ("p", 3, "Rays", "Cubs", None, None, 4, "postponed"), ("c", 3, "Mets", "Rays", 0, 1, 5, "closed"), ("d", 4, "Mets", "Cubs", 2, 2, 6, "closed")]
    folder = new_work_dir(spark, "venues")
    feed(spark, [*games, games[2]]).write.parquet(f"{folder}/games_wide.parquet")
    rows = {r.venue_id: (r.games, r.home_wins, r.home_win_rate, r.league_home_win_rate, r.home_advantage)
            for r in jobs.venue_home_advantage(spark, folder).collect()}
    assert rows == {"Rays-park": (2, 2, 1.0, 0.5, 0.5), "Mets-park": (2, 0, 0.0, 0.5, -0.5)}
