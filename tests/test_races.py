"""Season races, game versions and repairs against plain loops over the odd tables, and club names by hand."""

from collections import Counter, defaultdict
from datetime import timezone

import numpy as np
import pytest

from diamondmart import jobs
from diamondmart.functions.labels import DIVISIONS_BY_SHORT_NAME
from diamondmart.plans import daily, facts, races, staging
from diamondmart.sources.feeds import read_feed
from diamondmart.sources.tables import read_table
from tests.conftest import data_dir

DIVISION = {name: division for division, names in DIVISIONS_BY_SHORT_NAME.items() for name in names}


def short_name(name):
    known = [c for c in DIVISION if name is not None and (" " + name.strip(" ").lower()).endswith(" " + c.lower())]
    return known[0] if known else None


def day(when):
    return when.astimezone(timezone.utc).date()


def latest(rows):
    out = {}
    for r in rows:
        if r.gameId is not None and (r.gameId not in out or (r.updatedAt, r.ingestSeq) > (out[r.gameId].updatedAt, out[r.gameId].ingestSeq)):
            out[r.gameId] = r
    return out.values()


@pytest.fixture(scope="module")
def tables(spark):
    return {n: read_feed(spark, data_dir("odd"), n).collect() for n in ("games_wide", "game_updates", "schedules")}


@pytest.fixture(scope="module")
def games(tables):
    """Counted games as (id, year, date, winner, loser)."""
    out = []
    for r in latest(tables["games_wide"]):
        home, away, h, a = short_name(r.homeTeamName), short_name(r.awayTeamName), r.homeCurrentTotalRuns, r.awayCurrentTotalRuns
        if (r.gameStatus or "").strip(" ").lower() == "closed" and r.startTime and None not in (h, a, home, away) and h != a and home != away:
            out.append((r.gameId, day(r.startTime).year, day(r.startTime), *((home, away) if h > a else (away, home))))
    return out


def test_club_names(spark):
    names = ["Red Sox", " boston RED SOX ", "White Sox", "Sox", "Blue Jays", "BlueJays", "x Rays", "Rays\n", "", None, "Red Sox"]
    feed = spark.createDataFrame([(n, "Mets") for n in names], "homeTeamName string, awayTeamName string")
    rows = {r.team_name: tuple(r)[1:] for r in races.club_names([feed, feed.limit(1)]).collect()}
    unknown = (None, "Unknown", "NL", 1)
    assert rows == {"Red Sox": ("Red Sox", "AL East", "AL", 3), " boston RED SOX ": ("Red Sox", "AL East", "AL", 1), "Mets": ("Mets", "NL East", "NL", 12),
                    "White Sox": ("White Sox", "AL Central", "AL", 1), "Sox": unknown, "Blue Jays": ("Blue Jays", "AL East", "AL", 1),
                    "BlueJays": unknown, "x Rays": ("Rays", "AL East", "AL", 1), "Rays\n": unknown, "": unknown}


def standings(games):
    """Wins and losses by (year, date, club) for every date and club of a season."""
    days, clubs = defaultdict(set), defaultdict(set)
    won, lost = Counter(), Counter()
    for _, year, date, winner, loser in games:
        days[year].add(date)
        clubs[year] |= {winner, loser}
        won[year, date, winner] += 1
        lost[year, date, loser] += 1
    out = {}
    for year in days:
        for club in clubs[year]:
            w = lo = 0
            for date in sorted(days[year]):
                w, lo = w + won[year, date, club], lo + lost[year, date, club]
                out[year, date, club] = (w, lo)
    return out


def test_division_race(spark, games):
    table = standings(games)
    rivals = defaultdict(list)
    for (year, date, club), (w, lo) in table.items():
        rivals[year, date, DIVISION[club]].append(w - lo)
    expected = {key: (DIVISION[key[2]], w, lo, (max(r) - w + lo) / 2, 1 + sum(x > w - lo for x in r))
                for key, (w, lo) in table.items() for r in [rivals[key[0], key[1], DIVISION[key[2]]]]}
    assert {tuple(r)[:3]: tuple(r)[3:] for r in jobs.division_race(spark, data_dir("odd")).collect()} == expected


def coming(tables):
    return [r for r in latest(tables["schedules"]) if (r.status or "").strip(" ").lower() == "scheduled" and r.startTime]


def test_scheduled_games_preview(spark, tables, games):
    expected = {}
    for r in coming(tables):
        date, home, away = day(r.startTime), short_name(r.homeTeamName), short_name(r.awayTeamName)
        before = [g[3:] for g in games if g[1] == date.year and g[2] < date]
        expected[r.gameId] = (date, home, away, *(sum(g[i] == c for g in before) if c else 0 for c in (home, away) for i in (0, 1)),
                              before.count((home, away)), before.count((away, home)))
    rows = jobs.scheduled_games_preview(spark, data_dir("odd")).collect()
    assert len(rows) == len(expected) and {r.game_id: tuple(r)[1:] for r in rows} == expected


def test_title_dates(spark, tables, games):
    counted, left = {g[0] for g in games}, Counter()
    for r in coming(tables):
        clubs = {short_name(r.homeTeamName), short_name(r.awayTeamName)}
        if r.gameId not in counted and len(clubs) == 2 and None not in clubs:
            left.update((day(r.startTime).year, c) for c in clubs)
    table, total = standings(games), {}
    for (year, date, club), record in sorted(table.items()):
        total[year, club] = record
    ends = {}
    for (year, date, club), (w, lo) in table.items():
        still = sum(total[year, club]) - w - lo + left[year, club]
        ends[year, date, club] = (w - lo - still, w - lo + still)
    firsts = {key: [None, None] for key in total}
    for (year, date, club), (worst, best) in sorted(ends.items()):
        rivals = [ends[year, date, c] for y, c in total if y == year and c != club and DIVISION[c] == DIVISION[club]]
        if all(worst > b for _, b in rivals) and not firsts[year, club][0]:
            firsts[year, club][0] = date
        if any(best < w for w, _ in rivals) and not firsts[year, club][1]:
            firsts[year, club][1] = date
    expected = {key: (DIVISION[key[1]], *total[key], *firsts[key]) for key in total}
    assert {tuple(r)[:2]: tuple(r)[2:] for r in jobs.division_title_dates(spark, data_dir("odd")).collect()} == expected


def test_strengths_explain_the_wins(spark, games):
    rows = {(r.season_year, r.team): r for r in jobs.club_strength(spark, data_dir("odd")).collect()}
    expected, met = Counter(), defaultdict(list)
    for _, year, _, winner, loser in games:
        s, t = rows[year, winner].strength, rows[year, loser].strength
        expected[year, winner] += s / (s + t)
        expected[year, loser] += t / (s + t)
        met[year, winner].append(t)
        met[year, loser].append(s)
    assert set(rows) == set(expected)
    for key, r in rows.items():
        assert r.games == len(met[key]) and r.opponent_strength == pytest.approx(np.mean(met[key]))
        assert r.wins + 1 == pytest.approx(expected[key] + 2 * r.strength / (r.strength + 1))


def test_game_versions(spark, tables):
    seen = defaultdict(dict)
    for later, name in enumerate(("games_wide", "game_updates")):
        for r in tables[name]:
            if r.gameId is not None:
                state = (r.startTime, r.gameStatus, r.homeCurrentTotalRuns, r.awayCurrentTotalRuns, r.attendance)
                old = seen[r.gameId].get(r.updatedAt)
                if old is None or old[0] < (later, r.ingestSeq):
                    seen[r.gameId][r.updatedAt] = ((later, r.ingestSeq), state)
    expected = {}
    for game, states in seen.items():
        versions = []
        for when, (_, state) in sorted(states.items()):
            if not versions or versions[-1][0] != state:
                versions.append((state, when))
        for i, (state, when) in enumerate(versions):
            until = versions[i + 1][1] if i + 1 < len(versions) else None
            expected[game, i + 1] = (*state, when, until, until is None)
    assert {tuple(r)[:2]: tuple(r)[2:] for r in jobs.game_version_history(spark, data_dir("odd")).collect()} == expected


def test_a_repaired_fact_has_the_latest_version_of_every_game(spark):
    src = data_dir("odd")
    path = jobs._incremental_fact(spark, src, 0)
    raw, updates = read_feed(spark, src, "games_wide"), read_feed(spark, src, "game_updates")
    stored = defaultdict(set)
    for r in read_table(spark, path, daily.FACT.part_col).collect():
        stored[r.game_id].add(r)
    repair = lambda when: sorted(daily.repair_game_fact(spark, path, raw, updates, jobs._dim_teams(spark, src), when).collect(), key=lambda r: r.game_id)
    rows = repair(jobs.REPAIR_TIME)
    newest = {}
    for later, df in enumerate((raw, updates)):
        for r in df.where("gameId is not null and startTime is not null").collect():
            if r.gameId not in newest or newest[r.gameId][0] < (r.updatedAt, later, r.ingestSeq):
                newest[r.gameId] = ((r.updatedAt, later, r.ingestSeq), r)
    assert [r.game_id for r in rows] == sorted(newest)
    content = lambda r: tuple(v for k, v in r.asDict().items() if k != "loaded_at")
    for r in rows:
        old, source = stored.get(r.game_id, set()), newest[r.game_id][1]
        assert (r.home_runs, r.game_date, r.attendance) == (source.homeCurrentTotalRuns, day(source.startTime), source.attendance)
        same = bool(old) and {content(o) for o in old} == {content(r)}
        assert r.loaded_at == (max(o.loaded_at for o in old) if same else jobs.REPAIR_TIME.astimezone().replace(tzinfo=None))
    assert repair(jobs.T1.replace(year=2020)) == rows


def test_a_new_column_changes_nothing_else(spark):
    src = data_dir("odd")
    rows = jobs.fct_games_new_column(spark, src)
    assert rows.columns == [*facts.FCT_GAMES_COLUMNS, jobs.WEATHER]
    weather = {(r.gameId, r.weatherCondition) for r in read_feed(spark, src, "game_updates").collect()}
    for r in rows.where("loaded_at = '2019-09-26 06:00:00'").collect():
        assert (r.game_id, r.weatherCondition) in weather
    assert rows.where("loaded_at <> '2019-09-26 06:00:00' and weatherCondition is not null").count() == 0
    assert rows.where("weatherCondition is not null").count() > 0
    batches = staging.stg_games(read_feed(spark, src, "game_updates")).select("game_id")
    assert rows.join(batches, "game_id", "left_anti").where("loaded_at <> '2019-09-23 06:00:00'").count() == 0


def test_month_index_adds_up_to_the_fact(spark):
    src = data_dir("odd")
    fact = jobs.fct_games_incremental(spark, src)
    expected = {tuple(r) for r in fact.groupBy("game_id", "game_date").count().selectExpr("game_id", "trunc(game_date, 'month') m", "count")
                .groupBy("game_id", "m").agg({"count": "sum"}).collect()}
    assert {tuple(r) for r in jobs.fact_month_index(spark, src).collect()} == expected
