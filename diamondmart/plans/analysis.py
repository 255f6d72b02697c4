"""Season analyses and feed reconciliation built on the staged data and the facts.

These answer the questions the dashboards raise: trends for every club,
league baselines, home/away and monthly splits, head-to-head pair records,
attendance profiles, and where the feeds repeat, conflict or arrive late.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from diamondmart.functions import labels as L
from diamondmart.functions.dates import utc_date, utc_year
from diamondmart.operators.joins import broadcast_if, persist_small
from diamondmart.operators.latest import latest_version
from diamondmart.operators.runs import run_lengths
from diamondmart.operators.sides import per_side
from diamondmart.plans.aggregates import team_trend_window
from diamondmart.plans.dimensions import DIM_DATES_SQL
from diamondmart.plans.sqltext import case_in, with_ctes
from diamondmart.plans.staging import STG_GAMES_SQL, STG_SCHEDULES_SQL, STG_TEAMS_SQL, stg_games_sql
from diamondmart.settings import FOCUS_TEAM


def team_season_trends(standings: DataFrame) -> DataFrame:
    """Season-over-season changes and three-row trailing means for every club (null team included)."""
    w = team_trend_window()
    trail = w.rowsBetween(-2, 0)
    return standings.select(
        "team", "season_year", "win_pct", "total_runs_scored",
        (F.col("win_pct") - F.lag("win_pct", 1).over(w)).alias("win_pct_change"),
        (F.col("win_pct") - F.lag("win_pct", 2).over(w)).alias("win_pct_2yr_change"),
        (F.col("total_runs_scored") - F.lag("total_runs_scored", 1).over(w)).alias("runs_change"),
        F.avg("win_pct").over(trail).alias("win_pct_3yr_avg"),
        F.avg("total_runs_scored").over(trail).alias("runs_scored_3yr_avg"))


def league_season_baseline(standings: DataFrame) -> DataFrame:
    """Per season: club rows, mean and sample deviation of win rate and runs scored."""
    return standings.groupBy("season_year").agg(
        F.count(F.lit(1)).alias("teams"),
        F.avg("win_pct").alias("mean_win_pct"),
        F.stddev_samp("win_pct").alias("sd_win_pct"),
        F.avg("total_runs_scored").alias("mean_runs_scored"),
        F.stddev_samp("total_runs_scored").alias("sd_runs_scored"))


def _team_sides(fct: DataFrame, keep: list[str]) -> DataFrame:
    return per_side(
        fct, keep + ["winning_team", "win_type"],
        home={"team": F.col("home_team"), "scored": F.col("home_runs"), "conceded": F.col("away_runs")},
        away={"team": F.col("away_team"), "scored": F.col("away_runs"), "conceded": F.col("home_runs")},
    ).where(F.col("team").isNotNull())


def team_home_away_splits(fct_games: DataFrame) -> DataFrame:
    """Home and away records side by side per (season, club), from one scan of the fact."""
    s = _team_sides(fct_games, ["season_year"])
    home, away = F.col("is_home"), ~F.col("is_home")
    won = F.col("winning_team") == F.col("team")
    return s.groupBy("season_year", "team").agg(
        F.count_if(home).alias("home_games"),
        F.count_if(home & won).alias("home_wins"),
        F.sum(F.when(home, F.col("scored"))).alias("home_scored"),
        F.sum(F.when(home, F.col("conceded"))).alias("home_conceded"),
        F.count_if(away).alias("away_games"),
        F.count_if(away & won).alias("away_wins"),
        F.sum(F.when(away, F.col("scored"))).alias("away_scored"),
        F.sum(F.when(away, F.col("conceded"))).alias("away_conceded"))


def team_monthly_records(fct_games: DataFrame) -> DataFrame:
    """Per (season, month, club): games, wins, losses, ties and runs for and against."""
    s = _team_sides(fct_games, ["season_year", "season_month"])
    g = s.groupBy("season_year", "season_month", "team").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("winning_team") == F.col("team")).alias("wins"),
        F.count_if(F.col("win_type") == "TIE").alias("ties"),
        F.sum("scored").alias("runs_scored"),
        F.sum("conceded").alias("runs_conceded"))
    return g.select("season_year", "season_month", "team", "games", "wins",
                    (F.col("games") - F.col("wins") - F.col("ties")).alias("losses"),
                    "ties", "runs_scored", "runs_conceded")


def pairwise_game_records(stg_games: DataFrame) -> DataFrame:
    """Per season and unordered pair of clubs: games between them and each side's wins."""
    h, a = F.col("home_team"), F.col("away_team")
    pairs = (stg_games.where(h.isNotNull() & a.isNotNull() & (h != a))
             .select("season_year", "winning_team", "win_type",
                     F.least(h, a).alias("team_a"), F.greatest(h, a).alias("team_b")))
    return pairs.groupBy("season_year", "team_a", "team_b").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("winning_team") == F.col("team_a")).alias("team_a_wins"),
        F.count_if(F.col("winning_team") == F.col("team_b")).alias("team_b_wins"),
        F.count_if(F.col("win_type") == "TIE").alias("ties"))


def postseason_round_records(raw_postseason: DataFrame, focus_team: str = FOCUS_TEAM) -> DataFrame:
    """The focus club's postseason record per season and round, from the feed's own round codes."""
    home_is_focus = F.col("homeTeamName") == F.lit(focus_team)
    away_is_focus = F.col("awayTeamName") == F.lit(focus_team)
    h, a = F.col("homeCurrentTotalRuns"), F.col("awayCurrentTotalRuns")
    focus_won = F.when(home_is_focus, h > a).otherwise(a > h)
    games = (raw_postseason
             .where(F.col("gameId").isNotNull() & F.col("startTime").isNotNull() & (home_is_focus | away_is_focus))
             .select(utc_year(F.col("startTime")).alias("season_year"),
                     L.playoff_round(F.col("roundCode")).alias("playoff_round"),
                     F.coalesce(focus_won, F.lit(False)).alias("won")))
    g = games.groupBy("season_year", "playoff_round").agg(
        F.count(F.lit(1)).alias("games"), F.count_if("won").alias("wins"))
    return g.select("season_year", "playoff_round", "games", "wins",
                    (F.col("games") - F.col("wins")).alias("losses"),
                    ((F.col("wins") > 0) & (F.col("playoff_round") == "World Series")).alias("won_world_series"))


def focus_opponent_records(dash_games: DataFrame) -> DataFrame:
    """The focus club's record against each opponent per season, from the game dashboard."""
    g = dash_games.groupBy("season_year", "opponent").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("redsox_result") == "Win").alias("wins"),
        F.sum("redsox_runs").alias("runs_for"),
        F.sum("opponent_runs").alias("runs_against"),
        F.count_if(F.col("redsox_location") == "Home").alias("home_games"))
    return g.select("season_year", "opponent", "games", "wins", (F.col("games") - F.col("wins")).alias("losses"),
                    "runs_for", "runs_against", "home_games")


def calendar_attendance_profile(fct_games: DataFrame, dim_dates: DataFrame) -> DataFrame:
    """Per season and weekday: games, mean attendance and mean total runs."""
    cal = F.broadcast(dim_dates.select("date", "day_name", "is_weekend"))
    joined = fct_games.join(cal, fct_games["game_date"] == cal["date"], "left")
    return joined.groupBy("season_year", "day_name", "is_weekend").agg(
        F.count(F.lit(1)).alias("games"),
        F.avg("attendance").alias("avg_attendance"),
        F.avg("total_runs").alias("avg_total_runs"))


def venue_season_attendance(stg_games: DataFrame) -> DataFrame:
    """Per venue and season: games and total, mean and largest attendance."""
    return stg_games.groupBy("season_year", "venue_id", "venue_name").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum("attendance").alias("total_attendance"),
        F.avg("attendance").alias("avg_attendance"),
        F.max("attendance").alias("max_attendance"))


def schedule_status_summary(stg_schedules: DataFrame) -> DataFrame:
    """Per season and exact status: schedule entries and distinct games."""
    return (stg_schedules.withColumn("season_year", F.year("game_date").cast("long"))
            .groupBy("season_year", "status")
            .agg(F.count(F.lit(1)).alias("entries"), F.count_distinct("game_id").alias("games")))


def approx_games_per_season(stg_games: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per season: exact row count and a HyperLogLog++ estimate of distinct games.

    The sketch is merged map-side, so the cost stays one pass and a few
    kilobytes per season regardless of how many games repeat.
    """
    g = stg_games.groupBy("season_year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("game_id", rsd).cast("long").alias("approx_games"))
    return g.select("*", (F.lit(1.0) - F.col("approx_games") / F.col("rows")).alias("approx_repeat_share"))


def dedup_latest_games(raw_games: DataFrame) -> DataFrame:
    """One row per game id: the version with the latest updatedAt, then the largest ingestSeq."""
    return latest_version(raw_games, "gameId", ["updatedAt", "ingestSeq"])


def game_version_history(raw_games: DataFrame, updates: DataFrame) -> DataFrame:
    """Every state in which the feed has shown a game, and from when until when it held.

    Of a game's rows with equal ``updatedAt`` the one of ``updates`` counts, then the one delivered last.  Neighbouring
    rows with the same state are one version; a state that returns later is a new one.
    """
    state = F.struct(F.col("startTime").alias("start_time"), F.col("gameStatus").alias("game_status"),
                     F.col("homeCurrentTotalRuns").alias("home_runs"), F.col("awayCurrentTotalRuns").alias("away_runs"), "attendance")
    rows = reduce(DataFrame.unionByName, [
        df.where("gameId is not null").select(F.col("gameId").alias("game_id"), F.col("updatedAt").alias("valid_from"), state.alias("state"),
                                              F.struct(F.lit(later), "ingestSeq").alias("delivered"))
        for later, df in ((0, raw_games), (1, updates))])
    shown = rows.groupBy("game_id", "valid_from").agg(F.max_by("state", "delivered").alias("state"))
    in_time = Window.partitionBy("game_id").orderBy("valid_from")
    versions = shown.withColumn("before", F.lag("state").over(in_time)).where(~F.col("state").eqNullSafe(F.col("before")))
    return (versions.withColumn("version", F.row_number().over(in_time).cast("long"))
            .withColumn("valid_to", F.lead("valid_from").over(in_time))
            .select("game_id", "version", "state.*", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current")))


def duplicate_game_report(raw_games: DataFrame) -> DataFrame:
    """Every game id delivered more than once, and how its copies differ.

    Repeated ids are found first, from the id column alone, so only their rows are counted by value.
    """
    repeated = raw_games.where(F.col("gameId").isNotNull()).groupBy("gameId").count().where("count >= 2").select("gameId")
    repeated, small = persist_small(repeated)
    return raw_games.join(broadcast_if(repeated, small), "gameId", "left_semi").groupBy("gameId").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("ingestSeq").alias("versions"),
        # A struct is never null, so a null score or date counts as a value of its own.
        F.count_distinct(F.struct("homeCurrentTotalRuns", "awayCurrentTotalRuns")).alias("score_variants"),
        F.count_distinct(F.struct(utc_date(F.col("startTime")).alias("d"))).alias("date_variants"),
        F.min("updatedAt").alias("first_update"),
        F.max("updatedAt").alias("last_update"))


def team_identity_conflicts(stg_teams: DataFrame) -> DataFrame:
    """Names paired with several ids (a null id counts) and ids paired with several names."""
    names = (stg_teams.groupBy("team_name")
             .agg(F.count_distinct(F.struct("team_id")).alias("n"))
             .where(F.col("n") >= 2)
             .select(F.lit("name").alias("kind"), F.col("team_name").alias("value"), "n"))
    ids = (stg_teams.where(F.col("team_id").isNotNull()).groupBy("team_id")
           .agg(F.count_distinct("team_name").alias("n"))
           .where(F.col("n") >= 2)
           .select(F.lit("id").alias("kind"), F.col("team_id").alias("value"), "n"))
    return names.unionByName(ids)


def current_vs_final_runs(raw_games: DataFrame) -> DataFrame:
    """Staged rows whose current runs differ from final runs (null against a value differs)."""
    differs = (~F.col("homeCurrentTotalRuns").eqNullSafe(F.col("homeFinalRuns"))
               | ~F.col("awayCurrentTotalRuns").eqNullSafe(F.col("awayFinalRuns")))
    return (raw_games.where(F.col("gameId").isNotNull() & F.col("startTime").isNotNull() & differs)
            .select("gameId", "ingestSeq", "gameStatus", "homeCurrentTotalRuns", "homeFinalRuns",
                    "awayCurrentTotalRuns", "awayFinalRuns"))


def schedule_vs_results(raw_schedules: DataFrame, raw_games: DataFrame) -> DataFrame:
    """Per game id in either feed: schedule entries, result rows, latest status and where it appears.

    Both feeds are reduced to one row per id before the full outer join, so a
    repeated id never multiplies rows or skews the join.
    """
    sched = (raw_schedules.where(F.col("gameId").isNotNull()).groupBy("gameId")
             .agg(F.count(F.lit(1)).alias("schedule_entries"),
                  F.max_by("status", F.struct("updatedAt", "ingestSeq")).alias("latest_status")))
    results = (raw_games.where(F.col("gameId").isNotNull() & F.col("startTime").isNotNull())
               .groupBy("gameId").agg(F.count(F.lit(1)).alias("result_rows")))
    j = sched.join(results, "gameId", "full")
    in_s, in_r = F.col("schedule_entries").isNotNull(), F.col("result_rows").isNotNull()
    return j.select("gameId",
                    F.coalesce("schedule_entries", F.lit(0)).alias("schedule_entries"),
                    F.coalesce("result_rows", F.lit(0)).alias("result_rows"),
                    "latest_status",
                    L.classify([(in_s & in_r, "both"), (in_s, "schedule only")], "results only").alias("match"))


def high_water_date(stg_games: DataFrame) -> date | None:
    """The largest game date, as one value for a pushable literal filter."""
    return stg_games.agg(F.max("game_date")).first()[0]


def ignored_late_rows(stg_old: DataFrame, stg_batch: DataFrame) -> DataFrame:
    """Rows of a delivery that a strict high-water-mark load ignores: dated on or before M.

    ``stg_batch`` must carry ``ingestSeq``.  Only the batch's ids are looked up
    in the existing games, through a semi-join against the (size-checked)
    batch keys, and the matches (a subset of those keys) are joined back the same
    way, so neither side is shuffled whole.
    """
    m = high_water_date(stg_old)
    late = stg_batch.where(F.col("game_date") <= F.lit(m)) if m is not None else stg_batch.where(F.lit(False))
    ids, small = persist_small(late.select("game_id").where(F.col("game_id").isNotNull()).distinct())
    known = (stg_old.select("game_id").join(broadcast_if(ids, small), "game_id", "left_semi")
             .distinct().withColumn("_known", F.lit(True)))
    out = late.join(broadcast_if(known, small), "game_id", "left")
    return out.select("game_id", "game_date", "home_runs", "away_runs", "ingestSeq",
                      L.classify([(F.col("_known"), "known game")], "new game").alias("kind"))


def replay_daily_loads(stg_with_updated: DataFrame) -> DataFrame:
    """The fact a daily strict high-water upsert would hold, replayed day by day of arrival.

    Set-based instead of a loop over days: the high-water mark before day A is
    the largest game date among rows that arrived before A (a day only stores
    rows above the mark, and then lifts it to its own maximum), so a row is
    stored iff it is dated after that running maximum.  For each game the rows
    of the latest storing day survive.  The per-day table holds one row per
    calendar day, so its running maximum is cheap; the game rows themselves
    are only joined and grouped.
    """
    rows = stg_with_updated.withColumn("arrival_date", utc_date(F.col("updatedAt")))
    per_day = rows.groupBy("arrival_date").agg(F.max("game_date").alias("_day_max"))
    before = Window.orderBy("arrival_date").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_day.select("arrival_date", F.max("_day_max").over(before).alias("_mark"))
    stored = (rows.join(F.broadcast(marks), "arrival_date")
              .where(F.col("_mark").isNull() | (F.col("game_date") > F.col("_mark"))))
    last = stored.groupBy("game_id").agg(F.max("arrival_date").alias("arrival_date"))
    return (stored.join(last, ["game_id", "arrival_date"])
            .select("game_id", "game_date", "home_team", "away_team", "home_runs", "away_runs", "arrival_date"))


# DuckDB statements of the same results.

_SIDES = """
SELECT season_year, season_month, home_team AS team, TRUE AS is_home, winning_team, win_type,
       home_runs AS scored, away_runs AS conceded FROM fct
UNION ALL
SELECT season_year, season_month, away_team, FALSE, winning_team, win_type, away_runs, home_runs FROM fct"""

TEAM_SEASON_TRENDS_SQL = """
SELECT team, season_year, win_pct, total_runs_scored,
       win_pct - lag(win_pct, 1) OVER (PARTITION BY team ORDER BY season_year) AS win_pct_change,
       win_pct - lag(win_pct, 2) OVER (PARTITION BY team ORDER BY season_year) AS win_pct_2yr_change,
       total_runs_scored - lag(total_runs_scored, 1) OVER (PARTITION BY team ORDER BY season_year) AS runs_change,
       avg(win_pct) OVER (PARTITION BY team ORDER BY season_year ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
         AS win_pct_3yr_avg,
       avg(total_runs_scored) OVER (PARTITION BY team ORDER BY season_year
                                    ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS runs_scored_3yr_avg
FROM standings"""

LEAGUE_SEASON_BASELINE_SQL = """
SELECT season_year, count(*) AS teams, avg(win_pct) AS mean_win_pct, stddev_samp(win_pct) AS sd_win_pct,
       avg(total_runs_scored) AS mean_runs_scored, stddev_samp(total_runs_scored) AS sd_runs_scored
FROM standings GROUP BY season_year"""

TEAM_HOME_AWAY_SPLITS_SQL = with_ctes({"sides": _SIDES}, """
SELECT season_year, team,
       count(*) FILTER (WHERE is_home) AS home_games,
       count(*) FILTER (WHERE is_home AND winning_team = team) AS home_wins,
       CAST(sum(scored) FILTER (WHERE is_home) AS BIGINT) AS home_scored,
       CAST(sum(conceded) FILTER (WHERE is_home) AS BIGINT) AS home_conceded,
       count(*) FILTER (WHERE NOT is_home) AS away_games,
       count(*) FILTER (WHERE NOT is_home AND winning_team = team) AS away_wins,
       CAST(sum(scored) FILTER (WHERE NOT is_home) AS BIGINT) AS away_scored,
       CAST(sum(conceded) FILTER (WHERE NOT is_home) AS BIGINT) AS away_conceded
FROM sides WHERE team IS NOT NULL GROUP BY season_year, team""")

TEAM_MONTHLY_RECORDS_SQL = with_ctes({"sides": _SIDES}, """
SELECT season_year, season_month, team, count(*) AS games,
       count(*) FILTER (WHERE winning_team = team) AS wins,
       count(*) - count(*) FILTER (WHERE winning_team = team) - count(*) FILTER (WHERE win_type = 'TIE') AS losses,
       count(*) FILTER (WHERE win_type = 'TIE') AS ties,
       CAST(sum(scored) AS BIGINT) AS runs_scored, CAST(sum(conceded) AS BIGINT) AS runs_conceded
FROM sides WHERE team IS NOT NULL GROUP BY season_year, season_month, team""")

PAIRWISE_GAME_RECORDS_SQL = with_ctes({"g": STG_GAMES_SQL}, """
, p AS (SELECT season_year, winning_team, win_type, least(home_team, away_team) AS team_a,
               greatest(home_team, away_team) AS team_b
        FROM g WHERE home_team IS NOT NULL AND away_team IS NOT NULL AND home_team <> away_team)
SELECT season_year, team_a, team_b, count(*) AS games,
       count(*) FILTER (WHERE winning_team = team_a) AS team_a_wins,
       count(*) FILTER (WHERE winning_team = team_b) AS team_b_wins,
       count(*) FILTER (WHERE win_type = 'TIE') AS ties
FROM p GROUP BY season_year, team_a, team_b""")

POSTSEASON_ROUND_RECORDS_SQL = f"""
WITH g AS (
  SELECT CAST(year(timezone('UTC', startTime)) AS BIGINT) AS season_year,
         {case_in('roundCode', {name: list(codes) for codes, name in L.ROUND_NAMES}, 'Other')} AS playoff_round,
         COALESCE(CASE WHEN homeTeamName = 'Red Sox' THEN homeCurrentTotalRuns > awayCurrentTotalRuns
                       ELSE awayCurrentTotalRuns > homeCurrentTotalRuns END, FALSE) AS won
  FROM games_post_wide
  WHERE gameId IS NOT NULL AND startTime IS NOT NULL AND (homeTeamName = 'Red Sox' OR awayTeamName = 'Red Sox'))
SELECT season_year, playoff_round, count(*) AS games, count(*) FILTER (WHERE won) AS wins,
       count(*) - count(*) FILTER (WHERE won) AS losses,
       count(*) FILTER (WHERE won) > 0 AND playoff_round = 'World Series' AS won_world_series
FROM g GROUP BY season_year, playoff_round"""

CALENDAR_ATTENDANCE_PROFILE_SQL = with_ctes({"cal": DIM_DATES_SQL}, """
SELECT f.season_year, c.day_name, c.is_weekend, count(*) AS games, avg(f.attendance) AS avg_attendance,
       avg(f.total_runs) AS avg_total_runs
FROM fct f LEFT JOIN cal c ON f.game_date = c.date
GROUP BY f.season_year, c.day_name, c.is_weekend""")

VENUE_SEASON_ATTENDANCE_SQL = with_ctes({"g": STG_GAMES_SQL}, """
SELECT season_year, venue_id, venue_name, count(*) AS games, CAST(sum(attendance) AS BIGINT) AS total_attendance,
       avg(attendance) AS avg_attendance, max(attendance) AS max_attendance
FROM g GROUP BY season_year, venue_id, venue_name""")

SCHEDULE_STATUS_SUMMARY_SQL = with_ctes({"s": STG_SCHEDULES_SQL}, """
SELECT CAST(year(game_date) AS BIGINT) AS season_year, status, count(*) AS entries,
       count(DISTINCT game_id) AS games
FROM s GROUP BY 1, 2""")

DEDUP_LATEST_GAMES_SQL = """
SELECT * EXCLUDE (rn_) FROM (
  SELECT *, row_number() OVER (PARTITION BY gameId ORDER BY updatedAt DESC, ingestSeq DESC) AS rn_
  FROM games_wide WHERE gameId IS NOT NULL)
WHERE rn_ = 1"""

DUPLICATE_GAME_REPORT_SQL = """
SELECT gameId, count(*) AS rows, count(DISTINCT ingestSeq) AS versions,
       count(DISTINCT row(homeCurrentTotalRuns, awayCurrentTotalRuns)) AS score_variants,
       count(DISTINCT row(CAST(timezone('UTC', startTime) AS DATE))) AS date_variants,
       min(updatedAt) AS first_update, max(updatedAt) AS last_update
FROM games_wide WHERE gameId IS NOT NULL
GROUP BY gameId HAVING count(*) >= 2"""

TEAM_IDENTITY_CONFLICTS_SQL = with_ctes({"t": STG_TEAMS_SQL}, """
SELECT 'name' AS kind, team_name AS value, count(DISTINCT row(team_id)) AS n
FROM t GROUP BY team_name HAVING count(DISTINCT row(team_id)) >= 2
UNION ALL
SELECT 'id', team_id, count(DISTINCT team_name)
FROM t WHERE team_id IS NOT NULL GROUP BY team_id HAVING count(DISTINCT team_name) >= 2""")

CURRENT_VS_FINAL_RUNS_SQL = """
SELECT gameId, ingestSeq, gameStatus, homeCurrentTotalRuns, homeFinalRuns, awayCurrentTotalRuns, awayFinalRuns
FROM games_wide
WHERE gameId IS NOT NULL AND startTime IS NOT NULL
  AND (homeCurrentTotalRuns IS DISTINCT FROM homeFinalRuns OR awayCurrentTotalRuns IS DISTINCT FROM awayFinalRuns)"""

SCHEDULE_VS_RESULTS_SQL = """
WITH s AS (
  SELECT gameId, count(*) OVER (PARTITION BY gameId) AS schedule_entries, status AS latest_status,
         row_number() OVER (PARTITION BY gameId ORDER BY updatedAt DESC, ingestSeq DESC) AS rn_
  FROM schedules WHERE gameId IS NOT NULL),
r AS (SELECT gameId, count(*) AS result_rows FROM games_wide
      WHERE gameId IS NOT NULL AND startTime IS NOT NULL GROUP BY gameId)
SELECT COALESCE(s.gameId, r.gameId) AS gameId, COALESCE(s.schedule_entries, 0) AS schedule_entries,
       COALESCE(r.result_rows, 0) AS result_rows, s.latest_status,
       CASE WHEN s.gameId IS NOT NULL AND r.gameId IS NOT NULL THEN 'both'
            WHEN s.gameId IS NOT NULL THEN 'schedule only' ELSE 'results only' END AS match
FROM (SELECT * FROM s WHERE rn_ = 1) s FULL OUTER JOIN r ON s.gameId = r.gameId"""

IGNORED_LATE_ROWS_SQL = with_ctes({"old": STG_GAMES_SQL, "new": stg_games_sql("game_updates", "ingestSeq, ")}, """
SELECT n.game_id, n.game_date, n.home_runs, n.away_runs, n.ingestSeq,
       CASE WHEN n.game_id IN (SELECT game_id FROM old) THEN 'known game' ELSE 'new game' END AS kind
FROM new n WHERE n.game_date <= (SELECT max(game_date) FROM old)""")

REPLAY_DAILY_LOADS_SQL = with_ctes({
    "r": f"SELECT *, CAST(timezone('UTC', updatedAt) AS DATE) AS arrival_date "
         f"FROM ({stg_games_sql('games_wide', 'updatedAt, ')})",
    "d": "SELECT arrival_date, max(game_date) AS day_max FROM r GROUP BY arrival_date",
    "mk": "SELECT arrival_date, max(day_max) OVER (ORDER BY arrival_date "
          "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark FROM d",
    "s": "SELECT r.* FROM r JOIN mk USING (arrival_date) WHERE mark IS NULL OR game_date > mark",
    "l": "SELECT game_id, max(arrival_date) AS arrival_date FROM s GROUP BY game_id"}, """
SELECT s.game_id, s.game_date, s.home_team, s.away_team, s.home_runs, s.away_runs, s.arrival_date
FROM s JOIN l ON s.game_id = l.game_id AND s.arrival_date = l.arrival_date""")


def venue_home_advantage(games: DataFrame) -> DataFrame:
    """Per venue and season: games, home wins and the home win rate against the season's league-wide rate.

    ``games`` has finished games in their latest version, one staged row for each.
    Ties count as games but not wins.  The league rate adds up the season's venue
    rows, a few dozen, so the games are read once.
    """
    season = Window.partitionBy("season_year")
    venues = games.groupBy("season_year", "venue_id", "venue_name").agg(
        F.count(F.lit(1)).alias("games"), F.count_if(F.col("win_type") == "HOME").alias("home_wins"))
    rate = F.col("home_wins") / F.col("games")
    league = F.sum("home_wins").over(season) / F.sum("games").over(season)
    return (venues.withColumn("home_win_rate", rate).withColumn("league_home_win_rate", league)
            .withColumn("home_advantage", F.col("home_win_rate") - F.col("league_home_win_rate")))


def team_streaks(games: DataFrame) -> DataFrame:
    """Per club and season: the number of streaks and the longest runs of wins and of non-wins.

    ``games`` has finished games in their latest version, one staged row for each,
    and each counts once for each named side, ordered by game date, then game
    id.  Rows that repeat a game are collapsed into one weighted entry.  Runs come from the distributed
    run-length operator, so one club's season is never gathered into one task.
    """
    s = _team_sides(games, ["season_year", "game_date", "game_id"])
    won = F.coalesce(F.col("winning_team") == F.col("team"), F.lit(False))
    blocks = (s.select("season_year", "team", "game_date", "game_id", won.alias("won"))
              .groupBy("season_year", "team", "game_date", "game_id", "won")
              .agg(F.count(F.lit(1)).alias("games")))
    runs = run_lengths(blocks, ["season_year", "team"], ["game_date", "game_id", "won"], "won", "games")
    return runs.groupBy("season_year", "team").agg(
        F.count(F.lit(1)).alias("streaks"),
        F.coalesce(F.max(F.when(F.col("won"), F.col("run_length"))), F.lit(0)).cast("long")
        .alias("longest_win_streak"),
        F.coalesce(F.max(F.when(~F.col("won"), F.col("run_length"))), F.lit(0)).cast("long")
        .alias("longest_losing_streak"))
