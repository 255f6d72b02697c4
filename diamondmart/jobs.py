"""Runnable jobs: each takes a session and the folder holding the feeds, and returns a DataFrame.

The feeds are read as ``<source_dir>/<feed>.parquet``.  Jobs that store a
table write it into a fresh folder under the session's shared checkpoint
folder and return what they read back.  Load times are the fixed instants
in ``settings`` so that reruns give identical tables.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from diamondmart.operators.latest import latest_version
from diamondmart.operators.repeats import in_full
from diamondmart.plans import aggregates as agg
from diamondmart.plans import analysis as an
from diamondmart.plans import daily
from diamondmart.plans import dashboards as dash
from diamondmart.plans import dimensions as dims
from diamondmart.plans import facts
from diamondmart.plans import promotion
from diamondmart.plans import quality as qa
from diamondmart.plans import races
from diamondmart.plans import reports as rep
from diamondmart.plans import snapshots as snap
from diamondmart.plans import staging as stg
from diamondmart.plans.snapshots import SNAPSHOT_TABLES
from diamondmart.session import new_work_dir
from diamondmart.settings import FIRST_LOAD_TIME, NEXT_LOAD_TIME
from diamondmart.sources import feeds
from diamondmart.sources.tables import (high_water_mark, month_index, read_table, replace_by_month, stored_since, upsert_months,
                                        write_by_month)

T0, T1 = FIRST_LOAD_TIME, NEXT_LOAD_TIME


def _feed(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return feeds.read_feed(spark, source_dir, name)


def _sources(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {n: _feed(spark, source_dir, n) for n in (feeds.REGULAR, feeds.POSTSEASON, feeds.SCHEDULES)}


def _once(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Store what several steps read, so that it is computed once."""
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _written(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Store a table in a fresh folder (replacing it) and return it as read back."""
    path = new_work_dir(spark, name)
    lay = daily.LAYOUTS.get(name, daily.PLAIN)
    if lay.part_col:
        write_by_month(df, path, lay.month_of, lay.part_col, list(lay.cluster), lay.key)
        return read_table(spark, path, lay.part_col)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# Building blocks shared by the jobs.

def _raw_games(spark, source_dir):
    return _feed(spark, source_dir, feeds.REGULAR)


def _dim_teams(spark, source_dir):
    return dims.dim_teams(stg.stg_teams(_raw_games(spark, source_dir)))


def _counted_games(spark, source_dir, load_time=T0):
    raw = _raw_games(spark, source_dir)
    return facts.counted_games(stg.stg_games(raw), dims.dim_teams(stg.stg_teams(raw)), load_time)


def _fct_games(spark, source_dir, load_time=T0):
    return in_full(_counted_games(spark, source_dir, load_time))


def _fct_postseason(spark, source_dir, load_time=T0, raw_post=None, teams=None):
    raw_post = raw_post if raw_post is not None else _feed(spark, source_dir, feeds.POSTSEASON)
    teams = teams if teams is not None else _dim_teams(spark, source_dir)
    return facts.fct_postseason_games(stg.stg_postseason(raw_post), teams, load_time)


def _standings(spark, source_dir):
    return agg.agg_team_season_stats(_counted_games(spark, source_dir))


def _team_stats(spark, source_dir):
    return agg.agg_team_stats(_raw_games(spark, source_dir))


def _counted_dash_games(spark, source_dir):
    return dash.dash_game_analysis(_counted_games(spark, source_dir), dims.dim_dates(spark), T0)


def _dash_games(spark, source_dir):
    return in_full(_counted_dash_games(spark, source_dir))


def _dash_postseason(spark, source_dir, load_time=T0):
    return dash.dash_postseason_summary(_fct_postseason(spark, source_dir, load_time), dims.dim_dates(spark),
                                        load_time=load_time)


# Raw loads and source checks.

def _load_raw(spark, source_dir, feed, name):
    df = _feed(spark, source_dir, feed)
    path = new_work_dir(spark, name)
    daily.load_raw(df, feed, path)
    return read_table(spark, path, daily.RAW.part_col).select(*df.columns)


def load_raw_games(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy the regular-season feed unchanged into a raw table stored by month of start time."""
    return _load_raw(spark, source_dir, feeds.REGULAR, "raw_games_wide")


def load_raw_postseason(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy the postseason feed unchanged into a raw table stored by month of start time."""
    return _load_raw(spark, source_dir, feeds.POSTSEASON, "raw_games_post_wide")


def load_raw_schedules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy the schedule feed unchanged into a raw table stored by month of start time."""
    return _load_raw(spark, source_dir, feeds.SCHEDULES, "raw_schedules")


def source_schema_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Required feed columns that are missing or typed so the jobs cannot read them."""
    return feeds.source_schema_check(spark, _sources(spark, source_dir))


# Staging and dimensions.

def stg_games(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged regular-season rows: typed, renamed, with winner, total and margin."""
    return stg.stg_games(_raw_games(spark, source_dir))


def stg_postseason(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged postseason rows, scored like the regular season and tagged POSTSEASON."""
    return stg.stg_postseason(_feed(spark, source_dir, feeds.POSTSEASON))


def stg_schedules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Schedule entries with an id, keeping null dates and repeated ids."""
    return stg.stg_schedules(_feed(spark, source_dir, feeds.SCHEDULES))


def stg_teams(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (id, name) club pairs from both sides of every raw row, with the focus flag."""
    return stg.stg_teams(_raw_games(spark, source_dir))


def dim_teams(spark: SparkSession, source_dir: str) -> DataFrame:
    """The club pairs with division and league."""
    return _dim_teams(spark, source_dir)


# Facts.

def fct_games(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full build of the regular-season fact, stored by month of game date."""
    return _written(spark, "fct_games", _counted_games(spark, source_dir)).select(*facts.FCT_GAMES_COLUMNS)


def fct_postseason_games(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full build of the postseason fact, stored by month of game date."""
    return (_written(spark, "fct_postseason_games", _fct_postseason(spark, source_dir))
            .select(*facts.FCT_POSTSEASON_COLUMNS))


def _stored_fact(spark, source_dir) -> tuple[str, T.StructType]:
    """A new stored fact built from the regular-season feed at T0: its path and columns."""
    path = new_work_dir(spark, "fct_games")
    lay = daily.FACT
    first = _counted_games(spark, source_dir, T0)
    write_by_month(first, path, "game_date", lay.part_col, list(lay.cluster), lay.key)
    return path, first.schema


def _incremental_fact(spark, source_dir, lookback_days: int) -> str:
    """Path of a fact that was built from the feed and then loaded with the next delivery."""
    path, schema = _stored_fact(spark, source_dir)
    _load_updates(spark, source_dir, path, schema, lookback_days)
    return path


def _load_updates(spark, source_dir, path: str, schema: T.StructType, lookback_days: int) -> None:
    """Load the next delivery into the fact at ``path``."""
    updates = _feed(spark, source_dir, feeds.UPDATES)
    batch = facts.counted_games(stg.stg_games(updates), _dim_teams(spark, source_dir), T1)
    upsert_months(spark, path, batch, "game_id", "game_date", daily.FACT.part_col, schema, list(daily.FACT.cluster),
                  lookback_days=lookback_days, load_id=feeds.UPDATES)


def fct_games_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the next delivery into the fact: rows dated after its latest date, upserted by game id."""
    return read_table(spark, _incremental_fact(spark, source_dir, 0), daily.FACT.part_col)


def fct_games_incremental_lookback(spark: SparkSession, source_dir: str) -> DataFrame:
    """The incremental load that also accepts rows up to three days before the latest date."""
    return read_table(spark, _incremental_fact(spark, source_dir, 3), daily.FACT.part_col)


def fact_month_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact's stored index of games by month, as the next delivery leaves it."""
    return month_index(spark, _incremental_fact(spark, source_dir, 0), "game_id", daily.FACT.part_col)


#: The column that a delivery brings first, and when the two parts of that delivery are cut and loaded.
WEATHER = "weatherCondition"
WEATHER_UNTIL, WEATHER_LOAD, PLAIN_LOAD = (datetime(2019, 9, 26, tzinfo=timezone.utc), datetime(2019, 9, 26, 6, tzinfo=timezone.utc),
                                           datetime(2019, 10, 1, 6, tzinfo=timezone.utc))


def fct_games_new_column(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add the weather to the stored fact with one load and keep it when the next load lacks it."""
    path, schema = _stored_fact(spark, source_dir)
    updates, teams = _feed(spark, source_dir, feeds.UPDATES), _dim_teams(spark, source_dir)
    early = F.col("startTime") < F.lit(WEATHER_UNTIL)
    for rows, load_time, keep in ((updates.where(early), WEATHER_LOAD, (WEATHER,)), (updates.where(~early), PLAIN_LOAD, ())):
        batch = facts.counted_games(stg.stg_games(rows, keep), teams, load_time, keep)
        upsert_months(spark, path, batch, "game_id", "game_date", daily.FACT.part_col, schema, list(daily.FACT.cluster), append_new_columns=True)
    return read_table(spark, path, daily.FACT.part_col)


REPAIR_TIME = datetime(2019, 9, 25, 6, tzinfo=timezone.utc)


def repair_game_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The incrementally loaded fact after a repair from the latest version of every game in both deliveries."""
    path = _incremental_fact(spark, source_dir, 0)
    return daily.repair_game_fact(spark, path, _raw_games(spark, source_dir), _feed(spark, source_dir, feeds.UPDATES),
                                  _dim_teams(spark, source_dir), REPAIR_TIME)


POSTSEASON_CUT = datetime(2015, 1, 1, tzinfo=timezone.utc)


def fct_postseason_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two postseason loads: games before the cut first, then every row merged above the mark."""
    path = new_work_dir(spark, "fct_postseason_games")
    lay = daily.FACT
    raw_post = _feed(spark, source_dir, feeds.POSTSEASON)
    teams = _once(spark, "teams", _dim_teams(spark, source_dir))
    first = _fct_postseason(spark, source_dir, T0, raw_post.where(F.col("startTime") < F.lit(POSTSEASON_CUT)), teams)
    upsert_months(spark, path, first, "game_id", "game_date", lay.part_col, first.schema, list(lay.cluster))
    second = _fct_postseason(spark, source_dir, T1, raw_post, teams)
    upsert_months(spark, path, second, "game_id", "game_date", lay.part_col, first.schema, list(lay.cluster))
    return read_table(spark, path, lay.part_col, first.schema)


# Aggregates.

def agg_team_season_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Season standings, stored and read back."""
    return _written(spark, "agg_team_season_stats", _standings(spark, source_dir))


def agg_team_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw-row team stats per season, stored and read back."""
    return _written(spark, "agg_team_stats", _team_stats(spark, source_dir))


def agg_focus_team_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """The focus club's seasons with win-rate change and trailing mean."""
    return agg.agg_focus_team_performance(_standings(spark, source_dir))


def team_season_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Season-over-season changes and trailing means for every club."""
    return an.team_season_trends(_standings(spark, source_dir))


def league_season_baseline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-season club count, means and sample deviations of win rate and runs."""
    return an.league_season_baseline(_standings(spark, source_dir))


def team_home_away_splits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Home and away records of each club and season side by side."""
    return an.team_home_away_splits(_fct_games(spark, source_dir))


def team_monthly_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Games, wins, losses, ties and runs per club, season and month."""
    return an.team_monthly_records(_fct_games(spark, source_dir))


def standings_from_latest_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Standings after reducing the feed to the latest version of each game."""
    raw = _raw_games(spark, source_dir)
    latest = an.dedup_latest_games(raw)
    fct = facts.fct_games(stg.stg_games(latest), dims.dim_teams(stg.stg_teams(raw)), T0)
    return agg.agg_team_season_stats(fct)


# Dashboards.

def dash_focus_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """The focus club's season dashboard, stored and read back."""
    return _written(spark, "dash_focus_overview", dash.dash_focus_overview(_standings(spark, source_dir),
                                                                           load_time=T0))


def dash_league_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every standings row against its season, stored and read back."""
    return _written(spark, "dash_league_comparison",
                    dash.dash_league_comparison(_standings(spark, source_dir), load_time=T0))


def dash_league_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Division and league labels of the league comparison."""
    return dash.dash_league_labels(_standings(spark, source_dir))


def league_comparison_corrected_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """League comparison with short-name labels and best-is-100 percentiles."""
    return dash.league_comparison_corrected_labels(_standings(spark, source_dir))


def dash_team_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Club-season offense report against season baselines, stored and read back."""
    return _written(spark, "dash_team_analysis", dash.dash_team_analysis(agg_team_stats(spark, source_dir), load_time=T0))


def dash_game_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    """The focus club's game dashboard, stored by month of game date."""
    return _written(spark, "dash_game_analysis", _counted_dash_games(spark, source_dir)).select(
        *dash.GAME_DASHBOARD_COLUMNS)


def dash_postseason_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """The focus club's postseason dashboard, stored by month of game date."""
    return _written(spark, "dash_postseason_summary", _dash_postseason(spark, source_dir)).select(
        *dash.POSTSEASON_DASHBOARD_COLUMNS)


def dash_game_analysis_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Advance the game dashboard after the fact's incremental load, above its own latest date."""
    lay = daily.GAME_DASHBOARD
    path = new_work_dir(spark, "dash_game_analysis")
    fact, fact_schema = _stored_fact(spark, source_dir)
    dates = dims.dim_dates(spark)
    first = dash.dash_game_analysis(stored_since(spark, fact, daily.FACT.part_col, None), dates, T0)
    write_by_month(first, path, "game_date", lay.part_col, list(lay.cluster), lay.key)
    _load_updates(spark, source_dir, fact, fact_schema, 0)
    # Only games after the dashboard's latest date are added, so earlier months of the fact are not read.
    latest = high_water_mark(spark, path, "game_date", lay.part_col, first.schema)
    batch = dash.dash_game_analysis(stored_since(spark, fact, daily.FACT.part_col, latest), dates, T1)
    upsert_months(spark, path, batch, "game_id", "game_date", lay.part_col, first.schema, list(lay.cluster))
    return read_table(spark, path, lay.part_col, first.schema)


def dash_postseason_summary_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the postseason dashboard on the early fact, then add focus games above its latest date."""
    lay = daily.GAME_DASHBOARD
    path = new_work_dir(spark, "dash_postseason_summary")
    raw_post = _feed(spark, source_dir, feeds.POSTSEASON)
    early = _fct_postseason(spark, source_dir, T0, raw_post.where(F.col("startTime") < F.lit(POSTSEASON_CUT)))
    first = dash.dash_postseason_summary(early, dims.dim_dates(spark), load_time=T0)
    write_by_month(first, path, "game_date", lay.part_col, list(lay.cluster), lay.key)
    merged_fact = fct_postseason_incremental(spark, source_dir)
    batch = dash.dash_postseason_summary(merged_fact, dims.dim_dates(spark), load_time=T1)
    upsert_months(spark, path, batch, "game_id", "game_date", lay.part_col, first.schema, list(lay.cluster))
    return read_table(spark, path, lay.part_col, first.schema)


def postseason_round_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """The focus club's postseason record per season and round code."""
    return an.postseason_round_records(_feed(spark, source_dir, feeds.POSTSEASON))


def focus_opponent_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """The focus club's record against each opponent per season."""
    return an.focus_opponent_records(_dash_games(spark, source_dir))


def calendar_attendance_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Games, mean attendance and mean runs per season and weekday."""
    return an.calendar_attendance_profile(_fct_games(spark, source_dir), dims.dim_dates(spark))


def venue_season_attendance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Games and attendance totals, means and maxima per venue and season."""
    return an.venue_season_attendance(stg.stg_games(_raw_games(spark, source_dir)))


def game_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every state of each game over both deliveries, with the time for which it held."""
    return an.game_version_history(_raw_games(spark, source_dir), _feed(spark, source_dir, feeds.UPDATES))


# Season races.

def club_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every spelling of a club name in the four feeds, with its club."""
    return races.club_names([_feed(spark, source_dir, n) for n in (feeds.REGULAR, feeds.UPDATES, feeds.POSTSEASON, feeds.SCHEDULES)])


def division_race(spark: SparkSession, source_dir: str) -> DataFrame:
    """Division standings after every day with games."""
    return races.division_race(_raw_games(spark, source_dir))


def scheduled_games_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coming games with both clubs' records so far."""
    return races.scheduled_games_preview(_feed(spark, source_dir, feeds.SCHEDULES), _raw_games(spark, source_dir))


def club_strength(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strength of every club in each season, given whom it met."""
    return races.club_strength(_raw_games(spark, source_dir))


def division_title_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """When each club had won its division for certain, or could no longer win it."""
    return races.division_title_dates(_raw_games(spark, source_dir), _feed(spark, source_dir, feeds.SCHEDULES))


def _finished_games(spark: SparkSession, source_dir: str) -> DataFrame:
    """Finished games in their latest version, one staged row for each."""
    latest = latest_version(_feed(spark, source_dir, feeds.REGULAR), "gameId", ["updatedAt", "ingestSeq"])
    return stg.stg_games(latest.where("gameStatus = 'closed'"))


def team_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of streaks and the longest winning and losing runs of each club per season."""
    return an.team_streaks(_finished_games(spark, source_dir))


def venue_home_advantage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Home win rate per venue and season against the league-wide home win rate."""
    return an.venue_home_advantage(_finished_games(spark, source_dir))


def pairwise_game_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Games and wins of each pair of clubs per season."""
    return an.pairwise_game_records(stg.stg_games(_raw_games(spark, source_dir)))


# Reports.

def report_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overview page: the focus club's seasons 2012-2018 against the league mean."""
    return rep.report_overview(_standings(spark, source_dir))


def report_team_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Team page: AL East clubs of 2016 ranked by mean runs."""
    return rep.report_team_ranking(_team_stats(spark, source_dir), _dim_teams(spark, source_dir))


def report_head_to_head(spark: SparkSession, source_dir: str) -> DataFrame:
    """League page: chosen clubs of 2016 beside the focus club and the league."""
    return rep.report_head_to_head(dash.dash_league_comparison(_standings(spark, source_dir), load_time=T0))


def report_game_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Game page: the focus club's regular and postseason results in date order."""
    return rep.report_game_results(_dash_games(spark, source_dir), _dash_postseason(spark, source_dir))


# Feed reconciliation.

def dedup_latest_games(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest delivered version of each regular-season game."""
    return an.dedup_latest_games(_raw_games(spark, source_dir))


def duplicate_game_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Game ids delivered more than once and how their copies differ."""
    return an.duplicate_game_report(_raw_games(spark, source_dir))


def team_identity_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Club names with several ids and ids with several names."""
    return an.team_identity_conflicts(stg.stg_teams(_raw_games(spark, source_dir)))


def current_vs_final_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged rows whose current runs differ from final runs."""
    return an.current_vs_final_runs(_raw_games(spark, source_dir))


def schedule_vs_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Schedule entries reconciled with played games per game id."""
    return an.schedule_vs_results(_feed(spark, source_dir, feeds.SCHEDULES), _raw_games(spark, source_dir))


def schedule_status_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Schedule entries and distinct games per season and status."""
    return an.schedule_status_summary(stg.stg_schedules(_feed(spark, source_dir, feeds.SCHEDULES)))


def approx_games_per_season(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged rows and an approximate distinct-game count per season."""
    return an.approx_games_per_season(stg.stg_games(_raw_games(spark, source_dir)))


def rejected_source_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine the rows staging drops, written beside the staged data."""
    s = _sources(spark, source_dir)
    rows = qa.rejected_source_rows(s[feeds.REGULAR], s[feeds.POSTSEASON], s[feeds.SCHEDULES])
    return _written(spark, "rejected_source_rows", rows)


def ignored_late_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the next delivery that a strict high-water load would ignore."""
    old = stg.stg_games(_raw_games(spark, source_dir))
    batch = stg.stg_games(_feed(spark, source_dir, feeds.UPDATES), keep=("ingestSeq",))
    return an.ignored_late_rows(old, batch)


def replay_daily_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact a daily strict upsert would hold, replayed by arrival day."""
    rows = stg.stg_games(_raw_games(spark, source_dir), keep=("updatedAt",))
    needed = ["game_id", "game_date", "home_team", "away_team", "home_runs", "away_runs", "updatedAt"]
    return an.replay_daily_loads(_once(spark, "replayed-games", rows.select(needed)))


# Data quality.

def _quality_tables(spark, source_dir, with_standings: bool = True) -> dict[str, DataFrame]:
    """The checked datasets; those that many checks read are stored once."""
    s = _sources(spark, source_dir)
    raw = s[feeds.REGULAR]
    st = _once(spark, "checked-teams", stg.stg_teams(raw))
    dt = dims.dim_teams(st)
    staged = stg.stg_games(raw)
    fct = _once(spark, "checked-games", facts.fct_games(staged, dt, T0))
    tables = {}
    if with_standings:
        standings = _once(spark, "checked-standings", agg.agg_team_season_stats(fct))
        tables = {"agg_team_season_stats": standings, "agg_focus_team_performance": agg.agg_focus_team_performance(standings)}
    return tables | {
        "games_wide": raw, "schedules": s[feeds.SCHEDULES], "games_post_wide": s[feeds.POSTSEASON],
        "stg_games": staged, "stg_postseason": stg.stg_postseason(s[feeds.POSTSEASON]),
        "stg_schedules": stg.stg_schedules(s[feeds.SCHEDULES]), "stg_teams": st, "dim_teams": dt,
        "dim_dates": dims.dim_dates(spark), "fct_games": fct,
        "fct_postseason_games": facts.fct_postseason_games(stg.stg_postseason(s[feeds.POSTSEASON]), dt, T0),
    }


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values that repeat in the nine uniqueness-checked columns."""
    return qa.check_unique(_quality_tables(spark, source_dir))


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null counts of the 23 not-null-checked columns that have nulls."""
    return qa.check_not_null(_quality_tables(spark, source_dir))


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values outside the accepted lists of the five checked columns."""
    return qa.check_accepted_values(_quality_tables(spark, source_dir, with_standings=False))


def assert_no_negative_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows with negative runs."""
    return qa.assert_no_negative_runs(_fct_games(spark, source_dir))


def assert_win_pct_valid_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Standings rows with a win rate outside 0 to 1."""
    return qa.assert_win_pct_valid_range(_standings(spark, source_dir))


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failure counts of all 39 assertions."""
    return qa.quality_report(spark, _quality_tables(spark, source_dir))


# Daily runs.

def daily_full_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build every dataset into a fresh warehouse folder and report row counts."""
    return daily.daily_full_build(spark, _sources(spark, source_dir), new_work_dir(spark, "warehouse"), T0)


def daily_incremental_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Day one: full build.  Day two: the feed plus the next delivery, loaded incrementally."""
    root = new_work_dir(spark, "warehouse")
    sources = _sources(spark, source_dir)
    daily.daily_full_build(spark, sources, root, T0)
    day2 = dict(sources)
    day2[feeds.REGULAR] = daily.game_feed_with_updates(sources[feeds.REGULAR],
                                                       _feed(spark, source_dir, feeds.UPDATES))
    return daily.daily_incremental_run(spark, day2, root, T1)


def promote_dev_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the mart with the next delivery in a test area, compare it with production, then put it into production.

    Returns the comparison: rows before and after, removed and added, for each table.
    """
    live, test = new_work_dir(spark, "warehouse"), new_work_dir(spark, "test-warehouse")
    sources = _sources(spark, source_dir)
    delivered = daily.game_feed_with_updates(sources[feeds.REGULAR], _feed(spark, source_dir, feeds.UPDATES))
    daily.build_tables(spark, sources, live, promotion.MART_TABLES, T0)
    daily.build_tables(spark, sources | {feeds.REGULAR: delivered}, test, promotion.MART_TABLES, T1)
    changes = _once(spark, "promoted-changes", promotion.compare_builds(spark, live, test))
    promotion.promote(spark, live, test)
    return changes


# Snapshots.

SNAPSHOT_DAY = date(2019, 9, 23)


def _mart_for_snapshots(spark, source_dir) -> dict[str, str]:
    """Build the six backed-up mart tables into a fresh warehouse; name -> path."""
    wh = daily.Warehouse(spark, new_work_dir(spark, "warehouse"))
    raw = _raw_games(spark, source_dir)
    dt = wh.write("dim_teams", dims.dim_teams(stg.stg_teams(raw)))
    wh.write("dim_dates", dims.dim_dates(spark))
    fct = wh.write("fct_games", facts.counted_games(stg.stg_games(raw), dt, T0))
    wh.write("fct_postseason_games", facts.counted_postseason_games(
        stg.stg_postseason(_feed(spark, source_dir, feeds.POSTSEASON)), dt, T0))
    standings = wh.write("agg_team_season_stats", agg.agg_team_season_stats(fct))
    wh.write("agg_focus_team_performance", agg.agg_focus_team_performance(standings))
    return {name: wh.path(name) for name in SNAPSHOT_TABLES}


def snapshot_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Back up the six mart tables as copies dated 2019-09-23 that expire seven days later."""
    tables = _mart_for_snapshots(spark, source_dir)
    return snap.snapshot_tables(spark, tables, new_work_dir(spark, "snapshots"), SNAPSHOT_DAY)


def expire_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten daily backups (2019-09-14 to 09-23), then expiry on 2019-09-23."""
    tables = _mart_for_snapshots(spark, source_dir)
    root = new_work_dir(spark, "snapshots")
    for offset in range(9, -1, -1):
        snap.snapshot_tables(spark, tables, root, date.fromordinal(SNAPSHOT_DAY.toordinal() - offset))
    return snap.expire_snapshots(spark, root, SNAPSHOT_TABLES, SNAPSHOT_DAY)


def _fact_with_two_snapshots(spark, source_dir):
    """Live fact after the incremental load, with snapshots taken before (09-23) and after (09-24) it."""
    lay = daily.FACT
    live = new_work_dir(spark, "fct_games")
    root = new_work_dir(spark, "snapshots")
    first = _counted_games(spark, source_dir, T0)
    write_by_month(first, live, "game_date", lay.part_col, list(lay.cluster), lay.key)
    snap.snapshot_tables(spark, {"fct_games": live}, root, SNAPSHOT_DAY)
    batch = facts.counted_games(stg.stg_games(_feed(spark, source_dir, feeds.UPDATES)),
                                _dim_teams(spark, source_dir), T1)
    upsert_months(spark, live, batch, "game_id", "game_date", lay.part_col, first.schema, list(lay.cluster))
    snap.snapshot_tables(spark, {"fct_games": live}, root, date(2019, 9, 24))
    return live, root, first.schema


def read_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact as it stood at 2019-09-23 18:00 UTC, from the newest snapshot not later than that."""
    _, root, schema = _fact_with_two_snapshots(spark, source_dir)
    ts = datetime(2019, 9, 23, 18, 0, tzinfo=timezone.utc)
    return snap.read_as_of(spark, root, "fct_games", ts, schema).select(*facts.FCT_GAMES_COLUMNS)


def restore_from_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the live fact with its 2019-09-23 snapshot, month by month, and read it back."""
    live, root, schema = _fact_with_two_snapshots(spark, source_dir)
    copy = snap.stored_copy(spark, root, "fct_games", SNAPSHOT_DAY, schema).select(*schema.fieldNames())
    lay = daily.FACT
    replace_by_month(spark, live, copy, "game_date", lay.part_col, list(lay.cluster), lay.key)
    return read_table(spark, live, lay.part_col, schema).select(*facts.FCT_GAMES_COLUMNS)
