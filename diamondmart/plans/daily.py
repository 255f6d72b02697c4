"""The daily build and the next day's incremental run over a warehouse folder.

``LINEAGE`` names what each dataset reads.  A run builds every dataset as soon as its inputs are there and checks each
with the data-quality assertions on it.  Told to stop on failures, it waits for the checks instead and skips every dataset
behind a failed one, whose stored table stays as it was.  ``daily_full_build`` builds all tables from the feeds;
``daily_incremental_run`` merges new games into the facts and game dashboards above their high-water
marks and rebuilds the rest.  Every step either
replaces a table or is an idempotent upsert, so a stopped run can be rerun.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diamondmart.operators.latest import latest_version
from diamondmart.operators.repeats import in_full, times
from diamondmart.plans import aggregates as agg
from diamondmart.plans import dashboards as dash
from diamondmart.plans import dimensions as dims
from diamondmart.plans import facts
from diamondmart.plans import quality
from diamondmart.plans import snapshots
from diamondmart.plans import staging as stg
from diamondmart.sources import feeds
from diamondmart.sources.files import Files
from diamondmart.sources.tables import (finish_replacing, high_water_mark, read_stored, read_table, repair_months,
                                        replace_by_month, replace_table, stored_since, upsert_months, write_by_month)


@dataclass(frozen=True)
class TableLayout:
    """How a stored table is split: month of ``month_of`` into ``part_col``, clustered on ``cluster``."""
    month_of: str | None = None
    part_col: str | None = None
    cluster: tuple[str, ...] = ()
    key: str | None = None


RAW = TableLayout("startTime", "start_month", ("homeTeamName", "awayTeamName"), "gameId")
FACT = TableLayout("game_date", "game_month", ("home_team", "season_year"), "game_id")
GAME_DASHBOARD = TableLayout("game_date", "game_month", ("season_year", "home_team", "away_team"), "game_id")
PLAIN = TableLayout()

LAYOUTS = {
    "raw_games_wide": RAW, "raw_games_post_wide": RAW, "raw_schedules": RAW,
    "fct_games": FACT, "fct_postseason_games": FACT,
    "dash_game_analysis": GAME_DASHBOARD, "dash_postseason_summary": GAME_DASHBOARD,
}
#: What each dataset reads, in an order in which they can be built.
LINEAGE: dict[str, tuple[str, ...]] = {
    "raw_games_wide": (feeds.REGULAR,), "raw_games_post_wide": (feeds.POSTSEASON,), "raw_schedules": (feeds.SCHEDULES,),
    "stg_games": ("raw_games_wide",), "stg_postseason": ("raw_games_post_wide",), "stg_schedules": ("raw_schedules",),
    "stg_teams": ("raw_games_wide",), "dim_teams": ("stg_teams",), "dim_dates": (),
    "fct_games": ("stg_games", "dim_teams"), "fct_postseason_games": ("stg_postseason", "dim_teams"),
    "agg_team_season_stats": ("fct_games",), "agg_team_stats": ("raw_games_wide",),
    "agg_focus_team_performance": ("agg_team_season_stats",),
    "dash_focus_overview": ("agg_team_season_stats",), "dash_league_comparison": ("agg_team_season_stats",),
    "dash_team_analysis": ("agg_team_stats",), "dash_game_analysis": ("fct_games", "dim_dates"),
    "dash_postseason_summary": ("fct_postseason_games", "dim_dates"),
}
DATASETS = list(LINEAGE)
STAGING_VIEWS = {"stg_games", "stg_postseason", "stg_schedules"}
#: Datasets that grow by upserts after the first build, each with the table it needs only the recent months of.
INCREMENTAL = {"fct_games": "raw_games_wide", "fct_postseason_games": "raw_games_post_wide",
               "dash_game_analysis": "fct_games", "dash_postseason_summary": "fct_postseason_games"}

Tables = dict[str, DataFrame]


class Warehouse:
    """Tables of the mart under one root folder, written and read by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def layout(self, name: str) -> TableLayout:
        return LAYOUTS.get(name, PLAIN)

    def write(self, name: str, df: DataFrame, grouped: bool = False) -> DataFrame:
        """Replace a table in full and return it as read back.

        The new contents are computed beside a table that exists, which stays readable until they are complete.
        ``grouped`` says that the rows lie together by month, as when they come from the stored table.
        """
        lay, path = self.layout(name), self.path(name)
        exists = table_exists(self.spark, path)
        if lay.part_col and exists:
            replace_by_month(self.spark, path, df, lay.month_of, lay.part_col, list(lay.cluster), lay.key, grouped)
        elif lay.part_col:
            write_by_month(df, path, lay.month_of, lay.part_col, list(lay.cluster), lay.key, grouped)
        else:
            replace_table(self.spark, path, df)
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        lay = self.layout(name)
        if lay.part_col:
            return read_table(self.spark, self.path(name), lay.part_col)
        finish_replacing(self.spark, self.path(name))
        return self.spark.read.parquet(self.path(name))

    def stored(self, name: str) -> DataFrame:
        """``read`` with equal rows held once, if the table stores them so."""
        lay = self.layout(name)
        return read_stored(self.spark, self.path(name)).drop(lay.part_col) if lay.part_col else self.read(name)

    def high_water(self, name: str) -> object:
        """Largest date of a stored month-partitioned table (None when missing or empty)."""
        lay = self.layout(name)
        if not table_exists(self.spark, self.path(name)):
            return None
        return high_water_mark(self.spark, self.path(name), lay.month_of, lay.part_col, self.read(name).schema)

    def read_since(self, name: str, since) -> DataFrame:
        """``stored`` for the months from ``since`` onward; other month folders are not read."""
        return stored_since(self.spark, self.path(name), self.layout(name).part_col, since)

    def upsert(self, name: str, batch: DataFrame, key: str = "game_id") -> dict:
        lay = self.layout(name)
        return upsert_months(self.spark, self.path(name), batch, key, lay.month_of, lay.part_col,
                             batch.schema, list(lay.cluster))


def publish_view(df: DataFrame, name: str) -> None:
    """Name a dataset for SQL users without storing rows (staging stays lazy)."""
    df.createOrReplaceTempView(name)


def table_exists(spark: SparkSession, path: str) -> bool:
    return Files(spark).exists(path)


def load_raw(df: DataFrame, feed: str, path: str) -> None:
    """Check the feed's required columns, then replace the raw table by month of start time."""
    feeds.require_columns(df, feed)
    write_by_month(df, path, "startTime", RAW.part_col, list(RAW.cluster), RAW.key)


def _check_sources(spark: SparkSession, sources: dict[str, DataFrame]) -> None:
    problems = feeds.source_schema_check(spark, sources).collect()
    if problems:
        raise ValueError("feed schemas cannot be loaded: " +
                         ", ".join(f"{r.source}.{r.column_name} {r.problem}" for r in problems))


def _with_feed_names(t: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The stored tables, the raw ones also under the names of their feeds, as the assertions call them."""
    return t | {name: t[f"raw_{name}"] for name in (feeds.REGULAR, feeds.POSTSEASON, feeds.SCHEDULES)}


def restore_tables(spark: SparkSession, warehouse_root: str, snapshot_root: str, names: list[str], day: date) -> None:
    """Replace stored tables with their newest unexpired copies dated on or before ``day``; all must have one."""
    wh = Warehouse(spark, warehouse_root)
    missing = [name for name in names if snapshots.copy_date(spark, snapshot_root, name, day) is None]
    if missing:
        raise ValueError(f"no snapshot to restore by {day}: {', '.join(missing)}")
    for name in names:
        wh.write(name, snapshots.stored_copy(spark, snapshot_root, name, day).drop(wh.layout(name).part_col or ""))


def repair_game_fact(spark: SparkSession, path: str, games: DataFrame, updates: DataFrame, dim_teams: DataFrame,
                     load_time: datetime) -> DataFrame:
    """Bring the stored game fact up to date with both deliveries, one row for each game from its latest version.

    Late games and corrections that the high-water mark kept out are added, repeats go, and only months that differ are
    rewritten.  Of versions updated at the same time the one of ``updates`` counts, then the one delivered last.
    """
    side = lambda df, later: df.select(*stg.GAME_COLUMNS, "updatedAt", "ingestSeq", F.lit(later).alias("_later"))
    rows = side(games, 0).unionByName(side(updates, 1))
    latest = latest_version(rows.where("startTime is not null"), "gameId", ["updatedAt", "_later", "ingestSeq"])
    # Flag and division depend on the name alone, so a name under several ids still gives one row.
    source = facts.counted_games(stg.stg_games(latest), dim_teams.dropDuplicates(["team_name"]), load_time)
    repair_months(spark, path, source, FACT.key, FACT.month_of, FACT.part_col, list(FACT.cluster))
    return read_table(spark, path, FACT.part_col)


def check_warehouse(spark: SparkSession, warehouse_root: str) -> DataFrame:
    """Failure counts of all 39 assertions on the tables as they are stored now."""
    wh = Warehouse(spark, warehouse_root)
    t = {name: wh.stored(name) for name in DATASETS if name not in STAGING_VIEWS}
    return quality.quality_report(spark, _with_feed_names(t | {name: STAGING[name](t) for name in STAGING_VIEWS}))


STAGING: dict[str, Callable[[Tables], DataFrame]] = {
    "stg_games": lambda t: stg.stg_games(t["raw_games_wide"]),
    "stg_postseason": lambda t: stg.stg_postseason(t["raw_games_post_wide"]),
    "stg_schedules": lambda t: stg.stg_schedules(t["raw_schedules"]),
}


def _steps(spark: SparkSession, load_time: datetime) -> dict[str, Callable[[Tables], DataFrame]]:
    """How each dataset follows from the tables it reads."""
    return STAGING | {
        "raw_games_wide": lambda t: t[feeds.REGULAR],
        "raw_games_post_wide": lambda t: t[feeds.POSTSEASON],
        "raw_schedules": lambda t: t[feeds.SCHEDULES],
        "stg_teams": lambda t: stg.stg_teams(t["raw_games_wide"]),
        "dim_teams": lambda t: dims.dim_teams(t["stg_teams"]),
        "dim_dates": lambda t: dims.dim_dates(spark),
        "fct_games": lambda t: facts.counted_games(t["stg_games"], t["dim_teams"], load_time),
        "fct_postseason_games": lambda t: facts.counted_postseason_games(t["stg_postseason"], t["dim_teams"], load_time),
        "agg_team_season_stats": lambda t: agg.agg_team_season_stats(t["fct_games"]),
        "agg_team_stats": lambda t: agg.agg_team_stats(t["raw_games_wide"]),
        "agg_focus_team_performance": lambda t: agg.agg_focus_team_performance(t["agg_team_season_stats"]),
        "dash_focus_overview": lambda t: dash.dash_focus_overview(t["agg_team_season_stats"], load_time=load_time),
        "dash_league_comparison": lambda t: dash.dash_league_comparison(t["agg_team_season_stats"], load_time=load_time),
        "dash_team_analysis": lambda t: dash.dash_team_analysis(t["agg_team_stats"], load_time=load_time),
        "dash_game_analysis": lambda t: dash.dash_game_analysis(t["fct_games"], t["dim_dates"], load_time),
        "dash_postseason_summary": lambda t: dash.dash_postseason_summary(t["fct_postseason_games"], t["dim_dates"], load_time=load_time),
    }


def build_tables(spark: SparkSession, sources: Tables, warehouse_root: str, names: list[str], load_time: datetime) -> Tables:
    """Build and store only the named tables, each as soon as those that it reads are there; returns them as stored.

    Datasets that they read besides are computed along the way and not stored.
    """
    wh, steps = Warehouse(spark, warehouse_root), _steps(spark, load_time)
    built: dict[str, Future] = {}

    def build(name: str) -> DataFrame:
        df = steps[name]({source: sources[source] if source in sources else built[source].result() for source in LINEAGE[name]})
        return wh.write(name, df) if name in names else in_full(df)

    wanted = set(names)
    for name in reversed(DATASETS):
        if name in wanted:
            wanted.update(LINEAGE[name])
    with ThreadPoolExecutor(len(LINEAGE)) as pool:
        for name in DATASETS:
            if name in wanted:
                built[name] = pool.submit(build, name)
        return {name: built[name].result() for name in names}


@dataclass
class Run:
    """The tables that a run built, with their rows as they are stored, and the failure counts of the assertions on each and on the feeds."""
    tables: Tables
    checks: dict[str, list]

    def failed(self, name: str) -> int:
        return sum(not check["passed"] for check in self.checks[name])


def _run(spark: SparkSession, sources: Tables, warehouse_root: str, load_time: datetime, gate: bool, incremental: bool = False) -> Run:
    """Build and check all datasets, each as soon as its inputs allow; with ``gate`` those behind a failed check are skipped."""
    _check_sources(spark, sources)
    wh, steps = Warehouse(spark, warehouse_root), _steps(spark, load_time)
    run = Run(dict(sources), {})
    built: dict[str, Future] = {}
    checked: dict[str, Future] = {}

    def upsert(name: str) -> None:
        """Merge into a stored table what follows from the recent months of its largest input."""
        source = INCREMENTAL[name]
        recent = run.tables | {source: wh.read_since(source, wh.high_water(name))}
        recent |= {view: STAGING[view](recent) for view in LINEAGE[name] if view in STAGING}
        wh.upsert(name, steps[name](recent))

    def build(name: str) -> bool:
        ready = [(checked if gate else built)[source].result() for source in LINEAGE.get(name, ())]
        if not all(ready):
            return False
        if name in STAGING_VIEWS:
            run.tables[name] = steps[name](run.tables)
            publish_view(run.tables[name], name)
        elif incremental and name in INCREMENTAL:
            upsert(name)
            run.tables[name] = wh.stored(name)
        elif name in steps:
            wh.write(name, steps[name](run.tables))
            run.tables[name] = wh.stored(name)
        return True

    def check(name: str) -> bool:
        if not built[name].result():
            return False
        report = quality.quality_report(spark, {name: run.tables[name]})
        run.checks[name] = report.collect() if report is not None else []
        return run.failed(name) == 0

    with ThreadPoolExecutor(2 * len(sources) + 2 * len(LINEAGE) + 1) as pool:
        rejected = pool.submit(lambda: wh.write("rejected_source_rows", quality.rejected_source_rows(
            *(sources[name] for name in (feeds.REGULAR, feeds.POSTSEASON, feeds.SCHEDULES)))))
        for name in [*sources, *LINEAGE]:
            built[name] = pool.submit(build, name)
            checked[name] = pool.submit(check, name)
        for step in (rejected, *built.values(), *checked.values()):
            step.result()
    wh.write("quality_report", spark.createDataFrame([tuple(row) for rows in run.checks.values() for row in rows], quality.REPORT))
    return run


def _row_counts(spark: SparkSession, run: Run) -> DataFrame:
    rows = lambda df: F.coalesce(F.sum(times(df)), F.lit(0)).alias("rows")
    frames = [run.tables[name].agg(rows(run.tables[name])).select(F.lit(name).alias("dataset"), "rows")
              for name in DATASETS if name in run.tables]
    return reduce(DataFrame.unionByName, frames) if frames else spark.createDataFrame([], "dataset string, rows long")


def _finished(spark: SparkSession, run: Run, stop_on_failure: bool) -> DataFrame:
    if stop_on_failure:
        quality.enforce_rows([row for rows in run.checks.values() for row in rows])
    return _row_counts(spark, run)


def daily_full_build(spark: SparkSession, sources: Tables, warehouse_root: str,
                     load_time: datetime, stop_on_failure: bool = False) -> DataFrame:
    """Build all nineteen datasets in lineage order and return (dataset, rows).

    With ``stop_on_failure`` every dataset behind a failed assertion is left as it was, and the run then ends with an error.
    """
    return _finished(spark, _run(spark, sources, warehouse_root, load_time, stop_on_failure), stop_on_failure)


def gated_full_build(spark: SparkSession, sources: Tables, warehouse_root: str, load_time: datetime) -> DataFrame:
    """``daily_full_build`` that stops on failures but reports them: (dataset, status, rows, failed_checks).

    A dataset is ``passed``, ``failed`` (built, but an assertion on it does not hold) or ``skipped`` (something that it reads,
    directly or through others, failed).
    """
    run = _run(spark, sources, warehouse_root, load_time, gate=True)
    states = [(name, "skipped", None) if name not in run.tables else (name, "failed" if run.failed(name) else "passed", run.failed(name))
              for name in DATASETS]
    states = spark.createDataFrame(states, "dataset string, status string, failed_checks long")
    return states.join(_row_counts(spark, run), "dataset", "left").select("dataset", "status", "rows", "failed_checks")


def game_feed_with_updates(games: DataFrame, updates: DataFrame) -> DataFrame:
    """The regular-season source of the next day: all rows of both deliveries, columns united."""
    return games.unionByName(updates, allowMissingColumns=True)


def daily_incremental_run(spark: SparkSession, sources: Tables, warehouse_root: str,
                          load_time: datetime, stop_on_failure: bool = False) -> DataFrame:
    """The next day's run over an existing warehouse; returns (dataset, rows) after the run.

    Raw tables, staging and the team list are rebuilt in full.  The facts and
    the two game dashboards take only rows dated after their own high-water
    mark, merged by game id into the touched months.  Aggregates and season
    dashboards are rebuilt from the updated tables.
    """
    return _finished(spark, _run(spark, sources, warehouse_root, load_time, stop_on_failure, incremental=True), stop_on_failure)


def run_with_backup(spark: SparkSession, sources: Tables, warehouse_root: str, snapshot_root: str, load_time: datetime) -> DataFrame:
    """The incremental run, then a copy of the mart tables under the day of ``load_time``, then the end of expired copies.

    Returns (table_name, snapshot_date, rows) of the copies that remain.
    """
    daily_incremental_run(spark, sources, warehouse_root, load_time)
    return back_up(spark, warehouse_root, snapshot_root, load_time.date())


def back_up(spark: SparkSession, warehouse_root: str, snapshot_root: str, day: date) -> DataFrame:
    """Copy the mart tables under ``day``, remove expired copies and list those that remain."""
    wh = Warehouse(spark, warehouse_root)
    snapshots.snapshot_tables(spark, {name: wh.path(name) for name in snapshots.SNAPSHOT_TABLES}, snapshot_root, day)
    return snapshots.expire_snapshots(spark, snapshot_root, snapshots.SNAPSHOT_TABLES, day)
