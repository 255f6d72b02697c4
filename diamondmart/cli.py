"""Command line for the daily runs and the upkeep of the stored tables.

    spark-submit --py-files diamondmart.zip -m diamondmart.cli full-build --source /feeds --warehouse /mart
    python -m diamondmart.cli incremental --source /feeds --warehouse /mart --updates game_updates
    python -m diamondmart.cli check --warehouse /mart
    python -m diamondmart.cli snapshot --warehouse /mart --snapshots /backups
    python -m diamondmart.cli expire --snapshots /backups
    python -m diamondmart.cli restore --warehouse /mart --snapshots /backups --day 2019-09-23 --tables fct_games
    python -m diamondmart.cli compare --warehouse /mart --test-build /mart-test
    python -m diamondmart.cli promote --warehouse /mart --test-build /mart-test

``full-build`` rebuilds every table from the three feeds; ``incremental`` runs
the next day's load over an existing warehouse, with the regular-season feed
extended by the named delivery.  Both print each dataset's row count.  With
``--stop-on-failure`` they end before the tables that depend on a failed assertion.
``check`` runs the assertions on the tables as stored and prints those that fail.
``compare`` shows how the tables of a test build, made by ``full-build`` in another folder, differ from production;
``promote`` shows the same and then puts them into production.
The other commands copy the backed-up tables under a day (default: today, UTC), remove expired
copies, and put copies back.  The exit status is 2 when an assertion fails.
"""

from __future__ import annotations

import argparse
import sys
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from diamondmart.plans import daily, promotion, snapshots
from diamondmart.plans.quality import QualityGateError, enforce
from diamondmart.session import build_session
from diamondmart.sources import feeds

#: Each command with the folders it needs.
COMMANDS = {"full-build": ("source", "warehouse"), "incremental": ("source", "warehouse"), "check": ("warehouse",),
            "snapshot": ("warehouse", "snapshots"), "expire": ("snapshots",), "restore": ("warehouse", "snapshots"),
            "compare": ("warehouse", "test_build"), "promote": ("warehouse", "test_build")}


def _daily_run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    load_time = datetime.fromisoformat(args.load_time) if args.load_time else datetime.now(timezone.utc)
    sources = {n: feeds.read_feed(spark, args.source, n) for n in (feeds.REGULAR, feeds.POSTSEASON, feeds.SCHEDULES)}
    if args.command == "full-build":
        return daily.daily_full_build(spark, sources, args.warehouse, load_time, args.stop_on_failure)
    if args.updates:
        sources[feeds.REGULAR] = daily.game_feed_with_updates(sources[feeds.REGULAR],
                                                              feeds.read_feed(spark, args.source, args.updates))
    return daily.daily_incremental_run(spark, sources, args.warehouse, load_time, args.stop_on_failure)


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    if args.command == "check":
        return enforce(daily.check_warehouse(spark, args.warehouse))
    if args.command == "snapshot":
        live = {name: f"{args.warehouse}/{name}" for name in args.tables}
        return snapshots.snapshot_tables(spark, live, args.snapshots, args.day)
    if args.command == "expire":
        return snapshots.expire_snapshots(spark, args.snapshots, args.tables, args.day)
    if args.command == "restore":
        return daily.restore_tables(spark, args.warehouse, args.snapshots, args.tables, args.day)
    if args.command in ("compare", "promote"):
        changes = promotion.compare_builds(spark, args.warehouse, args.test_build, args.tables)
        if args.command == "promote":
            changes = spark.createDataFrame(changes.collect(), changes.schema)
            promotion.promote(spark, args.warehouse, args.test_build, args.tables)
        return changes
    return _daily_run(spark, args)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="diamondmart")
    parser.add_argument("command", choices=list(COMMANDS))
    parser.add_argument("--source", help="folder holding <feed>.parquet files")
    parser.add_argument("--warehouse", help="folder of the mart's tables")
    parser.add_argument("--snapshots", help="folder of the dated copies")
    parser.add_argument("--test-build", help="folder of a test build of the mart's tables")
    parser.add_argument("--tables", nargs="+", default=snapshots.SNAPSHOT_TABLES,
                        help="tables to copy, expire, restore, compare or promote")
    parser.add_argument("--day", type=date.fromisoformat, default=datetime.now(timezone.utc).date())
    parser.add_argument("--updates", help="extra regular-season delivery (incremental only)")
    parser.add_argument("--load-time", help="ISO instant stamped as loaded_at (default: now)")
    parser.add_argument("--stop-on-failure", action="store_true")
    args = parser.parse_args(argv)
    for folder in COMMANDS[args.command]:
        if getattr(args, folder) is None:
            parser.error(f"{args.command} needs --{folder.replace('_', '-')}")

    try:
        rows = _run(build_session(), args)
    except QualityGateError as err:
        print(err, file=sys.stderr)
        return 2
    for row in rows.collect() if rows is not None else []:
        print(*row, sep="\t")
    return 0


if __name__ == "__main__":
    sys.exit(main())
