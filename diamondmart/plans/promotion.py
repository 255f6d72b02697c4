"""Test builds of the mart: compared with production table by table, then put in its place.

A test build lies in a folder of its own and leaves production alone.  ``promote`` moves its tables to where production was,
without copying rows, and keeps the replaced ones under ``_replaced``.  A small plan beside the tables names what is to move,
so a promotion that was stopped halfway is completed by the next call.  Both folders must be on one file system.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diamondmart.operators.repeats import REPEATS, times
from diamondmart.plans.daily import Warehouse
from diamondmart.sources.files import Files

#: Tables that people and dashboards read, built anew for a promotion.
MART_TABLES = ["dim_teams", "dim_dates", "fct_games", "fct_postseason_games", "agg_team_season_stats",
               "agg_focus_team_performance", "agg_team_stats"]
#: Columns that differ between any two builds.
STAMPS = ("loaded_at",)
_PLAN, _REPLACED = "_promotion.json", "_replaced"


def changed_rows(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """One row (table_name, rows_before, rows_after, rows_removed, rows_added) that compares two states of a table.

    Rows are compared in all columns but ``STAMPS``, nulls being equal, and repeats count: a row found three times before
    and once after is removed twice.  A column that only one state has is null in the other.
    """
    side = lambda df, old: df.withColumns({"_before": times(df) * int(old), "_after": times(df) * int(not old)}).drop(*STAMPS, REPEATS)
    both = side(before, True).unionByName(side(after, False), allowMissingColumns=True)
    rows = both.groupBy(*(c for c in both.columns if c not in ("_before", "_after"))).agg(
        F.sum("_before").alias("_before"), F.sum("_after").alias("_after"))
    gone = F.col("_before") - F.col("_after")
    total = lambda value, label: F.coalesce(F.sum(value), F.lit(0)).alias(label)
    return rows.agg(total(F.col("_before"), "rows_before"), total(F.col("_after"), "rows_after"),
                    total(F.greatest(gone, F.lit(0)), "rows_removed"), total(F.greatest(-gone, F.lit(0)), "rows_added")
                    ).select(F.lit(name).alias("table_name"), "*")


def compare_builds(spark: SparkSession, live_root: str, test_root: str, names: list[str] = MART_TABLES) -> DataFrame:
    """``changed_rows`` of every named table, from production to the test build."""
    live, test = Warehouse(spark, live_root), Warehouse(spark, test_root)
    return reduce(DataFrame.unionByName, [changed_rows(name, live.stored(name), test.stored(name)) for name in names])


def promote(spark: SparkSession, live_root: str, test_root: str, names: list[str] = MART_TABLES) -> str:
    """Move the named tables of the test build into production; returns the folder that now holds the replaced ones.

    Promoting that folder brings the earlier tables back.
    """
    finish_promotion(spark, live_root)
    files = Files(spark)
    missing = [name for name in names if not files.exists(f"{test_root}/{name}")]
    if missing:
        raise ValueError(f"the test build lacks {', '.join(missing)}")
    replaced = f"{live_root}/{_REPLACED}/{uuid.uuid4().hex[:12]}"
    files.mkdirs(replaced)
    files.write_text(f"{replaced}/{_PLAN}", json.dumps({"test": test_root, "tables": names, "replaced": replaced}))
    files.rename(f"{replaced}/{_PLAN}", f"{live_root}/{_PLAN}")
    finish_promotion(spark, live_root)
    return replaced


def finish_promotion(spark: SparkSession, live_root: str) -> None:
    """Complete a promotion that was stopped, if there is one; call it before the test folder is built anew."""
    files = Files(spark)
    if not files.exists(f"{live_root}/{_PLAN}"):
        return
    plan = json.loads(files.read_text(f"{live_root}/{_PLAN}"))
    for name in plan["tables"]:
        staged, live = f"{plan['test']}/{name}", f"{live_root}/{name}"
        if files.exists(staged):
            if files.exists(live):
                files.rename(live, f"{plan['replaced']}/{name}")
            files.rename(staged, live)
    files.rename(f"{live_root}/{_PLAN}", f"{plan['replaced']}/{_PLAN}")
