from datetime import date

from diamondmart.operators.latest import latest_version
from diamondmart.session import new_work_dir
from diamondmart.sources import tables


def test_latest_version_of_equal_rank_does_not_depend_on_the_sequence(spark):
    rows = [("g", 2, "a"), ("g", 2, "b"), ("g", 1, "c"), (None, 3, "d"), ("h", None, "e")]
    for given in (rows, rows[::-1]):
        df = spark.createDataFrame(given, "name string, version int, note string").coalesce(1)
        assert sorted(map(tuple, latest_version(df, "name", ["version"]).collect())) == [("g", 2, "b"), ("h", None, "e")]


def test_rows_grouped_by_month_are_replaced_without_a_shuffle(spark):
    path, sc = new_work_dir(spark, "grouped"), spark.sparkContext
    days = [date(2020, 1 + i % 3, 1 + i % 28) for i in range(60)]
    rows = spark.createDataFrame([(i, day) for i, day in enumerate(days)], "id int, day date")
    tables.write_by_month(rows, path, "day", "month", ["id"])
    stored = tables.read_stored(spark, path).drop("month")
    sc.setJobGroup("grouped", "")
    try:
        tables.replace_by_month(spark, path, stored.union(stored.where("month(day) = 2")), "day", "month", ["id"], grouped=True)
        tracker = sc.statusTracker()
        jobs_run = [tracker.getJobInfo(job) for job in tracker.getJobIdsForGroup("grouped")]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert jobs_run and all(len(job.stageIds) == 1 for job in jobs_run)
    wanted = [*enumerate(days), *((i, day) for i, day in enumerate(days) if day.month == 2)]
    assert sorted(map(tuple, tables.read_table(spark, path, "month").collect())) == sorted(wanted)
