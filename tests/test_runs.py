"""The distributed run-length operator equals a loop over each ordered group."""

import random

from diamondmart.operators.runs import run_lengths


def loop_runs(rows):
    out = []
    last = None
    for g, o, v, w in sorted(rows, key=lambda r: (r[0], r[1])):
        if last is not None and last[0] == g and last[1] == v:
            out[-1][2] += w
        else:
            out.append([g, v, w])
        last = (g, v)
    return sorted(tuple(r) for r in out)


def test_runs_cross_many_task_boundaries(spark):
    rng = random.Random(7)
    rows = []
    # Made-up sequences: one long group with a run spanning many tasks, and short groups.
    for i in range(400):
        rows.append(("big", i, i < 20 or 30 <= i < 330, 1 + (i % 3)))
    for g in range(30):
        for i in range(rng.randint(1, 12)):
            rows.append((f"g{g:02d}", i, rng.random() < 0.5, 1))
    df = spark.createDataFrame(rows, "grp string, pos long, val boolean, w long")
    saved = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions",
                                            "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "37")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = sorted(tuple(r) for r in run_lengths(df, ["grp"], ["pos"], "val", "w").collect())
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert got == loop_runs(rows)


def test_unweighted_runs_count_rows(spark):
    rows = [("a", 1, "x"), ("a", 2, "x"), ("a", 3, "y"), ("b", 1, "y"), ("b", 2, "y")]
    df = spark.createDataFrame(rows, "grp string, pos long, val string")
    got = sorted(tuple(r) for r in run_lengths(df, ["grp"], ["pos"], "val").collect())
    assert got == [("a", "x", 2), ("a", "y", 1), ("b", "y", 2)]


def test_empty_input_has_no_runs(spark):
    df = spark.createDataFrame([], "grp string, pos long, val boolean")
    assert run_lengths(df, ["grp"], ["pos"], "val").count() == 0
