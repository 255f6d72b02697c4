"""Month-partitioned upserts: touched months only, moved keys, reruns and interrupted swaps."""

import json
import os
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from diamondmart.session import new_work_dir
from diamondmart.sources.files import Files
from diamondmart.sources import tables
from diamondmart.sources.tables import (month_index, read_table, repair_months, replace_by_month, table_schema, upsert_months,
                                        write_by_month)

SCHEMA = T.StructType([T.StructField("game_id", T.StringType()), T.StructField("game_date", T.DateType()),
                       T.StructField("runs", T.LongType())])


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def stored(spark, path):
    return sorted(tuple(r) for r in read_table(spark, path, "m", SCHEMA).collect())


def month_files(path):
    out = {}
    for d in sorted(os.listdir(path)):
        if d.startswith("m="):
            out[d] = sorted(f for f in os.listdir(os.path.join(path, d)) if f.endswith(".parquet"))
    return out


@pytest.fixture
def table(spark):
    path = new_work_dir(spark, "test-table")
    rows = [("a", date(2019, 7, 3), 1), ("b", date(2019, 8, 10), 2), ("c", date(2019, 9, 20), 3),
            ("c", date(2019, 9, 20), 3)]
    write_by_month(frame(spark, rows), path, "game_date", "m", [], "game_id")
    return path


def test_missing_target_loads_every_row(spark):
    path = new_work_dir(spark, "test-missing")
    batch = frame(spark, [("x", date(2019, 1, 1), 1), ("x", date(2019, 1, 1), 1)])
    upsert_months(spark, path, batch, "game_id", "game_date", "m", SCHEMA)
    assert stored(spark, path) == [("x", date(2019, 1, 1), 1)] * 2


def test_strict_mark_moves_key_and_keeps_untouched_months(spark, table):
    before = month_files(table)
    batch = frame(spark, [
        ("b", date(2019, 9, 25), 20),   # a known game moved past the mark: leaves August
        ("d", date(2019, 9, 26), 4),    # a new game
        ("a", date(2019, 9, 20), 99),   # on the mark day itself: ignored
        ("e", date(2019, 6, 1), 5),     # a late game: ignored
    ])
    upsert_months(spark, table, batch, "game_id", "game_date", "m", SCHEMA)
    assert stored(spark, table) == [("a", date(2019, 7, 3), 1), ("b", date(2019, 9, 25), 20),
                                    ("c", date(2019, 9, 20), 3), ("c", date(2019, 9, 20), 3),
                                    ("d", date(2019, 9, 26), 4)]
    after = month_files(table)
    assert "m=2019-08-01" not in after            # emptied month removed
    assert after["m=2019-07-01"] == before["m=2019-07-01"]   # untouched month keeps its files
    # A rerun of the same batch changes nothing.
    upsert_months(spark, table, batch, "game_id", "game_date", "m", SCHEMA)
    assert month_files(table) == after


def test_lookback_accepts_recent_corrections(spark, table):
    batch = frame(spark, [("c", date(2019, 9, 18), 30), ("e", date(2019, 9, 1), 5)])
    upsert_months(spark, table, batch, "game_id", "game_date", "m", SCHEMA, lookback_days=3)
    assert stored(spark, table) == [("a", date(2019, 7, 3), 1), ("b", date(2019, 8, 10), 2),
                                    ("c", date(2019, 9, 18), 30)]


def test_empty_target_loads_nothing(spark):
    path = new_work_dir(spark, "test-empty")
    frame(spark, []).withColumn("m", F.lit(None).cast("date")).write.partitionBy("m").parquet(path)
    upsert_months(spark, path, frame(spark, [("x", date(2019, 1, 1), 1)]), "game_id", "game_date", "m", SCHEMA)
    assert stored(spark, path) == []


def test_interrupted_swap_is_rolled_forward(spark, table):
    """A run that wrote its staging folder and journal but stopped before moving months."""
    files = Files(spark)
    staging = new_work_dir(spark, "test-staging")
    write_by_month(frame(spark, [("c", date(2019, 9, 21), 7)]), staging, "game_date", "m")
    files.write_text(f"{table}/_pending_upsert.json",
                     json.dumps({"staging": staging, "filled": ["m=2019-09-01"], "emptied": ["m=2019-08-01"]}))
    upsert_months(spark, table, frame(spark, []), "game_id", "game_date", "m", SCHEMA)
    assert stored(spark, table) == [("a", date(2019, 7, 3), 1), ("c", date(2019, 9, 21), 7)]
    assert not files.exists(f"{table}/_pending_upsert.json")
    assert not files.exists(staging)


def test_replace_by_month_restores_contents(spark, table):
    copy = frame(spark, [("z", date(2018, 4, 1), 9)])
    replace_by_month(spark, table, copy, "game_date", "m", [], "game_id")
    assert stored(spark, table) == [("z", date(2018, 4, 1), 9)]
    assert sorted(month_files(table)) == ["m=2018-04-01"]


def test_empty_target_reloads_when_asked(spark):
    path = new_work_dir(spark, "test-empty-reload")
    frame(spark, []).withColumn("m", F.lit(None).cast("date")).write.partitionBy("m").parquet(path)
    upsert_months(spark, path, frame(spark, [("x", date(2019, 1, 1), 1)]), "game_id", "game_date", "m", SCHEMA,
                  reload_if_empty=True)
    assert stored(spark, path) == [("x", date(2019, 1, 1), 1)]


def test_new_batch_columns_are_appended_and_old_rows_read_null(spark, table):
    batch = frame(spark, [("d", date(2019, 9, 26), 4)]).withColumn("weather", F.lit("rain"))
    upsert_months(spark, table, batch, "game_id", "game_date", "m", SCHEMA, append_new_columns=True)
    wide = T.StructType(list(SCHEMA.fields) + [T.StructField("weather", T.StringType())])
    rows = sorted(tuple(r) for r in read_table(spark, table, "m", wide).collect())
    assert rows[-1] == ("d", date(2019, 9, 26), 4, "rain")
    assert all(r[3] is None for r in rows[:-1])
    # A later plain load keeps the column and its values, also in a month that it rewrites.
    later = frame(spark, [("e", date(2019, 9, 27), 5)])
    upsert_months(spark, table, later, "game_id", "game_date", "m", SCHEMA)
    assert table_schema(spark, table, SCHEMA) == wide
    rows = {r[0]: r[3] for r in read_table(spark, table, "m").collect()}
    assert rows["d"] == "rain" and rows["e"] is None and rows["a"] is None


def index_rows(spark, path):
    return sorted(tuple(r) for r in month_index(spark, path, "game_id", "m").collect())


def afresh(spark, path):
    """The index that the table's rows give."""
    return sorted(tuple(r) for r in tables.read_stored(spark, path).groupBy("game_id", "m").count().collect())


def test_key_index_follows_every_change(spark, table):
    assert index_rows(spark, table) == afresh(spark, table)
    batch = frame(spark, [("b", date(2019, 9, 25), 20), ("d", date(2019, 10, 2), 4), ("d", date(2019, 10, 2), 4)])
    for _ in range(2):
        upsert_months(spark, table, batch, "game_id", "game_date", "m", SCHEMA, load_id="next")
        assert index_rows(spark, table) == afresh(spark, table)
        assert [r for r in index_rows(spark, table) if r[0] in "bd"] == [("b", date(2019, 9, 1), 1), ("d", date(2019, 10, 1), 2)]
    replace_by_month(spark, table, frame(spark, [("z", date(2018, 4, 1), 9)]), "game_date", "m", [], "game_id")
    assert index_rows(spark, table) == [("z", date(2018, 4, 1), 1)]


def test_an_upsert_finds_old_months_without_the_table(spark, table, monkeypatch):
    month_index(spark, table, "game_id", "m")
    read = []
    months_read = tables.read_table_months
    monkeypatch.setattr(tables, "read_table_months", lambda *a: (read.append(a[4]), months_read(*a))[1])
    monkeypatch.setattr(tables, "read_stored", lambda spark, path: pytest.fail("whole table read") if path == table else
                        spark.read.parquet(path))
    upsert_months(spark, table, frame(spark, [("b", date(2019, 9, 25), 20)]), "game_id", "game_date", "m", SCHEMA)
    assert read == [[date(2019, 9, 1)], [date(2019, 8, 1), date(2019, 9, 1)]]


@pytest.mark.parametrize("moved", [0, 1, 2, 3])
def test_a_stop_while_months_are_moved_loses_nothing(spark, table, monkeypatch, moved):
    month_index(spark, table, "game_id", "m")
    rename, calls = Files.rename, []

    def stopping(self, src, dst):
        if os.path.basename(os.path.dirname(src)).startswith("upsert-") or "/_keys/" in src:
            calls.append(dst)
            if len(calls) == moved + 1:
                raise OSError("stopped")
        rename(self, src, dst)

    batch = frame(spark, [("b", date(2019, 9, 25), 20), ("d", date(2019, 10, 2), 4)])
    monkeypatch.setattr(Files, "rename", stopping)
    with pytest.raises(OSError, match="stopped"):
        upsert_months(spark, table, batch, "game_id", "game_date", "m", SCHEMA, load_id="next")
    monkeypatch.setattr(Files, "rename", rename)
    upsert_months(spark, table, batch, "game_id", "game_date", "m", SCHEMA, load_id="next")
    assert stored(spark, table) == [("a", date(2019, 7, 3), 1), ("b", date(2019, 9, 25), 20), ("c", date(2019, 9, 20), 3),
                                    ("c", date(2019, 9, 20), 3), ("d", date(2019, 10, 2), 4)]
    assert index_rows(spark, table) == afresh(spark, table)


def test_notes_survive_a_stop_while_they_are_written(spark, table, monkeypatch):
    batch = frame(spark, [("d", date(2019, 9, 26), 4)]).withColumn("weather", F.lit("rain"))
    upsert_months(spark, table, batch, "game_id", "game_date", "m", SCHEMA, append_new_columns=True)
    rename = Files.rename
    monkeypatch.setattr(Files, "rename", lambda self, src, dst: (_ for _ in ()).throw(OSError("stopped")))
    with pytest.raises(OSError, match="stopped"):
        upsert_months(spark, table, batch.withColumn("wind", F.lit(3)), "game_id", "game_date", "m", SCHEMA, append_new_columns=True)
    monkeypatch.setattr(Files, "rename", rename)
    assert {r.game_id: r.weather for r in read_table(spark, table, "m").collect()}["d"] == "rain"


STAMPED = "game_id string, game_date date, runs long, loaded_at int"


def test_repair_compares_contents_and_rewrites_only_what_differs(spark):
    path = new_work_dir(spark, "test-repair")
    # Made-up games: one sound, one twice, one wrong, one moved, one that should not be there, one without runs.
    rows = [("a", date(2019, 4, 3), 1, 0), ("b", date(2019, 5, 3), 2, 0), ("b", date(2019, 5, 3), 2, 0), ("c", date(2019, 6, 3), 3, 0),
            ("d", date(2019, 7, 3), 4, 0), ("e", date(2019, 8, 3), 5, 0), ("f", date(2019, 9, 3), None, 0), ("g", date(2019, 6, 9), 7, 0)]
    write_by_month(spark.createDataFrame(rows, STAMPED), path, "game_date", "m", [], "game_id")
    month_index(spark, path, "game_id", "m")
    before = month_files(path)
    right = [("a", date(2019, 4, 3), 1, 9), ("b", date(2019, 5, 3), 2, 9), ("c", date(2019, 6, 3), None, 9), ("d", date(2019, 10, 3), 4, 9),
             ("f", date(2019, 9, 3), None, 9), ("g", date(2019, 6, 9), 7, 9), ("h", date(2019, 9, 8), 8, 9)]
    source = spark.createDataFrame(right, STAMPED)
    changed = repair_months(spark, path, source, "game_id", "game_date", "m")
    assert changed == [f"m=2019-{m:02}-01" for m in (5, 6, 7, 8, 9, 10)]
    kept = {"a": 0, "b": 0, "f": 0, "g": 0}
    expected = sorted(r[:3] + (kept.get(r[0], 9),) for r in right)
    assert sorted(map(tuple, read_table(spark, path, "m").collect())) == expected
    after = month_files(path)
    assert after["m=2019-04-01"] == before["m=2019-04-01"] and not {"m=2019-07-01", "m=2019-08-01"} & set(after)
    assert index_rows(spark, path) == afresh(spark, path)
    assert repair_months(spark, path, source.withColumn("loaded_at", F.lit(10)), "game_id", "game_date", "m") == []
    assert month_files(path) == after and sorted(map(tuple, read_table(spark, path, "m").collect())) == expected


def test_named_first_load_with_lookback_is_repeatable(spark):
    path = new_work_dir(spark, "test-first-load")
    batch = frame(spark, [("x", date(2019, 9, 9), 1), ("x", date(2019, 9, 29), 2), ("y", date(2019, 3, 29), 2)])
    for _ in range(2):
        upsert_months(spark, path, batch, "game_id", "game_date", "m", SCHEMA, lookback_days=3, load_id="first")
        assert stored(spark, path) == sorted(tuple(r) for r in batch.collect())


def test_a_stopped_replacement_is_finished(spark, monkeypatch):
    path = new_work_dir(spark, "test-plain")
    tables.replace_table(spark, path, frame(spark, [("a", date(2019, 1, 1), 1)]))
    monkeypatch.setattr(tables, "finish_replacing", lambda *a: None)
    tables.replace_table(spark, path, frame(spark, [("b", date(2019, 1, 1), 1)]))
    monkeypatch.undo()
    Files(spark).delete(path)     # as a stop within the overwrite leaves it
    tables.finish_replacing(spark, path)
    assert [r.game_id for r in spark.read.parquet(path).collect()] == ["b"]


def test_named_load_with_lookback_is_repeatable(spark, table):
    # A made-up game delivered with two dates, one of which lifts the mark.
    batch = frame(spark, [("x", date(2019, 9, 19), 1), ("x", date(2019, 9, 29), 2)])
    for _ in range(2):
        upsert_months(spark, table, batch, "game_id", "game_date", "m", SCHEMA, lookback_days=3, load_id="next")
        assert [r for r in stored(spark, table) if r[0] == "x"] == [("x", date(2019, 9, 19), 1), ("x", date(2019, 9, 29), 2)]


def test_empty_first_batch_makes_no_table(spark):
    path = new_work_dir(spark, "test-first")
    upsert_months(spark, path, frame(spark, []), "game_id", "game_date", "m", SCHEMA)
    upsert_months(spark, path, frame(spark, [("x", date(2019, 1, 1), 1)]), "game_id", "game_date", "m", SCHEMA)
    assert stored(spark, path) == [("x", date(2019, 1, 1), 1)]


def test_loading_days_in_order_equals_a_full_build(spark):
    """Strict upserts of whole days, oldest first, rebuild the full fact (apart from load time)."""
    from diamondmart import jobs
    from tests.conftest import data_dir
    fct = jobs._fct_games(spark, data_dir("sf0.001")).drop("loaded_at")
    days = sorted(r[0] for r in fct.select("game_date").distinct().collect())
    cuts = [days[0], days[len(days) // 3], days[2 * len(days) // 3], days[-1]]
    path = new_work_dir(spark, "test-days")
    chunks = [fct.where(F.col("game_date") <= cuts[1]),
              fct.where((F.col("game_date") > cuts[1]) & (F.col("game_date") <= cuts[2])),
              fct.where(F.col("game_date") > cuts[2])]
    for chunk in chunks + chunks[-1:]:   # the last delivery twice: a rerun changes nothing
        upsert_months(spark, path, chunk, "game_id", "game_date", "game_month", fct.schema, ["home_team"])
    loaded = read_table(spark, path, "game_month", fct.schema)
    assert loaded.exceptAll(fct).count() == 0 and fct.exceptAll(loaded).count() == 0


def test_key_index_adds_up_rows_without_a_key(spark, table):
    for day in (25, 26):
        upsert_months(spark, table, frame(spark, [(None, date(2019, 9, day), 1), ("k", date(2019, 9, day), 2)]), "game_id", "game_date", "m", SCHEMA)
    found = {tuple(r) for r in month_index(spark, table, "game_id", "m").collect()}
    assert found == {tuple(r) for r in tables.read_stored(spark, table).groupBy("game_id", "m").count().collect()}
    assert (None, date(2019, 9, 1), 2) in found and ("k", date(2019, 9, 1), 1) in found


def test_an_upsert_counts_only_arriving_keys_for_the_index(spark, table, monkeypatch):
    month_index(spark, table, "game_id", "m")
    counted = []
    index_of = tables._index_of
    monkeypatch.setattr(tables, "_index_of", lambda rows, *names: counted.append(rows.count()) or index_of(rows, *names))
    upsert_months(spark, table, frame(spark, [("k", date(2019, 9, 26), 2)]), "game_id", "game_date", "m", SCHEMA)
    assert counted == [1]
