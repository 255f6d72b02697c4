"""Month-partitioned Parquet tables: full writes, incremental upserts, repairs and reads.

A table is a folder of Parquet files partitioned by the first day of the
month of one date column (``<name>=YYYY-MM-01``).  Adaptive execution cuts a write into tasks by the
size of the months, and each file is sorted on the table's clustering columns, so Parquet min/max statistics prune reads.
A small file beside the data holds the table's columns, which every reader uses; a column that a load adds
thus reads as null on older rows.  Equal rows may be stored once with their number in ``REPEATS``; ``read_table`` and
``read_table_since`` give them out in full.

Upserts (``upsert_months``) rewrite only the months a batch touches: the
months of its rows plus the months that hold its keys now.  The latter come from a small stored index of keys by month
(``month_index``), so the table's own key column is not searched.  Repairs (``repair_months``) compare contents and rewrite only
the months that differ.  New month contents and their part of the index are first written in full to a staging folder, then moved into
place month by month.  A small journal names the staging folder and the
months, so a run stopped during the move is rolled forward by the next one.
One writer per table is assumed.
"""

from __future__ import annotations

import json
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from diamondmart.functions.dates import month_start, utc_date
from diamondmart.operators.joins import broadcast_if, persist_small
from diamondmart.operators.repeats import REPEATS, in_full, times
from diamondmart.session import bound_methods, new_work_dir
from diamondmart.sources.feeds import align_to
from diamondmart.sources.files import Files

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_JOURNAL = "_pending_upsert.json"
#: The table's columns, the high-water mark that each named load started from, and the folder of the key index.
_COLUMNS, _MARKS, _KEYS = "_columns.json", "_load_marks.json", "_keys"
#: Codec of the data files: about a third smaller than Spark's default.
COMPRESSION = "zstd"
#: Mark of a named load that made the table.
_FIRST = "first"


def _partition_column(df: DataFrame, month_of: str) -> Column:
    """First day of the UTC month of a date or timestamp column."""
    c = F.col(month_of)
    if isinstance(df.schema[month_of].dataType, (T.TimestampType, T.TimestampNTZType)):
        c = utc_date(c)
    return month_start(c)


def _read_notes(files: Files, path: str, name: str) -> dict:
    """A small file beside the data, or the complete one that was about to replace it when a run stopped."""
    for place in (f"{path}/{name}", f"{path}/.{name}.writing"):
        if files.exists(place):
            return json.loads(files.read_text(place))
    return {}


def _write_notes(files: Files, path: str, name: str, notes: dict) -> None:
    """Replace a small file beside the data; it is complete before it gets its name."""
    aside = f"{path}/.{name}.writing"
    files.write_text(aside, json.dumps(notes))
    if files.exists(f"{path}/{name}"):
        files.delete(f"{path}/{name}")
    files.rename(aside, f"{path}/{name}")


def _note_columns(files: Files, path: str, schema: T.StructType, part_col: str) -> None:
    fields = [T.StructField(f.name, f.dataType) for f in schema.fields if f.name != part_col]
    _write_notes(files, path, _COLUMNS, {"columns": T.StructType(fields).jsonValue(), "partition": part_col})


def table_schema(spark: SparkSession, path: str, schema: T.StructType | None = None) -> T.StructType | None:
    """The columns of the table at ``path``, those that loads added included; ``schema`` if the table has no note of them."""
    notes = _read_notes(Files(spark), path, _COLUMNS)
    return T.StructType.fromJson(notes["columns"]) if notes else schema


def _with_month(schema: T.StructType, part_col: str) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(part_col, T.DateType())])


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """The rows of any table as they are stored, with all columns, the partition column and ``REPEATS`` included."""
    notes = _read_notes(Files(spark), path, _COLUMNS)
    if not notes:
        return spark.read.parquet(path)
    return spark.read.schema(_with_month(T.StructType.fromJson(notes["columns"]), notes["partition"])).parquet(path)


def write_by_month(df: DataFrame, path: str, month_of: str, part_col: str,
                   cluster: list[str] | None = None, tiebreak: str | None = None, grouped: bool = False) -> None:
    """Replace the table at ``path`` with ``df``, partitioned by month of ``month_of``.

    Rows are rebalanced by month: adaptive execution joins small months into one task and splits large ones, so the number
    of tasks follows the input.  Each task sorts by (month, *cluster, tiebreak).  A null month goes to the default (null) partition.
    With ``grouped`` the rows already lie together by month, as those read from a stored table do, and are not shuffled.
    """
    bound_methods(df.sparkSession)
    keys = [part_col, *(cluster or []), *([tiebreak] if tiebreak and tiebreak in df.columns else [])]
    out = df.withColumn(part_col, _partition_column(df, month_of))
    if not grouped:
        out = out.hint("rebalance", F.col(part_col))
    out.sortWithinPartitions(*keys).write.mode("overwrite").partitionBy(part_col).parquet(path, compression=COMPRESSION)
    _note_columns(Files(df.sparkSession), path, df.schema, part_col)


def read_table(spark: SparkSession, path: str, part_col: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a month-partitioned table without its partition column.

    With ``schema`` the result has its columns alone.  A table without data files reads as empty.
    """
    stored = table_schema(spark, path)
    schema = schema or stored
    if schema is None:
        return in_full(spark.read.parquet(path).drop(part_col))
    if stored and REPEATS in stored.fieldNames() and REPEATS not in schema.fieldNames():
        schema = T.StructType([*schema.fields, stored[REPEATS]])
    return in_full(spark.read.schema(_with_month(schema, part_col)).parquet(path).drop(part_col))


def months_filter(part_col: str, months: list[date | None]) -> Column:
    """Predicate on the partition column only, so Spark prunes month folders at planning time."""
    known = [m for m in months if m is not None]
    cond = F.col(part_col).isin(known) if known else F.lit(False)
    if any(m is None for m in months):
        cond = cond | F.col(part_col).isNull()
    return cond


def stored_months(files: Files, path: str, part_col: str) -> list[date]:
    """Months present in a table, from its folder names (no data is read)."""
    out = []
    for name in files.children(path):
        if name.startswith(f"{part_col}=") and not name.endswith(NULL_PARTITION):
            out.append(date.fromisoformat(name.split("=", 1)[1]))
    return sorted(out)


def high_water_mark(spark: SparkSession, path: str, date_col: str, part_col: str,
                    schema: T.StructType) -> date | None:
    """Largest ``date_col`` of a month-partitioned table, reading only its newest month.

    Month folders exist only for months with rows, so the newest one holds the
    maximum; the rest of the table is not scanned.
    """
    months = stored_months(Files(spark), path, part_col)
    if not months:
        return None
    newest = read_table_months(spark, path, part_col, schema, [months[-1]])
    return newest.agg(F.max(date_col)).first()[0]


def read_table_months(spark: SparkSession, path: str, part_col: str, schema: T.StructType,
                      months: list[date | None]) -> DataFrame:
    """Stored rows of the listed months only; the predicate prunes month folders at planning time."""
    return spark.read.schema(_with_month(schema, part_col)).parquet(path).where(months_filter(part_col, months)).drop(part_col)


def read_table_since(spark: SparkSession, path: str, part_col: str, since: date | None) -> DataFrame:
    """Rows of months from the month of ``since`` onward (all rows when ``since`` is None)."""
    return in_full(stored_since(spark, path, part_col, since))


def stored_since(spark: SparkSession, path: str, part_col: str, since: date | None) -> DataFrame:
    """``read_table_since`` with equal rows held once, if the table stores them so."""
    df = read_stored(spark, path)
    if since is not None:
        df = df.where(F.col(part_col) >= F.lit(since.replace(day=1)))
    return df.drop(part_col)


def _month_dir(part_col: str, month: date | None) -> str:
    return f"{part_col}={NULL_PARTITION if month is None else month.isoformat()}"


def _write_journal(files: Files, path: str, plan: dict) -> None:
    """Publish the swap plan atomically: write it aside, then rename it into place."""
    final = f"{path}/{_JOURNAL}"
    aside = f"{path}/.{_JOURNAL}.writing"
    files.write_text(aside, json.dumps(plan))
    files.rename(aside, final)


def _roll_forward(files: Files, path: str) -> None:
    """Finish a month swap that a stopped run left behind, then drop its journal and staging."""
    journal = f"{path}/{_JOURNAL}"
    if not files.exists(journal):
        return
    plan = json.loads(files.read_text(journal))
    staging = plan["staging"]
    for name in plan["filled"]:
        if files.exists(f"{staging}/{name}"):
            if files.exists(f"{path}/{name}"):
                files.delete(f"{path}/{name}")
            files.rename(f"{staging}/{name}", f"{path}/{name}")
    for name in plan["emptied"]:
        if files.exists(f"{path}/{name}"):
            files.delete(f"{path}/{name}")
    files.delete(journal)
    if files.exists(staging):
        files.delete(staging)


def _index_of(rows: DataFrame, key: str, part_col: str) -> DataFrame:
    return rows.groupBy(part_col, key).agg(F.sum(times(rows)).alias("rows"))


def _write_index(index: DataFrame, path: str, part_col: str, key: str) -> None:
    (index.hint("rebalance", F.col(part_col)).sortWithinPartitions(part_col, key)
     .write.partitionBy(part_col).parquet(path))


def month_index(spark: SparkSession, path: str, key: str, part_col: str, schema: T.StructType | None = None) -> DataFrame:
    """How many rows the table holds of each key in each month: (key, ``part_col``, rows).

    The index is stored beside the table and kept by every upsert, repair and replacement; a table that has none yet gets it here.
    ``schema`` is needed only for a table without a note of its columns.
    """
    files, kept = Files(spark), f"{path}/{_KEYS}"
    schema = table_schema(spark, path, schema)
    if not files.exists(kept):
        made = new_work_dir(spark, "month-index")
        _write_index(_index_of(spark.read.schema(_with_month(schema, part_col)).parquet(path), key, part_col), made, part_col, key)
        files.rename(made, kept)
    index = T.StructType([T.StructField(key, schema[key].dataType), T.StructField("rows", T.LongType())])
    return spark.read.schema(_with_month(index, part_col)).parquet(kept).select(key, part_col, "rows")


def _swap_in(spark: SparkSession, path: str, staging: str, months: list[str], key: str | None, part_col: str,
             index: DataFrame | None = None) -> None:
    """Put the staged months, with their part of the key index, in place of the table's; months that are not staged go.

    Without ``index`` that part is made from the staged rows.
    """
    files = Files(spark)
    if key and files.exists(f"{path}/{_KEYS}"):
        _write_index(_index_of(read_stored(spark, staging), key, part_col) if index is None else index, f"{staging}/{_KEYS}", part_col, key)
        months = [*months, *(f"{_KEYS}/{name}" for name in months)]
    months = [_COLUMNS, *months]
    filled = [name for name in months if files.exists(f"{staging}/{name}")]
    _write_journal(files, path, {"staging": staging, "filled": filled, "emptied": [name for name in months if name not in filled]})
    _roll_forward(files, path)


def upsert_months(spark: SparkSession, path: str, batch: DataFrame, key: str, date_col: str, part_col: str,
                  schema: T.StructType, cluster: list[str] | None = None,
                  lookback_days: int = 0, reload_if_empty: bool = False,
                  append_new_columns: bool = False, load_id: str | None = None) -> dict:
    """Merge ``batch`` into the table at ``path`` by ``key`` above the high-water mark.

    M is the table's largest ``date_col``.  Batch rows dated after
    ``M - lookback_days`` replace every table row with the same key; the rest
    are inserted.  With no table, every batch row loads, and no rows make no table; an existing
    empty table loads nothing unless ``reload_if_empty``.  Only the months the kept
    rows fall in, plus the months that hold their keys, are rewritten; months
    the merge empties are removed; other months keep their files.  A stopped run
    is completed by the next.  A load with a ``load_id`` keeps the mark it started
    from, so that running it again accepts the same rows and changes nothing.

    The table knows its own columns; ``schema`` counts only for a table without a note of them.
    Other batch columns are dropped, or with ``append_new_columns``
    added, null on older rows.  Table columns missing from the batch keep
    their values on stored rows and are null on new ones.
    """
    files = Files(spark)
    _roll_forward(files, path)
    cluster = cluster or []
    if not files.exists(path):
        if batch.isEmpty():
            return {"loaded": "none", "high_water": None}
        staging = new_work_dir(spark, "first-load")
        write_by_month(batch, staging, date_col, part_col, cluster, key)
        if load_id:
            _write_notes(files, staging, _MARKS, {load_id: _FIRST})
        files.mkdirs(path.rsplit("/", 1)[0])
        files.rename(staging, path)
        return {"loaded": "all", "high_water": None}

    schema = table_schema(spark, path, schema)
    known = set(schema.fieldNames())
    new = [f for f in batch.schema.fields if f.name not in known and (append_new_columns or f.name == REPEATS)]
    if new:
        schema = T.StructType([*schema.fields, *new])
        _note_columns(files, path, schema, part_col)
    marks = _read_notes(files, path, _MARKS) if load_id else {}
    if load_id in marks:
        high_water = marks[load_id]
    else:
        high_water = high_water_mark(spark, path, date_col, part_col, schema)
        high_water = high_water and high_water.isoformat()
        if load_id:
            _write_notes(files, path, _MARKS, marks | {load_id: high_water})
    if high_water is None and not reload_if_empty:
        return {"loaded": "none", "high_water": None}
    aligned = align_to(batch, schema)
    if high_water not in (None, _FIRST):
        aligned = aligned.where(F.col(date_col) > F.lit(date.fromisoformat(high_water) - timedelta(days=lookback_days)))
    scratch = new_work_dir(spark, "upsert-batch")
    try:
        names = _merge(spark, path, aligned, schema, key, date_col, part_col, cluster, scratch)
    finally:
        files.delete(scratch)
    mark = None if high_water == _FIRST else high_water
    return {"loaded": "kept", "high_water": mark, "months": names} if names else {"loaded": "none", "high_water": mark}


def _merge(spark: SparkSession, path: str, batch: DataFrame, schema: T.StructType, key: str, date_col: str, part_col: str,
           cluster: list[str], scratch: str) -> list[str]:
    """Replace the stored rows that have a key of ``batch`` and add its rows; returns the month folders rewritten."""
    # The kept rows are read three times below; write them once so every read sees the same rows.
    batch.write.parquet(f"{scratch}/rows")
    kept = spark.read.schema(schema).parquet(f"{scratch}/rows")
    if kept.isEmpty():
        return []
    keys, small = persist_small(kept.select(key).where(F.col(key).isNotNull()).distinct(), path=f"{scratch}/keys")
    index = month_index(spark, path, key, part_col, schema)
    holding = index.join(broadcast_if(keys, small), key, "left_semi").select(part_col).distinct()
    arriving = kept.select(_partition_column(kept, date_col).alias(part_col)).distinct()
    touched = sorted({r[0] for r in holding.union(arriving).collect()},
                     key=lambda d: (d is None, d))

    current = read_table_months(spark, path, part_col, schema, touched)
    merged = current.join(broadcast_if(keys, small), key, "left_anti").unionByName(kept)
    staging = new_work_dir(spark, "upsert")
    write_by_month(merged, staging, date_col, part_col, cluster, key)
    names = [_month_dir(part_col, m) for m in touched]
    # The index changes only for the keys that arrived; rows without a key add up with the stored ones.
    index = index.where(months_filter(part_col, touched))
    arrived = _index_of(kept.withColumn(part_col, _partition_column(kept, date_col)), key, part_col)
    arrived = arrived.unionByName(index.where(F.col(key).isNull())).groupBy(part_col, key).agg(F.sum("rows").alias("rows"))
    others = index.where(F.col(key).isNotNull()).join(broadcast_if(keys, small), key, "left_anti")
    _swap_in(spark, path, staging, names, key, part_col, others.unionByName(arrived))
    return names


def _digest(columns: list[str]) -> Column:
    """128 bits that tell rows apart by content; nulls count as values."""
    parts = [part for c in columns for part in (F.col(c), F.col(c).isNull())]
    return F.struct(F.xxhash64(F.lit(1), *parts).alias("a"), F.xxhash64(F.lit(2), *parts).alias("b"))


def _compared(source: DataFrame, table: DataFrame, key: str, part_col: str, stamp: str) -> DataFrame:
    """Rows of ``source`` and keys that only ``table`` has, each with what the table holds of the key.

    ``_old`` lists the months that hold the key, ``_equal`` says that all rows there have the same content as the new
    one, and ``_same`` that there is just one such row.
    """
    content = [c for c in source.columns if c not in (stamp, part_col, REPEATS)]
    held = (table.withColumn("_digest", _digest(content)).groupBy(F.col(key).alias("_key"))
            .agg(F.sum(times(table)).alias("_rows"), F.min("_digest").alias("_least"), F.max("_digest").alias("_most"),
                 F.max(stamp).alias("_stamp"), F.collect_set(F.struct(F.col(part_col).alias("month"))).alias("_old")))
    new = source.withColumn("_digest", _digest(content)).withColumn("_new", F.lit(True))
    equal = F.coalesce((F.col("_least") == F.col("_digest")) & (F.col("_most") == F.col("_digest")), F.lit(False))
    return (new.join(held, new[key] == held["_key"], "full").withColumn("_equal", equal)
            .withColumn("_same", F.col("_equal") & (F.col("_rows") == 1)))


def repair_months(spark: SparkSession, path: str, source: DataFrame, key: str, date_col: str, part_col: str,
                  cluster: list[str] | None = None, stamp: str = "loaded_at") -> list[str]:
    """Make the table at ``path`` hold the rows of ``source``, one for each key, and nothing else; returns the month folders rewritten.

    Rows are compared by content, whatever their dates.  ``stamp`` (when a row was loaded) is not compared: it stays as stored
    where every stored row of the key equals the new one, and else comes from ``source``.  Only months with a difference are rewritten,
    those left empty are removed, and a second repair from the same source changes nothing.  A repair that was stopped can be started again.
    """
    files, scratch = Files(spark), new_work_dir(spark, "repair")
    _roll_forward(files, path)
    schema = table_schema(spark, path, source.schema)
    write_by_month(align_to(source, schema), f"{scratch}/source", date_col, part_col, cluster, key)
    try:
        wanted, table = read_stored(spark, f"{scratch}/source"), read_stored(spark, path)
        changed = _compared(wanted, table, key, part_col, stamp).where(~F.col("_same"))
        none = F.array().cast("array<date>")
        both = F.concat(F.coalesce("_old.month", none), F.when(F.col("_new"), F.array(part_col)).otherwise(none))
        months = [r[0] for r in changed.select(F.explode(both)).distinct().collect()]
        if not months:
            return []
        # Keys with a difference have all their months among these, so the others need not be read again.
        here = months_filter(part_col, months)
        rows = _compared(wanted.where(here), table.where(here), key, part_col, stamp).where("_new")
        rows = rows.withColumn(stamp, F.when(F.col("_equal"), F.col("_stamp")).otherwise(F.col(stamp))).select(*schema.fieldNames())
        staging = new_work_dir(spark, "repaired")
        write_by_month(rows, staging, date_col, part_col, cluster, key)
        names = [_month_dir(part_col, m) for m in months]
        _swap_in(spark, path, staging, names, key, part_col)
        return sorted(names)
    finally:
        files.delete(scratch)


def replace_by_month(spark: SparkSession, path: str, df: DataFrame, date_col: str, part_col: str,
                     cluster: list[str] | None = None, key: str | None = None, grouped: bool = False) -> None:
    """Replace a live table with ``df`` (for example a snapshot) via a staging folder.

    The new contents are written in full first; every current month is then
    swapped or removed through the same journal as an upsert, so a stopped
    restore is completed by the next run.  Named loads start afresh from the new contents.
    ``grouped`` is that of ``write_by_month``.
    """
    files = Files(spark)
    _roll_forward(files, path)
    staging = new_work_dir(spark, "replace")
    write_by_month(df, staging, date_col, part_col, cluster, key, grouped)
    months = {n for place in (staging, path) for n in files.children(place) if n.startswith(f"{part_col}=")}
    if not files.exists(path):
        files.mkdirs(path)
    if files.exists(f"{path}/{_MARKS}"):
        _write_notes(files, path, _MARKS, {})
    _swap_in(spark, path, staging, sorted(months), key, part_col)


def replace_table(spark: SparkSession, path: str, df: DataFrame) -> None:
    """Replace a table without partitions; the new contents are complete elsewhere before the old ones go.

    A note beside the table names that copy until it is in place, so ``finish_replacing`` completes a stopped run.
    """
    files = Files(spark)
    if not files.exists(path):
        df.write.parquet(path)
        return
    staged = new_work_dir(spark, "replace")
    df.write.parquet(staged)
    folder, name = path.rsplit("/", 1)
    _write_notes(files, folder, f"_replacing_{name}.json", {"staged": staged})
    finish_replacing(spark, path)


def finish_replacing(spark: SparkSession, path: str) -> None:
    """Complete a replacement that was stopped, if there is one."""
    files = Files(spark)
    folder, name = path.rsplit("/", 1)
    note = f"_replacing_{name}.json"
    staged = _read_notes(files, folder, note).get("staged")
    if staged:
        spark.read.parquet(staged).write.mode("overwrite").parquet(path)
        _write_notes(files, folder, note, {})
        files.delete(staged)
