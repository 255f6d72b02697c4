"""Maximal runs of equal values along an ordered sequence, without grouping a sequence into one task.

A window over one club's games of a season would put the whole group in one
task however large it grows.  Here the rows are range-partitioned and sorted
on (group, order) across the cluster, so a large group spans many tasks.  Each
task reports its runs from its slice (``mapInPandas``, streaming over Arrow
batches with the open run carried between batches).  Only the first and last
run of each task can continue into a neighbouring task; those edge runs (at
most two per task) are stitched in order on the driver, and everything else
stays distributed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from diamondmart.session import new_work_dir


def _local_runs(group_cols: list[str], value_col: str, weight_col: str):
    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_run = None
        seq = 0
        part = None
        out_cols = ["_part", "_seq", "_last", *group_cols, value_col, "run_length"]

        def emit(run, last):
            return [run[0], seq, last, *run[1]]

        for pdf in batches:
            if pdf.empty:
                continue
            part = int(pdf["_part"].iat[0])
            keys = [pdf[c].to_numpy(object) for c in (*group_cols, value_col)]
            weights = pdf[weight_col].to_numpy(np.int64)
            change = np.zeros(len(pdf), dtype=bool)
            for k in keys:
                change[1:] |= k[1:] != k[:-1]
            first_key = tuple(k[0] for k in keys)
            change[0] = open_run is None or tuple(open_run[1][:-1]) != first_key
            starts = np.flatnonzero(change)
            rows = []
            if not change[0]:
                head_end = starts[0] if len(starts) else len(pdf)
                open_run[1][-1] += int(weights[:head_end].sum())
            lengths = np.add.reduceat(weights, starts) if len(starts) else []
            for i, start in enumerate(starts):
                if open_run is not None:
                    rows.append(emit(open_run, False))
                    seq += 1
                open_run = (part, [*(k[start] for k in keys), int(lengths[i])])
            if rows:
                yield pd.DataFrame(rows, columns=out_cols)
        if open_run is not None:
            yield pd.DataFrame([emit(open_run, True)], columns=out_cols)
    return runs


def run_lengths(df: DataFrame, group_cols: list[str], order_cols: list[str], value_col: str,
                weight_col: str | None = None) -> DataFrame:
    """Every maximal run of equal ``value_col`` within each group, in ``order_cols`` order.

    Returns the group columns, the value and ``run_length`` (the sum of
    ``weight_col``, or the row count).  The order must be a total order within a
    group (ties would make the runs depend on the sort); rows with equal group,
    order and value may be pre-collapsed into one weighted row.
    """
    spark = df.sparkSession
    weight = weight_col or "_w"
    rows = df if weight_col else df.withColumn(weight, F.lit(1).cast("long"))
    keys = [*group_cols, *order_cols]
    needed = list(dict.fromkeys([*keys, value_col, weight]))
    ordered = (rows.select(*needed)
               .repartitionByRange(*[F.col(c) for c in keys])
               .sortWithinPartitions(*keys)
               .withColumn("_part", F.spark_partition_id()))
    fields = {f.name: f.dataType for f in df.schema.fields}
    schema = T.StructType([T.StructField("_part", T.IntegerType()), T.StructField("_seq", T.LongType()),
                           T.StructField("_last", T.BooleanType()),
                           *[T.StructField(c, fields[c]) for c in (*group_cols, value_col)],
                           T.StructField("run_length", T.LongType())])
    local = ordered.mapInPandas(_local_runs(group_cols, value_col, weight), schema)
    # Materialise the per-task runs once, so both passes below read the same runs.
    path = new_work_dir(spark, "runs")
    local.write.parquet(path)
    local = spark.read.schema(schema).parquet(path)

    is_edge = (F.col("_seq") == 0) | F.col("_last")
    edges = local.where(is_edge).orderBy("_part", "_seq").collect()
    stitched: list[list] = []
    previous = None
    for e in edges:
        key = tuple(e[c] for c in (*group_cols, value_col))
        continues = (previous is not None and previous["_last"] and e["_seq"] == 0
                     and previous["_part"] < e["_part"]
                     and tuple(previous[c] for c in (*group_cols, value_col)) == key)
        if continues:
            stitched[-1][-1] += e["run_length"]
        else:
            stitched.append([*key, e["run_length"]])
        previous = e
    out_schema = T.StructType([f for f in schema.fields if not f.name.startswith("_")])
    interior = local.where(~is_edge).select(*group_cols, value_col, "run_length")
    return interior.unionByName(spark.createDataFrame(stitched, out_schema))
