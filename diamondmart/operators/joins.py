"""Joins against small sides, broadcast only behind a measured row count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diamondmart.session import new_work_dir
from diamondmart.settings import BROADCAST_MAX_ROWS


def persist_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, path: str | None = None) -> tuple[DataFrame, bool]:
    """Materialise a side that is expected to be small and report whether it fits a broadcast.

    The side is written once as a Parquet table at ``path`` (by default a new folder under the
    session's shared one) and read back, so it is computed once, survives the loss of an executor,
    holds no cache memory and cuts the lineage; the count reads the file
    footers.  Callers broadcast it only when the count is within ``max_rows``;
    otherwise Spark plans a shuffle join, with AQE splitting skewed partitions.
    """
    spark = df.sparkSession
    path = path or new_work_dir(spark, "small-side")
    df.write.parquet(path)
    stored = spark.read.schema(df.schema).parquet(path)
    return stored, stored.count() <= max_rows


def broadcast_if(df: DataFrame, small: bool) -> DataFrame:
    return F.broadcast(df) if small else df
