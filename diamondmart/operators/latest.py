"""Latest delivered version per key, as a map-side-combinable aggregate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_version(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per non-null key: the row with the greatest ``order`` tuple.

    Uses a maximum instead of a row-number window, so partial aggregation
    collapses a hot key to one row per task before the shuffle.  The row is compared
    as one struct that begins with ``order``, so each column is shuffled once and rows
    with equal ``order`` give the same result in any sequence.
    """
    rest = [c for c in df.columns if c != key and c not in order]
    picked = (df.where(F.col(key).isNotNull())
              .groupBy(key)
              .agg(F.max(F.struct(*[c for c in order if c != key], *rest)).alias("_row")))
    return picked.select(*[F.col(key) if c == key else F.col(f"_row.{c}") for c in df.columns])
