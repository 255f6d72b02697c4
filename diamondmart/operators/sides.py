"""Turn one game row into one row per side (home and away) in a single pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def per_side(df: DataFrame, keep: list[str], home: dict[str, Column], away: dict[str, Column]) -> DataFrame:
    """Emit a home row and an away row per input row, with ``is_home`` set.

    ``home`` and ``away`` map the same output names to each side's expression.
    The fact is scanned once; no union of two scans is needed.
    """
    names = list(home)
    def side(flag: bool, exprs: dict[str, Column]) -> Column:
        return F.struct(F.lit(flag).alias("is_home"), *[exprs[n].alias(n) for n in names])
    return df.select(*keep, F.inline(F.array(side(True, home), side(False, away))))
