"""Rows that occur several times, held once with their number.

A join that multiplies rows gives equal ones.  Held once, with how often they occur in the column ``REPEATS``, they are
shuffled, sorted and stored once; ``in_full`` gives them out as often as they occur.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPEATS = "_repeats"


def times(df: DataFrame) -> Column:
    """How often each row of ``df`` occurs: once where nothing else is said."""
    return F.coalesce(F.col(REPEATS), F.lit(1).cast("long")) if REPEATS in df.columns else F.lit(1).cast("long")


def in_full(df: DataFrame) -> DataFrame:
    """Every row as often as it occurs, without the count."""
    if REPEATS not in df.columns:
        return df
    names = [c for c in df.columns if c != REPEATS]
    return df.select(*names, F.explode(F.sequence(F.lit(1).cast("long"), times(df))).alias(REPEATS)).select(*names)
