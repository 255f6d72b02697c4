"""Compare a Spark result with a DuckDB statement over the same feed files."""

from __future__ import annotations

import math
import os
from datetime import date, datetime, timezone

import duckdb

FEEDS = ["games_wide", "game_updates", "games_post_wide", "schedules"]


def duckdb_rows(source_dir: str, sql: str, datasets: dict[str, str]) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEEDS:
        path = os.path.join(source_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    for name, path in datasets.items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/*.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v + 0.0
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _sort_key(r: tuple) -> tuple:
    return tuple((x is None, f"{x:.4f}" if isinstance(x, float) else str(x)) for x in r)


def normalized(rows: list[tuple]) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_sort_key)


def _close(x, y) -> bool:
    if isinstance(x, float) or isinstance(y, float):
        if x is None or y is None:
            return x is y
        return math.isclose(float(x), float(y), rel_tol=1e-9, abs_tol=1e-12)
    return x == y


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, source_dir: str, sql: str, datasets: dict[str, str] | None = None) -> None:
    """``datasets`` names folders of stored tables that the statement reads besides the feeds."""
    cols, srows = spark_rows(df)
    dcols, drows = duckdb_rows(source_dir, sql, datasets or {})
    assert dcols == cols, (dcols, cols)
    a, b = normalized(srows), normalized(drows)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} duckdb {len(b)}"
    for x, y in zip(a, b):
        same = len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y))
        assert same, f"first differing row:\nspark  {x}\nduckdb {y}"
