"""The three raw feeds: required columns, expected types and readers.

A feed may carry columns beyond the required ones; they pass through the raw
layer untouched.  ``schema_problems`` reports required columns that are
missing or typed so that the jobs cannot read them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REGULAR = "games_wide"
UPDATES = "game_updates"
POSTSEASON = "games_post_wide"
SCHEDULES = "schedules"

# Expected kind of each required column: "string", "timestamp" or "integer" (any width).
REQUIRED_COLUMNS = {
    REGULAR: {
        "gameId": "string", "startTime": "timestamp", "homeTeamId": "string", "awayTeamId": "string",
        "homeTeamName": "string", "awayTeamName": "string", "homeCurrentTotalRuns": "integer",
        "awayCurrentTotalRuns": "integer", "homeFinalRuns": "integer", "awayFinalRuns": "integer",
        "venueId": "string", "venueName": "string", "attendance": "integer", "durationMinutes": "integer",
    },
    POSTSEASON: {
        "gameId": "string", "startTime": "timestamp", "homeTeamName": "string", "awayTeamName": "string",
        "homeCurrentTotalRuns": "integer", "awayCurrentTotalRuns": "integer",
    },
    SCHEDULES: {
        "gameId": "string", "startTime": "timestamp", "homeTeamName": "string", "awayTeamName": "string",
        "status": "string",
    },
}
REQUIRED_COLUMNS[UPDATES] = REQUIRED_COLUMNS[REGULAR]

_KINDS = {
    "string": (T.StringType,),
    "timestamp": (T.TimestampType, T.TimestampNTZType),
    "integer": (T.ByteType, T.ShortType, T.IntegerType, T.LongType),
}

# Declared schema of a regular-season delivery, for readers that must not infer it (streams).
GAME_FEED_SCHEMA = T.StructType([
    T.StructField("gameId", T.StringType()), T.StructField("startTime", T.TimestampType()),
    T.StructField("gameStatus", T.StringType()), T.StructField("dayNight", T.StringType()),
    T.StructField("homeTeamId", T.StringType()), T.StructField("awayTeamId", T.StringType()),
    T.StructField("homeTeamName", T.StringType()), T.StructField("awayTeamName", T.StringType()),
    T.StructField("homeCurrentTotalRuns", T.LongType()), T.StructField("awayCurrentTotalRuns", T.LongType()),
    T.StructField("homeFinalRuns", T.LongType()), T.StructField("awayFinalRuns", T.LongType()),
    T.StructField("venueId", T.StringType()), T.StructField("venueName", T.StringType()),
    T.StructField("attendance", T.LongType()), T.StructField("durationMinutes", T.LongType()),
    T.StructField("updatedAt", T.TimestampType()), T.StructField("ingestSeq", T.LongType()),
])


def feed_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one feed from a folder holding ``<name>.parquet``."""
    return spark.read.parquet(feed_path(source_dir, name))


def schema_problems(schema: T.StructType, required: dict[str, str]) -> list[tuple[str, str, str | None]]:
    """(column, problem, found type) for each required column that is absent or mistyped."""
    fields = {f.name: f.dataType for f in schema.fields}
    out = []
    for col, kind in required.items():
        if col not in fields:
            out.append((col, "missing", None))
        elif not isinstance(fields[col], _KINDS[kind]):
            out.append((col, "wrong type", fields[col].simpleString()))
    return out


def require_columns(df: DataFrame, name: str) -> None:
    """Fail before any write when a required column is missing or unreadable."""
    problems = schema_problems(df.schema, REQUIRED_COLUMNS[name])
    if problems:
        detail = ", ".join(f"{c} ({p})" for c, p, _ in problems)
        raise ValueError(f"feed {name} cannot be loaded: {detail}")


_CHECK_SCHEMA = "source string, column_name string, problem string, found_type string"


def source_schema_check(spark: SparkSession, feeds: dict[str, DataFrame]) -> DataFrame:
    """One row per (feed, required column) that is missing or has a type the jobs cannot read.

    Only schemas are inspected, so no data is scanned.
    """
    rows = []
    for name, df in feeds.items():
        for col, problem, found in schema_problems(df.schema, REQUIRED_COLUMNS[name]):
            rows.append((name, col, problem, found))
    return spark.createDataFrame(rows, _CHECK_SCHEMA)


def align_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in order, casting where widths differ and filling absent ones."""
    have = set(df.columns)
    return df.select([
        (F.col(f.name).cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])


# DuckDB statement of the schema check, over the feeds' column listings.

_DUCKDB_KINDS = {
    "string": ["VARCHAR"],
    "timestamp": ["TIMESTAMP WITH TIME ZONE", "TIMESTAMP"],
    "integer": ["TINYINT", "SMALLINT", "INTEGER", "BIGINT"],
}
_SPARK_NAMES = {"VARCHAR": "string", "BIGINT": "bigint", "INTEGER": "int", "SMALLINT": "smallint",
                "TINYINT": "tinyint", "DOUBLE": "double", "FLOAT": "float", "BOOLEAN": "boolean", "DATE": "date",
                "TIMESTAMP WITH TIME ZONE": "timestamp", "TIMESTAMP": "timestamp_ntz"}


def _schema_check_sql() -> str:
    required = ", ".join(f"('{feed}', '{col}', '{kind}')" for feed in (REGULAR, POSTSEASON, SCHEDULES)
                         for col, kind in REQUIRED_COLUMNS[feed].items())
    listing = "\nUNION ALL\n".join(f"SELECT '{feed}' AS source, column_name, column_type FROM (DESCRIBE {feed})"
                                   for feed in (REGULAR, POSTSEASON, SCHEDULES))
    accepted = " OR ".join(f"(r.kind = '{kind}' AND c.column_type IN ({', '.join(repr(t) for t in types)}))"
                           for kind, types in _DUCKDB_KINDS.items())
    names = " ".join(f"WHEN '{d}' THEN '{s}'" for d, s in _SPARK_NAMES.items())
    return f"""
WITH r(source, column_name, kind) AS (VALUES {required}),
c AS ({listing})
SELECT r.source, r.column_name,
       CASE WHEN c.column_name IS NULL THEN 'missing' ELSE 'wrong type' END AS problem,
       CASE WHEN c.column_name IS NULL THEN NULL ELSE CASE c.column_type {names} ELSE lower(c.column_type) END
       END AS found_type
FROM r LEFT JOIN c ON r.source = c.source AND r.column_name = c.column_name
WHERE c.column_name IS NULL OR NOT ({accepted})"""


SOURCE_SCHEMA_CHECK_SQL = _schema_check_sql()

# DuckDB statements of the raw loads, which copy their feeds unchanged.
LOAD_RAW_GAMES_SQL = "SELECT * FROM games_wide"
LOAD_RAW_POSTSEASON_SQL = "SELECT * FROM games_post_wide"
LOAD_RAW_SCHEDULES_SQL = "SELECT * FROM schedules"
