"""Maintain the game fact from regular-season feed files read as a stream.

Each delivery is a folder of Parquet files in the landing folder; it is written elsewhere and
renamed into place, so it arrives as a whole.  A trigger reads the deliveries that came since the last
one (with a declared schema, so extra columns such as ``weatherCondition`` are ignored) and
loads them one by one in the order of their names: each is staged, enriched with the stored
team list and merged into the fact above the high-water mark that the one before it left.

The checkpoint records which files each micro-batch consumed.  A micro-batch that
is replayed after a stop loads its deliveries under the same names, so each starts from the
mark that it had at first, and running it again changes nothing.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from diamondmart.plans import facts
from diamondmart.plans import staging as stg
from diamondmart.sources.feeds import GAME_FEED_SCHEMA
from diamondmart.sources.tables import read_table, upsert_months

DELIVERY = "_delivery"
FACT_PART = "game_month"
FACT_CLUSTER = ["home_team", "season_year"]


def fact_upsert_batch(fact_path: str, dim_teams_path: str):
    """The foreachBatch function: stage, enrich and merge the deliveries of one micro-batch in order."""
    def handle(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        teams = spark.read.parquet(dim_teams_path)
        names = sorted(r[0] for r in batch.select(DELIVERY).distinct().collect())
        for name in names:
            games = stg.stg_games(batch.where(F.col(DELIVERY) == name).drop(DELIVERY))
            fct = facts.fct_games(games, teams, datetime.now(timezone.utc))
            upsert_months(spark, fact_path, fct, "game_id", "game_date", FACT_PART, fct.schema, FACT_CLUSTER, load_id=name)
    return handle


def _fact_stream_writer(spark: SparkSession, landing_dir: str, checkpoint_dir: str, fact_path: str, dim_teams_path: str):
    rows = spark.readStream.schema(GAME_FEED_SCHEMA).option("recursiveFileLookup", "true").parquet(landing_dir)
    folder = F.element_at(F.split("_metadata.file_path", "/"), -2)
    return (rows.withColumn(DELIVERY, folder).writeStream
            .foreachBatch(fact_upsert_batch(fact_path, dim_teams_path))
            .option("checkpointLocation", checkpoint_dir))


def start_game_fact_stream(spark: SparkSession, landing_dir: str, checkpoint_dir: str, fact_path: str,
                           dim_teams_path: str, interval: str = "10 minutes") -> StreamingQuery:
    """Keep the fact up to date continuously: one micro-batch of newly landed files every ``interval``.

    Returns the running query; stop it with ``query.stop()``.  Restarting with
    the same checkpoint resumes after the last committed delivery.
    """
    writer = _fact_stream_writer(spark, landing_dir, checkpoint_dir, fact_path, dim_teams_path)
    return writer.trigger(processingTime=interval).start()


def run_game_fact_stream(spark: SparkSession, landing_dir: str, checkpoint_dir: str, fact_path: str,
                         dim_teams_path: str) -> int:
    """Process every file that has landed and not been processed yet, then stop.

    Uses an available-now trigger, so a scheduler can run it after each
    delivery; the checkpoint carries the progress between runs.  Returns the
    number of micro-batches run.
    """
    writer = _fact_stream_writer(spark, landing_dir, checkpoint_dir, fact_path, dim_teams_path)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return len(query.recentProgress)


def read_fact(spark: SparkSession, fact_path: str, schema=None) -> DataFrame:
    """The fact as stored, without its partition column."""
    df = read_table(spark, fact_path, FACT_PART, schema)
    return df.select(*facts.FCT_GAMES_COLUMNS)


def stream_input_columns() -> list[str]:
    """Columns a delivery is read with; other columns in the files are ignored."""
    return [f.name for f in GAME_FEED_SCHEMA.fields]
