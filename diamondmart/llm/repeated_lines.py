"""Removal of lines that repeat across documents, by levelled sorted runs of line hashes.

Lines are compared without blanks at their ends and with A-Z in lower case.  ``LineRuns`` remembers the lines of all
batches of documents it was given, as hashes in sorted runs.  A new batch is merge-joined
against every run; the lines found in none are new and become a run of their own.  When a
level holds ``FAN_OUT`` runs, they are merged into one run of the next level, so that the number of runs
grows with the logarithm of the number of batches.

``repeated_lines`` feeds the runs with the documents of largest doc_id first, so the batch that brings a line as new
holds the document that keeps it.  All steps are DataFrame operations.  Hot lines are reduced to one row a task
before any shuffle on the line alone; the other joins have the doc_id in their keys.

Null texts count as empty.  Rows with the same doc_id count as one document.  Rows without a doc_id keep all
their lines and are not counted.  An empty table gives an empty result; columns other than doc_id and text are not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from diamondmart.llm.components import stored
from diamondmart.session import new_work_dir

LEAST_CHARS = 20
BATCHES, FAN_OUT = 6, 3
_BLANKS = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class LineRuns:
    """Line hashes of earlier batches, each with the document that brought it, as sorted runs in levels."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.levels: list[list[str]] = [[]]
        self._written = 0

    def _write(self, level: int, run: DataFrame) -> None:
        path = f"{self.folder}/level-{level}-run-{self._written}"
        run.sortWithinPartitions("line").write.parquet(path)
        self._written += 1
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(path)

    def add(self, batch: DataFrame) -> None:
        """Keep the rows of ``batch`` (line, doc_id; one for each line) whose line no earlier batch held."""
        for path in (path for level in self.levels for path in level):
            batch = batch.join(self.spark.read.parquet(path).select("line").hint("merge"), "line", "left_anti")
        self._write(0, batch)
        for level, runs in enumerate(self.levels):
            if len(runs) == FAN_OUT:
                self._write(level + 1, self.spark.read.parquet(*runs).repartition("line"))
                self.levels[level] = []

    def all(self) -> DataFrame:
        return self.spark.read.parquet(*[path for level in self.levels for path in level])


def line_key(line: Column) -> Column:
    """What makes two lines the same."""
    return F.translate(F.btrim(line, F.lit(_BLANKS)), _UPPER, _LOWER)


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _bounds(docs: DataFrame) -> list[int]:
    """Document ids that part the table into batches of about the same size."""
    shares = [i / BATCHES for i in range(1, BATCHES)]
    return sorted(set(docs.agg(F.percentile_approx("doc_id", shares)).first()[0] or []))


def repeated_lines(docs: DataFrame, folder: str) -> DataFrame:
    """Places (doc_id, version, at) of lines that three or more documents share, but for those of the largest doc_id.

    ``version`` is the hash of the text and ``at`` counts the lines before.  Lines of fewer than LEAST_CHARS characters never repeat.
    """
    spark = docs.sparkSession
    lines = (docs.where("doc_id is not null").select("doc_id", F.xxhash64("text").alias("version"), F.posexplode(_lines(F.col("text"))).alias("at", "line"))
             .withColumn("line", line_key(F.col("line"))).where(F.length("line") >= LEAST_CHARS)
             .withColumn("line", F.unhex(F.md5("line"))))
    lines = stored(lines, f"{folder}/lines")
    bounds = _bounds(docs)
    batch = sum((F.when(F.col("doc_id") <= b, 1).otherwise(0) for b in bounds), F.lit(0))
    batches = (lines.groupBy("line", "doc_id").agg(F.lit(1).alias("one")).groupBy(batch.alias("batch"), "line")
               .agg(F.max("doc_id").alias("doc_id"), F.min("doc_id").alias("first"), F.count("*").alias("documents")))
    batches.write.partitionBy("batch").parquet(f"{folder}/batches")
    batches = spark.read.schema(batches.schema).parquet(f"{folder}/batches")

    runs = LineRuns(spark, f"{folder}/runs")
    for number in range(len(bounds) + 1):
        runs.add(batches.where(F.col("batch") == number).select("line", "doc_id"))
    # A line of one or two documents stays in both; the runs name the larger, so only the smaller is added.
    rare = batches.groupBy("line").agg(F.min("first").alias("doc_id"), F.sum("documents").alias("documents")).where("documents < 3")
    kept = runs.all().select("line", "doc_id").union(rare.select("line", "doc_id"))
    return lines.join(kept.hint("merge"), ["line", "doc_id"], "left_anti").select("doc_id", "version", "at")


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, text, n_lines, n_dropped) of every row of ``docs``, without the lines that ``repeated_lines`` finds."""
    folder = new_work_dir(docs.sparkSession, "repeated-lines")
    dropped = repeated_lines(docs, folder).groupBy("doc_id", "version").agg(F.sort_array(F.collect_set("at")).alias("dropped"))
    rows = docs.select("doc_id", F.xxhash64("text").alias("version"), "text").join(dropped.hint("merge"), ["doc_id", "version"], "left")
    rows = rows.withColumn("lines", _lines(F.col("text")))
    # The kept lines are the stretches between dropped ones, cut out in one pass however many there are.
    edges = F.concat(F.array(F.lit(-1)), F.col("dropped"), F.array(F.size("lines")))
    rows = rows.withColumn("edges", edges)
    stretches = F.transform(F.sequence(F.lit(1), F.size("dropped") + 1), lambda i: F.slice(
        F.col("lines"), F.element_at("edges", i) + 2, F.element_at("edges", i + 1) - F.element_at("edges", i) - 1))
    text = F.when(F.col("dropped").isNull(), F.coalesce("text", F.lit(""))).otherwise(F.array_join(F.flatten(stretches), "\n"))
    return rows.select("doc_id", text.alias("text"), F.size("lines").cast("long").alias("n_lines"),
                       F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))


def documents_without_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line counts and the hash of what stays for every document of ``documents``."""
    docs = without_repeated_lines(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
