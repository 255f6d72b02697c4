"""Toxicity scores from a sparse logistic model over hashed words and word pairs.

Features are the distinct single words, adjacent pairs and pairs with one word
between them, hashed into a fixed number of bins; words end at punctuation and
A-Z count as a-z.  The model is trained by follow-the-regularised-leader with a
learning rate per coordinate; its L1 term leaves few weights, which go to every
task.  Training takes a bounded sample of labelled rows (``SAMPLE_ROWS``, chosen by a
hash of doc_id) in one task; scoring covers every document and its whole text.

Null and empty texts have no features and get the model's bias as their score.
Labels that are null are not used for training; without any label of a class the
score is that of the classes seen, and without labels at all it is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from diamondmart.llm.words import Words, in_slices, mix, text_udf, word_blocks

BINS = 1 << 20
SAMPLE_ROWS = 10_000
#: Chosen by the log loss of a threefold validation within the rows that labels are learned from.
EPOCHS = 8
RATE, SMOOTHING, L1, L2 = 1.0, 1.0, 12.0, 0.1


def features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Bins of all words, pairs and skip pairs, and the document of each."""
    n, h = len(words.hashes), words.hashes
    document = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    bins, owners = [h], [document]
    for gap in (1, 2):
        inside = document[:-gap] == document[gap:] if n > gap else np.zeros(0, bool)
        bins.append(mix(h[:-gap] * np.uint64(2 * gap + 1) + mix(h[gap:]))[inside] if n > gap else h[:0])
        owners.append(document[gap:][inside] if n > gap else document[:0])
    return (np.concatenate(bins) & np.uint64(BINS - 1)).astype(np.int64), np.concatenate(owners)


def train(examples: list[tuple[np.ndarray, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Non-zero weights as (bins, values); bin ``BINS`` is the bias."""
    z, squares = np.zeros(BINS + 1), np.zeros(BINS + 1)

    def weights(at) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - np.where(at == BINS, 0, L1), 0)
        return -shrunk / ((SMOOTHING + np.sqrt(squares[at])) / RATE + L2)

    order = np.random.Generator(np.random.PCG64(3))
    for _ in range(EPOCHS):
        for i in order.permutation(len(examples)):
            at, label = examples[i]
            w = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            root = np.sqrt(squares[at])
            squares[at] += slope * slope
            z[at] += slope - (np.sqrt(squares[at]) - root) / RATE * w
    every = np.arange(BINS + 1)
    final = weights(every)
    return every[final != 0], final[final != 0]


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> dict[int, float]:
    """Weights by bin, learned from at most ``sample_rows`` rows of ``labels`` (doc_id and a 0/1 column)."""
    known = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "text", "label")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = []
        for batch in batches:
            label_of = batch.column("label").to_pylist()
            for at, words in word_blocks(batch.column("text"), fold_case=True, alphanumeric=True):
                bins, owners = features(words)
                order = np.argsort(owners, kind="stable")
                ends = np.searchsorted(owners[order], np.arange(len(words.first)))
                for d, (a, b) in enumerate(zip(ends, ends[1:])):
                    examples.append((np.append(np.unique(bins[order[a:b]]), BINS).astype(np.int32), label_of[at + d]))
        bins, values = train(examples)
        yield pa.RecordBatch.from_arrays([pa.array(bins, pa.int64()), pa.array(values, pa.float64())], names=["bin", "weight"])

    ordered = rows.repartition(1).sortWithinPartitions("doc_id")
    return {r.bin: r.weight for r in ordered.mapInArrow(learn, "bin long, weight double").collect()}


def score(text: Column, weights: dict[int, float]) -> Column:
    """Probability of the label for each text."""
    bins = np.fromiter(weights.keys(), np.int64, len(weights))
    values = np.fromiter(weights.values(), np.float32, len(weights))

    @text_udf("double")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = np.zeros(BINS + 1, np.float32)
        table[bins] = values
        for texts in in_slices(batches):
            total = np.full(len(texts), float(table[BINS]))
            for at, words in word_blocks(texts, fold_case=True, alphanumeric=True):
                found, owners = features(words)
                weighty = table[found] != 0
                once = np.unique(owners[weighty] * BINS + found[weighty])
                total[at:at + len(words.first) - 1] += np.bincount(
                    once // BINS, table[once % BINS], minlength=len(words.first) - 1)
            yield pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))

    return run(text)


def held_out(doc_id: Column) -> Column:
    """The fifth of all documents whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: held_out, score (0 to 1, higher is likelier toxic) and predicted (1 from 0.5)."""
    weights = fit(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text"), weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity scores of ``documents``, learned from ``labels``."""
    return toxicity_scores(*(spark.read.parquet(f"{source_dir}/{t}.parquet") for t in ("documents", "labels")))
