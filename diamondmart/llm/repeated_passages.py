"""Removal of passages that repeat across documents, by seed and extend.

Every run of ``WINDOW`` words is anchored at one winnowed seed inside it, so equal runs
meet at equal seeds.  A seed is joined over documents together with all the words around it
that its runs cover.  Where that whole stretch occurs in an earlier document, the match is
extended both ways at once and is done.  Where a seed has different
surroundings, the match is extended word by word: each run over the seed becomes a key of
its own, and the first document of each key is found by a grouped minimum.  So no
two occurrences are ever paired, and a passage in a third of all documents costs
no more per occurrence than a rare one.

Words are runs without blanks, taken as they are.  Documents with fewer words than a run
stay whole; null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from diamondmart.llm.anchors import anchored_spans
from diamondmart.llm.components import stored
from diamondmart.llm.words import in_slices, slice_hashes, text_udf, word_blocks
from diamondmart.session import new_work_dir

WINDOW, SEED = 50, 10
_SPAN = "seed long, around long, left int, start int, size int"


def _lists(kind: dict[str, pa.DataType], columns: list[np.ndarray], counts: np.ndarray) -> pa.Array:
    """Arrow lists of structs from flat columns and the number of structs in each list."""
    rows = pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, kind.values())], names=list(kind))
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), rows)


def spans_of(text: Column, window: int) -> Column:
    """Array of anchored spans of each text, with word positions."""

    @text_udf(f"array<struct<{_SPAN.replace(' ', ':').replace(',:', ', ')}>>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = {"seed": pa.int64(), "around": pa.int64(), "left": pa.int32(), "start": pa.int32(), "size": pa.int32()}
        for texts in in_slices(batches):
            parts, counts = [], [np.zeros(0, np.int64)]
            for _, words in word_blocks(texts):
                s = anchored_spans(words.hashes, words.first, window, min(SEED, window))
                parts.append((s.seeds.view(np.int64), s.hashes.view(np.int64), s.lefts, s.starts - words.first[s.documents], s.sizes))
                counts.append(np.bincount(s.documents, minlength=len(words.first) - 1))
            columns = [np.concatenate(c) for c in zip(*parts)] or [np.zeros(0, np.int64)] * 5
            yield _lists(kind, columns, np.concatenate(counts))

    return run(text)


def windows_of(text: Column, spans: Column, window: int) -> Column:
    """Array of (key, start) for every run of words inside the given spans of each text."""

    @text_udf("array<struct<key: long, start: int>>")
    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        kind = {"key": pa.int64(), "start": pa.int32()}
        for texts, wanted in in_slices(batches):
            bounds, ends = wanted.flatten(), np.concatenate([[0], np.cumsum(wanted.value_lengths())])
            from_, size = (bounds.field(i).to_numpy().astype(np.int64) for i in (0, 1))
            parts, counts = [], [np.zeros(0, np.int64)]
            for at, words in word_blocks(texts):
                docs = len(words.first) - 1
                lo, hi = ends[at], ends[at + docs]
                runs = size[lo:hi] - window + 1
                owner = np.repeat(np.arange(docs), np.diff(ends[at:at + docs + 1]))
                start = np.repeat(from_[lo:hi] - np.cumsum(runs) + runs, runs) + np.arange(runs.sum())
                owner = np.repeat(owner, runs)
                begin = start + words.first[owner]
                parts.append((slice_hashes(words.hashes, begin, begin + window).view(np.int64), start))
                counts.append(np.bincount(owner, minlength=docs))
            columns = [np.concatenate(c) for c in zip(*parts)] or [np.zeros(0, np.int64)] * 2
            yield _lists(kind, columns, np.concatenate(counts))

    return run(text, spans)


def without_marks(text: Column, marks: Column) -> Column:
    """Numbers of words and of removed words, and the words that no mark (start, size) covers, joined by one space."""

    @text_udf("n_words long, n_removed long, kept string")
    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, marked in in_slices(batches):
            rows = []
            bounds, ends = marked.flatten(), (marked.value_lengths().fill_null(0).to_numpy()).cumsum()
            from_, size = (bounds.field(i).to_numpy() for i in (0, 1))
            for at, words in word_blocks(texts):
                for d in range(len(words.first) - 1):
                    a, b = words.first[d], words.first[d + 1]
                    lo, hi = ends[at + d - 1] if at + d else 0, ends[at + d]
                    edges = np.zeros(b - a + 1, np.int64)
                    np.add.at(edges, from_[lo:hi], 1)
                    np.add.at(edges, from_[lo:hi] + size[lo:hi], -1)
                    keep = np.flatnonzero(np.cumsum(edges[:-1]) == 0) + a
                    rows.append((b - a, b - a - len(keep), _joined(words.data, words.starts[keep], words.ends[keep])))
            columns = list(zip(*rows)) or [(), (), ()]
            yield pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))],
                                             names=["n_words", "n_removed", "kept"])

    return run(text, marks)


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> bytes:
    if not len(starts):
        return b""
    base, size = starts[0], ends[-1] - starts[0]
    edges = np.zeros(size + 2, np.int8)
    edges[starts - base] = 1
    edges[ends - base + 1] -= 1
    text = np.append(data[base:ends[-1]], np.uint8(32))
    text[ends - base] = 32
    return text[np.cumsum(edges[:-1], dtype=np.int8) > 0][:-1].tobytes()


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: n_words, n_removed and the kept text.

    A word goes if some run of ``window`` words over it also starts in a document with a
    smaller doc_id.  Rows with the same doc_id are versions of one document and take nothing from each other.
    ``docs`` needs doc_id and text; other columns are ignored.
    """
    folder = new_work_dir(docs.sparkSession, "repeated-passages")
    docs = docs.select("doc_id", F.xxhash64("text").alias("version"), "text")
    row, key = ["doc_id", "version"], ["seed", "around", "left", "size"]
    spans = stored(docs.select(*row, F.explode(spans_of(F.col("text"), window)).alias("s")).select(*row, "s.*"), f"{folder}/spans")
    stretches = spans.groupBy(key).agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("last"))
    stretches = stored(stretches, f"{folder}/stretches")
    branching = stretches.groupBy("seed").agg(F.count("*").alias("n")).where("n > 1").select("seed", F.lit(True).alias("branches"))
    known = stretches.join(branching, "seed", "left").where("branches or earliest < last").select(*key, "earliest", "branches")
    matched = stored(spans.join(known, key).select(*row, "start", "size", "earliest", "branches"), f"{folder}/matched")
    copied = matched.where("doc_id > earliest").select(*row, "start", "size")

    open_ = matched.where("branches and doc_id = earliest").groupBy(*row).agg(
        F.collect_list(F.struct("start", "size")).alias("open"))
    windows = stored(docs.join(open_, row).select(*row, F.explode(windows_of(F.col("text"), F.col("open"), window)).alias("w"))
                     .select(*row, "w.*"), f"{folder}/windows")
    repeated = windows.groupBy("key").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("last")).where("earliest < last")
    extended = windows.join(repeated.select("key", "earliest"), "key").where("doc_id > earliest").select(
        *row, "start", F.lit(window).alias("size"))

    marks = copied.union(extended).groupBy(*row).agg(F.collect_list(F.struct("start", "size")).alias("marks"))
    return docs.join(marks, row, "left").select(
        "doc_id", without_marks(F.col("text"), F.coalesce("marks", F.array().cast("array<struct<start:int,size:int>>"))).alias("r")).select(
        "doc_id", "r.*")


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passages of fifty words or more removed from all but the first of ``documents`` that have them."""
    rest = without_repeats(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return rest.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
