"""Removal of repeated byte strings by merging Burrows-Wheeler transforms.

A byte goes if some ``WINDOW`` bytes over it also start earlier in the corpus: in a
document with a smaller doc_id, or before in the same one.  Documents are read as
UTF-8, whole, and strings never cross from one to the next.

Every window is anchored at a winnowed seed inside it, so its repeats have equal seeds.  Where the
whole stretch around a seed repeats, all but its first place go at once.  The stretches
that share a seed but differ around it are cut out and sent to the tasks by seed.  A task sorts them in
shards and merges the transforms of the shards two by two: the interleaving of two shards starts
out arbitrary and is refined once per two bytes of the window, each time moving every row to
the place that the two bytes before it demand.  Rows that no refinement has parted share a
prefix as long as the window; they are the repeated intervals, found without sorting all suffixes again.

A seed with more text around it than one task may merge is split: a window over it has at least half of
its other bytes on one side, so the stretches are grouped anew by the seed with that many bytes
to its left, and once more with those to its right, until every group is small enough.

Null texts are empty; texts shorter than a window stay whole.  The kept bytes may no longer be valid UTF-8.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from diamondmart.llm.anchors import anchored_spans
from diamondmart.llm.components import stored
from diamondmart.llm.words import blocks, bound_batches, in_slices, text_buffer, text_udf
from diamondmart.session import new_work_dir

WINDOW, SEED = 100, 48
SHARD_BYTES, TASK_BYTES = 1 << 19, 1 << 19
#: Text around one seed that is merged in one task; seeds with more are split.
SEED_BYTES = 1 << 22
#: What tells the rows of a table apart: the document, and a hash of its text.
ROW = ["doc_id", "version"]
_BYTE_VALUES = np.random.Generator(np.random.PCG64(100)).integers(1, 2**63, 256, dtype=np.uint64)
_SPANS = pa.list_(pa.struct([("seed", pa.int64()), ("around", pa.int64()), ("left", pa.int32()), ("start", pa.int32()), ("size", pa.int32())]))


def spans_of(text: Column) -> Column:
    """Array of anchored spans of each text, with byte positions."""

    @text_udf("array<struct<seed: long, around: long, left: int, start: int, size: int>>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in in_slices(batches):
            data, offsets = text_buffer(texts)
            parts, counts = [], [np.zeros(1, np.int64)]
            for at, to in blocks(offsets):
                first = offsets[at:to + 1] - offsets[at]
                s = anchored_spans(_BYTE_VALUES[data[offsets[at]:offsets[to]]], first, WINDOW, SEED)
                parts.append((s.seeds.view(np.int64), s.hashes.view(np.int64), s.lefts, s.starts - first[s.documents], s.sizes))
                counts.append(np.bincount(s.documents, minlength=to - at))
            columns = [np.concatenate(c) for c in zip(*parts)] or [np.zeros(0, np.int64)] * 5
            rows = pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _SPANS.value_type)], fields=list(_SPANS.value_type))
            yield pa.ListArray.from_arrays(np.cumsum(np.concatenate(counts)).astype(np.int32), rows)

    return run(text)


@dataclass
class Transform:
    """A Burrows-Wheeler transform: for each suffix in order the two bytes before it as one number, and where it starts."""

    before: np.ndarray
    starts: np.ndarray


def transform(text: np.ndarray, base: int) -> Transform:
    """The transform of one shard, read in a circle and sorted to the depth of a window."""
    around = np.resize(text, len(text) + WINDOW - 1)
    rows = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(around, WINDOW)).view(f"S{WINDOW}").ravel()
    order = np.argsort(rows, kind="stable")
    pairs = np.roll(text, 2).astype(np.uint16) << 8 | np.roll(text, 1)
    return Transform(pairs[order], order + base)


def merge(a: Transform, b: Transform) -> tuple[Transform, np.ndarray]:
    """The transform of both shards, and the number of the repeated interval that each row is in."""
    from_b = np.repeat([False, True], [len(a.before), len(b.before)])
    interval, before = np.zeros(len(from_b), np.int32), np.concatenate([a.before, b.before])
    other_bytes = np.diff(np.sort(before)) != 0
    for _ in range(WINDOW // 2):
        before[np.flatnonzero(~from_b)], before[np.flatnonzero(from_b)] = a.before, b.before
        order = np.argsort(before, kind="stable")
        from_b, interval = from_b[order], interval[order]
        parted = other_bytes | (interval[1:] != interval[:-1])
        interval[0] = 0
        np.cumsum(parted, out=interval[1:])
    starts, of_a, of_b = np.empty(len(from_b), np.int64), np.flatnonzero(~from_b), np.flatnonzero(from_b)
    before[of_a], before[of_b] = a.before, b.before
    starts[of_a], starts[of_b] = a.starts, b.starts
    return Transform(before, starts), interval


def later_repeats(pieces: list[bytes], places: list[tuple[int, int]]) -> Iterator[tuple[int, int, int]]:
    """(doc_id, start, size) of the windows in ``pieces`` that also start at an earlier place."""
    # No UTF-8 text has byte 255, so bytes move up by one and zero parts the pieces.
    sizes = np.array([len(p) for p in pieces])
    text = np.frombuffer(b"\xff".join(pieces) + b"\xff", np.uint8) + np.uint8(1)
    begins = np.cumsum(sizes + 1) - sizes - 1
    cuts = begins[np.unique(np.searchsorted(begins, np.arange(0, len(text), min(SHARD_BYTES, len(text) // 2 + 1))).clip(0, len(begins) - 1))]
    bounds = [0, *cuts[cuts > 0].tolist(), len(text)]
    shards = [transform(text[a:b], a) for a, b in zip(bounds, bounds[1:])]
    if len(shards) == 1:
        shards.append(transform(np.zeros(1, np.uint8), len(text)))
    while len(shards) > 1:
        merged = [merge(*shards[i:i + 2]) for i in range(0, len(shards) - 1, 2)]
        shards = [m[0] for m in merged] + shards[len(merged) * 2:]
    rows, interval = shards[0].starts, merged[-1][1]
    piece = np.searchsorted(begins, rows, side="right") - 1
    inside = rows - begins[piece]
    whole = (inside + WINDOW <= sizes[piece]) & (rows < len(text))
    doc, start = np.array([p[0] for p in places])[piece[whole]], np.array([p[1] for p in places])[piece[whole]] + inside[whole]
    order = np.lexsort((start, doc, interval[whole]))
    doc, start, interval = doc[order], start[order], interval[whole][order]
    new = np.diff(interval, prepend=-1) != 0
    first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    later = (doc != doc[first]) | (start != start[first])
    found = np.unique(np.stack([doc[later], start[later]], axis=1), axis=0)
    edges = np.flatnonzero((np.diff(found[:, 0], prepend=-1) != 0) | (np.diff(found[:, 1], prepend=-2) != 1))
    for a, b in zip(edges.tolist(), [*edges[1:].tolist(), len(found)]):
        yield int(found[a, 0]), int(found[a, 1]), b - a + WINDOW - 1


def _cut_out(text: Column, spans: Column) -> Column:
    """The bytes of the given (seed, left, start, size) spans of each text."""

    @text_udf("array<struct<seed: long, left: int, start: int, piece: binary>>")
    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("seed", pa.int64()), ("left", pa.int32()), ("start", pa.int32()), ("piece", pa.binary())]))
        for texts, wanted in in_slices(batches):
            yield pa.array([[{"seed": s["seed"], "left": s["left"], "start": s["start"], "piece": data[s["start"]:s["start"] + s["size"]]} for s in spans]
                            for data, spans in zip((t.as_py().encode() for t in texts), wanted.to_pylist())], kind)

    return run(text, spans)


def _longer_seeds(pieces: DataFrame, width: int, more: int) -> DataFrame:
    """The pieces by seeds that have ``more`` bytes to the left, and by seeds that have them to the right.

    Each piece is cut down to its windows over the longer seed.
    """
    end = width + more - WINDOW
    sides = [f"struct(left - {more} as seed_at, greatest(left - {more} + {end}, 0) as cut)", f"struct(left as seed_at, greatest(left + {end}, 0) as cut)"]
    longer = pieces.select(*ROW, "start", "piece", F.explode(F.array(*map(F.expr, sides))).alias("s")).select(*ROW, "start", "piece", "s.*")
    longer = longer.where(f"seed_at >= 0 and seed_at + {width + more} <= length(piece)").selectExpr(
        f"xxhash64(substring(piece, seed_at + 1, {width + more})) as seed", "seed_at - cut as left", *ROW, "start + cut as start",
        f"substring(piece, cut + 1, seed_at + {WINDOW} - cut) as piece")
    return longer.where(f"length(piece) >= {WINDOW}")


def split_seeds(pieces: DataFrame, folder: str, most: int) -> tuple[DataFrame, DataFrame]:
    """Pieces (seed, left, doc_id, version, start, piece) grouped anew until no seed has more than ``most`` bytes.

    Also gives the (doc_id, version, start, size) of pieces that repeat whole on the way; only their first places stay.
    """
    width, small, copied = SEED, [], []
    place, key = F.struct(*ROW, "start"), ["seed", "left", "piece"]
    while width < WINDOW:
        more = (WINDOW - width + 1) // 2
        longer = stored(_longer_seeds(pieces, width, more), f"{folder}/{width}-longer")
        width += more
        firsts = stored(longer.groupBy(key).agg(F.min(place).alias("first"), F.count("*").alias("n")), f"{folder}/{width}-firsts")
        copied.append(longer.join(firsts.where("n > 1").select(*key, "first"), key).where(place > F.col("first"))
                      .select(*ROW, "start", F.length("piece").alias("size")))
        sizes = stored(firsts.groupBy("seed").agg(F.count("*").alias("ways"), F.sum(F.length("piece")).alias("bytes")).where("ways > 1"),
                       f"{folder}/{width}-sizes")
        pieces = firsts.select(*key, "first.*")
        large = sizes.where(F.col("bytes") > most) if width < WINDOW else sizes.limit(0)
        small.append(pieces.join(sizes.join(large, "seed", "left_anti"), "seed", "left_semi"))
        if large.isEmpty():
            break
        pieces = pieces.join(large, "seed", "left_semi")
    return reduce(DataFrame.unionByName, small), reduce(DataFrame.union, copied)


def _merge_by_seed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats among the pieces of each seed; whole seeds are taken together until a task's share is full."""
    pieces, places, size, last = [], [], 0, None

    def done() -> pa.RecordBatch:
        documents = sorted({document for document, _ in places})
        number = {document: i for i, document in enumerate(documents)}
        found = later_repeats(pieces, [(number[document], start) for document, start in places])
        rows = list(zip(*((*documents[i], start, size) for i, start, size in found))) or [()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(rows, (pa.int64(), pa.int64(), pa.int32(), pa.int32()))],
                                          names=[*ROW, "start", "size"])

    for batch in batches:
        for seed, doc_id, version, start, piece in zip(*(batch.column(c).to_pylist() for c in ("seed", *ROW, "start", "piece"))):
            if seed != last and size >= TASK_BYTES:
                yield done()
                pieces, places, size = [], [], 0
            pieces.append(piece)
            places.append(((doc_id, version), start))
            size, last = size + len(piece), seed
    if pieces:
        yield done()


def _without_marks(text: Column, marks: Column) -> Column:
    @text_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, marked in in_slices(batches):
            rows = []
            for text_, spans in zip(texts, marked):
                data = np.frombuffer((text_.as_py() or "").encode(), np.uint8)
                edges = np.zeros(len(data) + 1, np.int64)
                for span in spans.as_py() or ():
                    edges[span["start"]] += 1
                    edges[span["start"] + span["size"]] -= 1
                gone = np.cumsum(edges[:-1]) > 0
                rows.append((len(data), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()), data[~gone].tobytes()))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=["n_bytes", "n_removed", "n_spans", "kept"])

    return run(text, marks)


def without_repeated_strings(docs: DataFrame, seed_bytes: int = SEED_BYTES) -> DataFrame:
    """Per document: n_bytes, n_removed, n_spans (removed runs) and the kept bytes.

    ``docs`` needs doc_id and text; other columns are ignored.  Rows with the same doc_id are documents of their own, in the
    order of a hash of their texts; exact repeats of a row count as one.  Seeds with more than
    ``seed_bytes`` of text around them are split.
    """
    folder = new_work_dir(docs.sparkSession, "repeated-strings")
    docs = docs.select("doc_id", F.xxhash64("text").alias("version"), "text")
    key = ["seed", "around", "left", "size"]
    spans = docs.select(*ROW, F.explode(spans_of(F.col("text"))).alias("s")).select(*ROW, "s.*")
    place = F.struct(*ROW, "start")
    # Most seeds occur once; they end here.
    common = spans.groupBy("seed").agg(F.count("*").alias("n")).where("n > 1").select("seed")
    shared = stored(spans.join(common, "seed"), f"{folder}/shared")
    stretches = stored(shared.groupBy(key).agg(F.min(place).alias("first"), F.count("*").alias("n")), f"{folder}/stretches")
    copied = shared.join(stretches.where("n > 1").select(*key, "first"), key).where(place > F.col("first")).select(*ROW, "start", "size")

    branching = stored(stretches.groupBy("seed").agg(F.count("*").alias("ways"), F.sum("size").alias("bytes")).where("ways > 1"), f"{folder}/branching")

    def pieces(seeds: DataFrame) -> DataFrame:
        span = F.struct("seed", "left", "first.start", "size")
        open_ = stretches.join(seeds.select("seed"), "seed").groupBy("first.doc_id", "first.version").agg(F.collect_list(span).alias("open"))
        return docs.join(open_, ROW).select(*ROW, F.explode(_cut_out(F.col("text"), F.col("open"))).alias("p")).select(*ROW, "p.*")

    bound_batches()
    to_merge, large = pieces(branching.where(F.col("bytes") <= seed_bytes)), branching.where(F.col("bytes") > seed_bytes)
    if not large.isEmpty():
        split, copied_parts = split_seeds(pieces(large), f"{folder}/split", seed_bytes)
        to_merge, copied = to_merge.unionByName(split), copied.union(copied_parts)
    merged = to_merge.repartition("seed").sortWithinPartitions("seed").mapInArrow(_merge_by_seed, "doc_id long, version long, start int, size int")

    marks = copied.union(stored(merged, f"{folder}/merged")).groupBy(*ROW).agg(F.collect_list(F.struct("start", "size")).alias("marks"))
    return docs.join(marks, ROW, "left").select("doc_id", _without_marks(F.col("text"), F.col("marks")).alias("r")).select("doc_id", "r.*")


def documents_without_repeated_strings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strings of a hundred bytes or more removed from all but the first place in ``documents`` that has them."""
    rest = without_repeated_strings(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return rest.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
