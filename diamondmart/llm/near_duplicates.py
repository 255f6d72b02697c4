"""Near-duplicate documents by HyperMinHash sketches, confirmed on full shingle sets.

Each document is the set of its distinct word shingles.  A sketch has 200
registers; a register keeps the leading-zero count and ten further bits of the
smallest hash of the set under its own hash function, so that small sets fill
every register too.  Five registers make a band, and sets that agree in a band
are candidates.  A candidate pair goes on if the similarity estimated from its
registers, corrected for chance collisions, comes near the threshold, and becomes
a link if the full sets reach it.  At similarity 0.8 the forty bands miss a pair about
once in eight million, and bands and estimates together about once in six million.

Equal sets are one candidate, however many documents have them.  The members of a
band are first compared with its most central set only, the one that shares the
most bands with others.  What is then still apart is compared across the components that the
band holds.  Large bands do this in blocks of full sets inside tasks, which give out links only, and of those no more
than it takes to join the components.  Sets that share several bands are compared in the first of them.

Texts without words (or null) have an empty set and are linked with nothing;
texts shorter than a shingle are one shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType

from diamondmart.llm.components import connected_components, stored
from diamondmart.llm.words import Words, in_slices, mix, slice_hashes, text_udf, word_blocks
from diamondmart.session import new_work_dir

BANDS, ROWS = 40, 5
REGISTERS = BANDS * ROWS
MANTISSA_BITS = 10
#: Estimates this far below the threshold are six standard deviations off.
ESTIMATE_MARGIN = 0.17
#: Bands up to this size are compared by a join, larger ones in blocks of so many sets and shingles at most on average.
SMALL_BAND, BLOCK_SETS, BLOCK_SHINGLES = 16, 2048, 1 << 20

_RANDOM = np.random.Generator(np.random.PCG64(7))
_FACTORS = (_RANDOM.integers(0, 2**31, REGISTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1))[:, None]
_MASKS = _RANDOM.integers(0, 2**32, REGISTERS, dtype=np.uint32)[:, None]
_BAND_FACTORS = _RANDOM.integers(1, 2**62, (BANDS, ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, document after document, and where each document's begin."""
    counts = np.diff(words.first)
    index = np.arange(len(words.hashes))
    start, end = np.repeat(words.first[:-1], counts), np.repeat(words.first[1:], counts)
    kept = (index + size <= end) | (index == start)
    starts = index[kept]
    return slice_hashes(words.hashes, starts, np.minimum(starts + size, end[kept])), np.searchsorted(starts, words.first)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, A-Z read as a-z."""
    for _, words in word_blocks(texts, fold_case=True):
        hashes, first = shingles(words, size)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            yield np.unique(hashes[a:b])


def registers(members: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of a set: leading zeros of the smallest hash, then the bits below its first one."""
    short, least = (members >> np.uint64(32)).astype(np.uint32), np.full(REGISTERS, 2**32 - 1, np.uint32)
    for at in range(0, len(short), 2048):
        np.minimum(least, (((short[at:at + 2048] ^ _MASKS) * _FACTORS)).min(axis=1), out=least)
    mantissa, exponent = np.frexp(least.astype(np.float64))
    return ((32 - exponent) << MANTISSA_BITS | ((mantissa - 0.5) * 2 ** (MANTISSA_BITS + 1)).clip(0).astype(np.int64)).astype("<u2")


def sketch(text: Column, shingle_words: int) -> Column:
    """Set size, a 128-bit hash of the set and its registers (null for an empty set)."""

    @text_udf("size long, hash_a long, hash_b long, registers binary")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in in_slices(batches):
            rows = [(len(s), int(s.sum(dtype=np.uint64).view(np.int64)), int(mix(s).sum(dtype=np.uint64).view(np.int64)),
                     registers(s).tobytes() if len(s) else None) for s in shingle_sets(texts, shingle_words)]
            columns = list(zip(*rows)) or [(), (), (), ()]
            yield pa.StructArray.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                names=["size", "hash_a", "hash_b", "registers"])

    return run(text)


@F.arrow_udf(ArrayType(LongType()))
def band_keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """One key for each band of registers; keys of different bands differ."""
    for packed in batches:
        rows = np.frombuffer(b"".join(packed.to_pylist()), "<u2").reshape(-1, BANDS, ROWS).astype(np.uint64)
        keys = mix((mix(rows + np.uint64(1)) * _BAND_FACTORS).sum(axis=2, dtype=np.uint64)).view(np.int64)
        yield pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, dtype=np.int32), keys.ravel())


@F.arrow_udf(DoubleType())
def estimated_similarity(a: pa.Array, b: pa.Array) -> pa.Array:
    """Share of equal registers, less what chance collisions of ten-bit mantissas add."""
    left, right = (np.frombuffer(b"".join(x.to_pylist()), "<u2").reshape(-1, REGISTERS) for x in (a, b))
    chance = 1 / (3 * 2 ** MANTISSA_BITS)
    return pa.array(((left == right).mean(axis=1) - chance) / (1 - chance))


@F.arrow_udf(LongType())
def shared_members(a: pa.Array, b: pa.Array) -> pa.Array:
    """Size of the intersection of two sorted sets."""
    rows = zip(*((x.values.to_numpy(zero_copy_only=False), x.offsets.to_pylist()) for x in (a, b)))
    (left, right), (to_left, to_right) = rows
    return pa.array([len(np.intersect1d(left[i:j], right[k:l], assume_unique=True))
                     for i, j, k, l in zip(to_left, to_left[1:], to_right, to_right[1:])], pa.int64())


def _members(text: Column, shingle_words: int) -> Column:
    @text_udf("array<long>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in in_slices(batches):
            sets = [s.view(np.int64) for s in shingle_sets(texts, shingle_words)]
            ends = np.cumsum([0, *map(len, sets)], dtype=np.int64).astype(np.int32)
            yield pa.ListArray.from_arrays(ends, np.concatenate(sets) if sets else np.zeros(0, np.int64))

    return run(text)


def _beside(pairs: DataFrame, table: DataFrame, *columns: str) -> DataFrame:
    """Join the columns of both sets of each pair, with suffixes _a and _b."""
    for side in "ab":
        pairs = pairs.join(table.select(F.col("set_id").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in columns]), side)
    return pairs


def _joining_links(percent: int):
    """Links between the components of one block of a band, enough to join all that belong together."""

    def links(table: pa.Table) -> pa.Table:
        ids, components, sizes, band, side = (table[c].to_numpy() for c in ("set_id", "component", "size", "at", "side"))
        marks = np.frombuffer(b"".join(table["registers"].to_pylist()), "<u2").reshape(-1, REGISTERS)
        lists = table["members"].combine_chunks()
        members, ends = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64), np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
        names, component, counts = np.unique(components, return_inverse=True, return_counts=True)
        joined, found = np.arange(len(names)), []
        # Of two components at least one is not the largest, so its sets are compared with all others.
        outside = component != counts.argmax()
        split = side.min() != side.max()
        for one in np.flatnonzero(outside):
            others = (joined[component] != joined[component[one]]) & (~outside | (np.arange(len(ids)) > one))
            others &= 100 * np.minimum(sizes, sizes[one]) >= percent * np.maximum(sizes, sizes[one])
            others = np.flatnonzero(others & (side != side[one]) if split else others)
            same = marks[others] == marks[one]
            near = same.mean(axis=1) >= percent / 100 - ESTIMATE_MARGIN
            near &= same.reshape(-1, BANDS, ROWS).all(axis=2).argmax(axis=1) == band[one]
            own = members[ends[one]:ends[one + 1]]
            for other in others[near][np.argsort(-same[near].mean(axis=1), kind="stable")]:
                if joined[component[other]] == joined[component[one]]:
                    continue
                its = members[ends[other]:ends[other + 1]]
                common = int((own[np.searchsorted(own, its).clip(max=len(own) - 1)] == its).sum())
                if 100 * common >= percent * (len(own) + len(its) - common):
                    found.append((max(ids[one], ids[other]), min(ids[one], ids[other])))
                    joined[joined == joined[component[other]]] = joined[component[one]]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return links


def _across(banded: DataFrame, components: DataFrame, sets: DataFrame, full: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """For sets that share a band but no component: all pairs from small bands, and joining links from large ones."""
    labelled = banded.join(components.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "band", "at", "n", "set_id", F.coalesce("component", "set_id").alias("component"))
    split = labelled.groupBy("band").agg(F.min("component").alias("first"), F.max("component").alias("last")).where("first < last")
    apart = labelled.join(split.select("band"), "band")
    small, large = apart.where(F.col("n") <= SMALL_BAND), apart.where(F.col("n") > SMALL_BAND)
    pairs = small.alias("x").join(small.alias("y"), "band").where("x.component <> y.component and x.set_id > y.set_id").select(
        F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b")).distinct()

    # Each set goes to its own block and, beside every other one, to the blocks of pairs.
    large = large.join(sets.select("set_id", "size", "registers"), "set_id")
    blocks = large.groupBy("band").agg(F.greatest(F.ceil(F.count("*") / BLOCK_SETS), F.ceil(F.sum("size") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    large = large.join(blocks, "band").join(full, "set_id")
    side = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    large = large.select("band", "at", "set_id", "component", "size", "registers", "members", side.alias("side"),
                         F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    block = F.least("side", "other").alias("i"), F.greatest("side", "other").alias("j")
    return pairs, large.groupBy("band", *block).applyInArrow(_joining_links(percent), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: n_shingles, component_id (smallest doc_id reachable over links) and kept.

    Documents are linked if ``100 * intersection >= percent * union`` holds for their
    shingle sets.  ``docs`` needs doc_id and text; other columns are ignored.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "near-duplicates")
    docs = docs.select("doc_id", "text")
    key = ["size", "hash_a", "hash_b"]
    sketches = stored(docs.select("doc_id", sketch(F.col("text"), shingle_words).alias("s")).select("doc_id", "s.*"),
                      f"{folder}/sketches")
    sets = stored(sketches.where("size > 0").groupBy(key).agg(F.min(F.struct("doc_id", "registers")).alias("least"))
                  .select(*key, F.col("least.doc_id").alias("set_id"), "least.registers"), f"{folder}/sets")

    members = sets.select("set_id", F.posexplode(band_keys("registers")).alias("at", "band"))
    shared = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    banded = stored(members.join(shared, "band"), f"{folder}/banded")
    weights = banded.groupBy("set_id").agg(F.sum("n").alias("weight"))
    centres = banded.join(weights, "set_id").groupBy("band").agg(F.min(F.struct(-F.col("weight"), "set_id"))["set_id"].alias("centre"))
    stars = stored(banded.join(centres, "band").where("set_id <> centre").select(
        F.greatest("set_id", "centre").alias("a"), F.least("set_id", "centre").alias("b")).distinct(), f"{folder}/stars")
    wanted = banded.select(F.col("set_id").alias("doc_id")).distinct()
    full = stored(docs.join(wanted, "doc_id", "left_semi")
                  .select(F.col("doc_id").alias("set_id"), _members(F.col("text"), shingle_words).alias("members")),
                  f"{folder}/members")

    def confirmed(pairs: DataFrame) -> DataFrame:
        """Pairs that reach the threshold on their full sets."""
        near = _beside(pairs, sets, "size", "registers").where(
            f"100 * least(size_a, size_b) >= {percent} * greatest(size_a, size_b)")
        near = near.where(estimated_similarity("registers_a", "registers_b") >= percent / 100 - ESTIMATE_MARGIN)
        both = _beside(near.select("a", "b", "size_a", "size_b"), full, "members")
        both = both.select("a", "b", "size_a", "size_b", shared_members("members_a", "members_b").alias("common"))
        return both.where(f"100 * common >= {percent} * (size_a + size_b - common)").select("a", "b")

    links = stored(confirmed(stars), f"{folder}/links-stars")
    components = stored(connected_components(spark, links, f"{folder}/stars-joined"), f"{folder}/components-stars")
    pairs, joining = _across(banded, components, sets, full, percent)
    links = links.union(stored(confirmed(pairs.join(stars, ["a", "b"], "left_anti")), f"{folder}/links-small")).union(
        stored(joining, f"{folder}/links-large"))
    components = connected_components(spark, links, f"{folder}/joined")

    named = sets.select(*key, "set_id").join(components.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        *key, F.coalesce("component", "set_id").alias("component"))
    return sketches.select("doc_id", *key).join(named, key, "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"),
        (F.coalesce("component", "doc_id") == F.col("doc_id")).alias("kept"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate components of ``documents`` over two-word shingles."""
    return near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"), shingle_words=2)
