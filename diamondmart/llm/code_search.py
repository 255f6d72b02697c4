"""Nearest neighbours of vectors by binary codes and incremental multi-index hashing.

Vectors become codes of 256 bits, one for each side of a random plane, in 16 segments that each have their own table.  A query
looks up its segments, then those with one bit changed, two bits changed and so on.  Once every segment was searched up to radius
r, all codes within a distance of 16 r + 15 are known.  Codes that are found are verified by the vectors themselves.  Codes of
vectors at a given angle differ in a binomial number of bits, so the k-th best angle found so far tells how far the code of any
better vector can be: the search stops when three deviations beyond that are covered, and a neighbour is missed about once in 700.
Where the next radius would touch a large share of all codes, as it does when no vectors are close, all are compared instead.

Neighbours are ranked by cosine, compared to six decimals, then by id.  Equal vectors are searched once and carry their smallest
ids, which are all that a top-k list can take.  Vectors and queries meet in blocks of bounded size.  Null and empty vectors are left
out; missing and non-finite components count as zero, and a vector of zeros has a cosine of 0 with all others.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from diamondmart.llm.components import stored
from diamondmart.session import new_work_dir

SEGMENTS, SEGMENT_BITS = 16, 16
BITS, DEVIATIONS = SEGMENTS * SEGMENT_BITS, 3
NEIGHBOURS, QUERY_STEP = 10, 20
#: How many times k of the nearest codes are verified to learn how far the others can be.
FIRST_LOOK = 32
#: Vectors in one block, in bytes; queries in one block; share of the codes from which on a radius compares all of them.
INDEX_BYTES, QUERY_BLOCK, LARGE_SHARE = 1 << 26, 1 << 12, 1 / 8


def _masks(radius: int) -> np.ndarray:
    """All segment values with ``radius`` bits set."""
    return np.array([sum(1 << b for b in bits) for bits in itertools.combinations(range(SEGMENT_BITS), radius)], np.int64)


@F.arrow_udf(BinaryType())
def packed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The components of each vector as 32-bit floats in a row; null for null and empty vectors."""
    for vectors in batches:
        sizes = vectors.value_lengths().fill_null(0).to_numpy().astype(np.int64)
        with np.errstate(over="ignore"):
            values = vectors.flatten().fill_null(0).to_numpy().astype("<f4")
        values = np.nan_to_num(values, posinf=0, neginf=0) + np.float32(0)
        ends = np.concatenate([[0], np.cumsum(sizes * 4)]).astype(np.int32)
        rows = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(values.tobytes())])
        yield pc.if_else(pa.array(sizes > 0), rows, pa.scalar(None, pa.binary()))


def directions(vectors: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Packed vectors as rows of length one, short ones filled up with zeros."""
    sizes = pc.binary_length(vectors).to_numpy().astype(np.int64) // 4
    values = np.frombuffer(b"".join(vectors.to_pylist()), "<f4")
    dense = np.zeros((len(sizes), dimensions), np.float32)
    dense[np.repeat(np.arange(len(sizes)), sizes), np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    dense /= np.maximum(np.abs(dense).max(axis=1, keepdims=True, initial=0), np.finfo(np.float32).tiny)
    return dense / np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), np.finfo(np.float32).tiny)


def binary_codes(rows: np.ndarray) -> np.ndarray:
    """Sides of random planes as four 64-bit numbers a row; zeros at the end of a vector change nothing."""
    planes = np.random.Generator(np.random.PCG64(11)).standard_normal((rows.shape[1], BITS), np.float32)
    return np.packbits(rows @ planes > 0, axis=1).view(np.uint64)


def reach(cosine: float) -> float:
    """Distance within which the codes of all vectors lie that are at least as close as ``cosine``."""
    if cosine <= 0:
        return BITS
    share = np.arccos(min(cosine, 1)) / np.pi
    return BITS * share + DEVIATIONS * np.sqrt(BITS * share * (1 - share)) + 1


class SegmentIndex:
    """Vectors with tables from the values of each segment to the codes that have them."""

    def __init__(self, rows: np.ndarray, least_ids: np.ndarray):
        self.rows, self.least_ids, self.codes = rows, least_ids, binary_codes(rows)
        self.words = np.ascontiguousarray(self.codes.T)
        segments = self.codes.view(np.uint16).T
        self.orders = np.argsort(segments, axis=1, kind="stable")
        self.bounds = np.stack([np.searchsorted(s[order], np.arange((1 << SEGMENT_BITS) + 1)) for s, order in zip(segments, self.orders)])
        self.masks = [_masks(radius) for radius in range(4)]

    def lookups(self, code: np.ndarray, radius: int) -> np.ndarray | None:
        """Places of codes with a segment at exactly ``radius`` from the query's; None if they are a large share of all."""
        most = LARGE_SHARE * len(self.codes)
        if radius == len(self.masks) and SEGMENTS * len(self.masks[-1]) <= most:
            self.masks.append(_masks(radius))
        if radius >= len(self.masks) or SEGMENTS * len(self.masks[radius]) > most:
            return None
        values = code.view(np.uint16).astype(np.int64)[:, None] ^ self.masks[radius]
        table = np.arange(SEGMENTS)[:, None]
        low, sizes = self.bounds[table, values].ravel(), (self.bounds[table, values + 1] - self.bounds[table, values]).ravel()
        if sizes.sum() > most:
            return None
        place = np.repeat(low - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return self.orders[np.repeat(np.repeat(np.arange(SEGMENTS), values.shape[1]), sizes), place]

    def nearest(self, vector: np.ndarray, code: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the k nearest vectors, smaller ids first among equals."""
        k = min(k, len(self.rows))
        found, cosines = np.zeros(0, np.int64), np.zeros(0, np.float32)
        for radius in range(SEGMENT_BITS + 1):
            more = self.lookups(code, radius)
            if more is None:
                found = self.within_reach(vector, code, k)
                cosines = self.rows[found] @ vector
                break
            more = np.setdiff1d(more, found)
            found, cosines = np.append(found, more), np.append(cosines, self.rows[more] @ vector)
            if len(found) >= k and reach(np.partition(cosines, -k)[-k]) <= SEGMENTS * (radius + 1) - 1:
                break
        cosines = np.round(cosines.astype(np.float64), 6)
        close = np.flatnonzero(cosines >= np.partition(cosines, -k)[-k])
        best = close[np.lexsort((self.least_ids[found[close]], -cosines[close]))[:k]]
        return found[best], cosines[best]

    def within_reach(self, vector: np.ndarray, code: np.ndarray, k: int) -> np.ndarray:
        """Compare all codes: places of those that can belong to one of the k nearest vectors."""
        distances = np.zeros(len(self.codes), np.uint16)
        for words, word in zip(self.words, code):
            distances += np.bitwise_count(words ^ word)
        some = min(len(distances), FIRST_LOOK * k)
        first = np.argpartition(distances, some - 1)[:some]
        return np.flatnonzero(distances <= reach(np.partition(self.rows[first] @ vector, -k)[-k]))


def nearest_groups(groups: DataFrame, k: int) -> DataFrame:
    """Rows (query, least_id, cosine): the k nearest vectors of each asked one, from every block of ``groups``.

    ``groups`` has distinct packed vectors with their least_id and whether they are asked.
    """
    size, asked = groups.agg(F.sum(F.length("vector")), F.count_if("asked")).first()
    blocks = [-(-(size or 0) // INDEX_BYTES) or 1, -(-asked // QUERY_BLOCK) or 1]
    spread = lambda name, n: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    own = lambda name, n: F.pmod(F.xxhash64("least_id"), F.lit(n)).cast("int").alias(name)
    left = groups.select("vector", "least_id", own("i", blocks[0]), spread("q", blocks[1]))
    right = groups.where("asked").select("vector", "least_id", own("q", blocks[1]), spread("i", blocks[0]))

    def search(index: pa.Table, queries: pa.Table) -> pa.Table:
        parts = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(index) and len(queries):
            dimensions = max(pc.max(pc.binary_length(t["vector"])).as_py() for t in (index, queries)) // 4
            table = SegmentIndex(directions(index["vector"], dimensions), index["least_id"].to_numpy())
            vectors = directions(queries["vector"], dimensions)
            for query, vector, code in zip(queries["least_id"].to_pylist(), vectors, binary_codes(vectors)):
                places, cosines = table.nearest(vector, code, k)
                parts.append((np.full(len(places), query), table.least_ids[places], cosines))
        return pa.table(dict(zip(("query", "least_id", "cosine"), map(np.concatenate, zip(*parts)))))

    return left.groupBy("i", "q").cogroup(right.groupBy("i", "q")).applyInArrow(search, "query long, least_id long, cosine double")


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS) -> DataFrame:
    """Rows (vec_id, rank, neighbour_id, cosine): the k nearest other vectors of each query."""
    folder = new_work_dir(vectors.sparkSession, "code-search")
    rows = vectors.select("vec_id", is_query.alias("asks"), packed("embedding").alias("vector")).where("vector is not null")
    groups = stored(rows.groupBy("vector").agg(F.min("vec_id").alias("least_id"), F.bool_or("asks").alias("asked")), f"{folder}/groups")
    members = stored(rows.join(groups, "vector").select("vec_id", "asks", "least_id"), f"{folder}/members")
    first = Window.partitionBy("least_id").orderBy("vec_id")
    ids = members.select("least_id", "vec_id", F.row_number().over(first).alias("n")).where(F.col("n") <= k + 1)
    # Of the lists of all blocks, only the first k + 1 ids can matter to any query with that vector.
    by_cosine = Window.partitionBy("query").orderBy(F.desc("cosine"), "neighbour_id")
    listed = nearest_groups(groups, k + 1).join(ids, "least_id").select(
        "query", F.col("vec_id").alias("neighbour_id"), "cosine").withColumn("place", F.row_number().over(by_cosine)).where(F.col("place") <= k + 1)
    lists = listed.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("place", "neighbour_id", "cosine"))).alias("near"))
    others = members.where("asks").join(lists, F.col("least_id") == F.col("query")).select(
        "vec_id", F.slice(F.filter("near", lambda n: n["neighbour_id"] != F.col("vec_id")), 1, k).alias("near"))
    return others.select("vec_id", F.posexplode("near").alias("at", "n")).select(
        "vec_id", (F.col("at") + 1).alias("rank"), "n.neighbour_id", "n.cosine")


def similar_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nearest neighbours of every twentieth vector of ``embeddings`` among all of them."""
    return nearest_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"), F.col("vec_id") % QUERY_STEP == 0)
