"""Ranked lexical search by branch and bound over frequency-ordered prefix trees of documents.

For a block of items, every document is reduced to its terms that some item holds, with their counts.  Each task
turns these vectors, most frequent terms first, into prefix trees of up to TREE_DOCUMENTS documents, in which documents with the same
first terms share a branch.  A branch knows the largest count of each term and the smallest length below it, and so the most that
any document there can score.  The search goes depth first and leaves a branch aside for each item whose
best documents so far it can't beat.  The best of all tasks are merged at the end.

A term is a run of ASCII letters, digits and any other characters beyond ASCII; A-Z count as a-z.  Terms are
compared by 64-bit hashes.  Null texts have no terms, and documents without terms are neither counted nor found.
Rows that repeat a doc_id are documents of their own.  Rows of items with the same item_id are one item with
the terms of all their different texts.  Either table may be empty, which gives an empty result, and other columns are not read.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from diamondmart.llm.components import stored
from diamondmart.llm.words import in_slices, text_udf, word_blocks
from diamondmart.session import new_work_dir

#: Items are searched in blocks of about this many characters, which bounds what goes to every task.
BLOCK_CHARS = 4 << 20
TREE_DOCUMENTS, LEAF_DOCUMENTS = 8192, 32
_SCORES_AT_ONCE = 1 << 20
RANKED = "item_id long, doc_id long, score long"
_NO_DOCUMENT = np.iinfo(np.int64).max


@dataclass
class Items:
    """Items as lists by term: term t of the sorted ``vocabulary`` is in items[first[t]:first[t + 1]], ``repeats`` times each."""

    ids: list[int | None]
    vocabulary: np.ndarray
    first: np.ndarray
    items: np.ndarray
    repeats: np.ndarray


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms in a row, and how many each text has."""
    found = [(words.hashes, np.diff(words.first)) for _, words in word_blocks(texts, fold_case=True, alphanumeric=True)]
    none = np.zeros(0, np.int64)
    return (np.concatenate([h for h, _ in found] or [none.view(np.uint64)]), np.concatenate([n for _, n in found] or [none]))


def index_items(ids: list[int | None], texts: list[str | None]) -> Items:
    hashes, sizes = _terms(pa.array(texts, pa.string()))
    vocabulary, term = np.unique(hashes, return_inverse=True)
    pairs, repeats = np.unique(term * len(ids) + np.repeat(np.arange(len(ids)), sizes), return_counts=True)
    return Items(ids, vocabulary, np.searchsorted(pairs, np.arange(len(vocabulary) + 1) * len(ids)), pairs % len(ids), repeats)


def _vectors(vocabulary: np.ndarray) -> Callable:
    """The number of terms of a text, and the places in ``vocabulary`` and counts of those it has from there."""

    @text_udf("n long, terms array<int>, counts array<int>")
    def vectors(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in in_slices(batches):
            hashes, sizes = _terms(texts)
            place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            known = vocabulary[place] == hashes
            row = np.repeat(np.arange(len(sizes)), sizes)[known]
            pairs, counts = np.unique(row * len(vocabulary) + place[known], return_counts=True)
            offsets = pa.array(np.searchsorted(pairs, np.arange(len(sizes) + 1) * len(vocabulary)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(offsets, pa.array(values.astype(np.int32))) for values in (pairs % len(vocabulary), counts)]
            yield pa.StructArray.from_arrays([pa.array(sizes.astype(np.int64)), *lists], names=["n", "terms", "counts"])

    return vectors


class Searcher:
    """The best documents of each item in one task, filled tree by tree."""

    def __init__(self, items: Items, weights: np.ndarray, order: np.ndarray, best: int):
        self.items, self.order, self.size = items, order, best
        self.weights = np.repeat(weights, np.diff(items.first)) * items.repeats
        self.found: list[list[tuple[int, int]]] = [[] for _ in items.ids]
        # What the last of the best documents has; others must beat it.
        self.least = np.zeros(len(items.ids), np.int64)
        self.last = np.full(len(items.ids), -1, np.int64)

    def scores(self, rows: np.ndarray, terms: np.ndarray, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Score of every row for every item; entries say that a row has a term so many times, ``lengths`` belong to rows."""
        parts = counts * 1_000_000_000 // (1000 * counts + 12 * lengths[rows])
        sizes = self.items.first[terms + 1] - self.items.first[terms]
        at = np.arange(sizes.sum()) + np.repeat(self.items.first[terms] - np.append(0, np.cumsum(sizes)[:-1]), sizes)
        out = np.zeros(len(lengths) * len(self.found), np.int64)
        np.add.at(out, np.repeat(rows, sizes) * len(self.found) + self.items.items[at], np.repeat(parts, sizes) * self.weights[at])
        return out.reshape(len(lengths), -1)

    def _beats(self, scores: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        return (scores > self.least) | (scores == self.least) & (doc_ids[:, None] < self.last)

    def add_tree(self, doc_ids: np.ndarray, lengths: np.ndarray, first: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> None:
        """Search the tree of these documents; document d has the entries first[d]:first[d + 1] of ``terms`` and ``counts``."""
        row = np.repeat(np.arange(len(doc_ids)), np.diff(first))
        along = np.lexsort((self.order[terms], row))
        terms, counts = terms[along].astype(np.int64), counts[along].astype(np.int64)
        path = self.order[terms].astype(">u4").tobytes()
        paths = [path[4 * a:4 * b] for a, b in zip(first, first[1:])]
        sorted_ = sorted(range(len(paths)), key=paths.__getitem__)
        tree = _Tree(np.array([*map(paths.__getitem__, sorted_)], object), np.array(sorted_), first, terms, counts, lengths, doc_ids)
        self._search(tree, 0, len(sorted_), 0)

    def _search(self, tree: _Tree, start: int, end: int, depth: int) -> None:
        stack = [(start, end, depth)]
        while stack:
            start, end, depth = stack.pop()
            rows = tree.rows[start:end]
            if not self._beats(self.scores(*tree.most(rows)), tree.doc_ids[rows].min(keepdims=True)).any():
                continue
            branches = tree.branches(start, end, depth) if end - start > LEAF_DOCUMENTS else None
            if branches:
                stack.extend(branches)
            else:
                self._score(tree, rows)

    def _score(self, tree: _Tree, rows: np.ndarray) -> None:
        step = max(1, _SCORES_AT_ONCE // len(self.found))
        for some in (rows[at:at + step] for at in range(0, len(rows), step)):
            doc_ids = tree.doc_ids[some]
            scores = self.scores(*tree.entries(some), tree.lengths[some])
            better = self._beats(scores, doc_ids) & (scores > 0)
            for item in np.flatnonzero(better.any(0)):
                new = np.flatnonzero(better[:, item])
                best = sorted([*self.found[item], *zip((-scores[new, item]).tolist(), doc_ids[new].tolist())])[:self.size]
                self.found[item] = best
                if len(best) == self.size:
                    self.least[item], self.last[item] = -best[-1][0], best[-1][1]


@dataclass
class _Tree:
    """Documents in the order of their paths; a branch is a stretch of them with the same first terms."""

    paths: np.ndarray
    rows: np.ndarray
    first: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray
    doc_ids: np.ndarray

    def entries(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, term, count) of all terms of some documents, whose rows count from 0."""
        sizes = self.first[rows + 1] - self.first[rows]
        at = np.arange(sizes.sum()) + np.repeat(self.first[rows] - np.append(0, np.cumsum(sizes)[:-1]), sizes)
        return np.repeat(np.arange(len(rows)), sizes), self.terms[at], self.counts[at]

    def most(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """One made-up document with the largest counts and the smallest length of these, which none of them can outscore."""
        _, terms, counts = self.entries(rows)
        largest = np.zeros(int(terms.max()) + 1, np.int64)
        np.maximum.at(largest, terms, counts)
        held = np.flatnonzero(largest)
        return np.zeros(len(held), np.int64), held, largest[held], self.lengths[rows].min(keepdims=True)

    def branches(self, start: int, end: int, depth: int) -> list[tuple[int, int, int]]:
        """Stretches by the next term that tells these documents apart; none if all have the same terms."""
        while self.paths[start] != self.paths[end - 1]:
            depth += 1
            cut = [path[:4 * depth] for path in self.paths[start:end]]
            if cut[0] != cut[-1]:
                edges = [start, *(start + i for i in range(1, len(cut)) if cut[i] != cut[i - 1]), end]
                return [(a, b, depth) for a, b in zip(edges, edges[1:])]
        return []


def _best_of_task(items: Items, weights: np.ndarray, order: np.ndarray, best: int) -> Callable:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searcher = Searcher(items, weights, order, best)
        for batch in batches:
            for some in (batch.slice(at, TREE_DOCUMENTS) for at in range(0, batch.num_rows, TREE_DOCUMENTS)):
                doc_ids, lengths, terms, counts = some.columns
                first = np.append(0, np.cumsum(terms.value_lengths().to_numpy()))
                searcher.add_tree(doc_ids.to_numpy(), lengths.to_numpy(), first, *(c.flatten().to_numpy() for c in (terms, counts)))
        rows = [(items.ids[i], doc_id, -score) for i, found in enumerate(searcher.found) for score, doc_id in found]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(3)], names=["item_id", "doc_id", "score"])

    return search


def _search_block(docs: DataFrame, ids: list[int | None], texts: list[str | None], best: int, folder: str) -> DataFrame | None:
    """The best documents of each task for some items; None if no document has any of their terms."""
    items = index_items(ids, texts)
    if not len(items.vocabulary):
        return None
    vectors = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), _vectors(items.vocabulary)("text").alias("v"))
    vectors = stored(vectors.select("doc_id", "v.*").where("n > 0"), f"{folder}/vectors")
    documents, terms = vectors.agg(F.count("*"), F.sum("n")).first()
    held = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    if not held:
        return None
    frequency = np.array([held.get(t, 0) for t in range(len(items.vocabulary))])
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * f + 1))) for f in frequency.tolist()])
    order = np.argsort(np.argsort(-frequency, kind="stable"), kind="stable")
    length = F.expr(f"75 + cast(cast(25 * n as decimal(19, 0)) * cast({documents} as decimal(19, 0)) div {terms} as bigint)")
    return (vectors.where("size(terms) > 0").select("doc_id", length.alias("length"), "terms", "counts")
            .mapInArrow(_best_of_task(items, weights, order, best), RANKED))


def _ranked(rows: DataFrame, by: list, best: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "doc_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def search(docs: DataFrame, items: DataFrame, best: int = 20) -> DataFrame:
    """The ``best`` documents (item_id, rank, doc_id, score) of every item, best first and equal scores by doc_id."""
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "ranked-search")
    items = items.groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.array_join(F.collect_set("text"), "\n").alias("text"))
    items = stored(items, f"{folder}/items")
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        result = _search_block(docs, [r.item_id for r in rows], [r.text for r in rows], best, f"{folder}/{block}") if rows else None
        if result is not None:
            # Merged in two steps, so that one item's documents from very many tasks are not ranked by one task.
            found.append(_ranked(_ranked(result, ["item_id", F.pmod("doc_id", F.lit(64))], best).drop("rank"), ["item_id"], best))
    if not found:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for more in found[1:]:
        found[0] = found[0].union(more)
    return found[0].select("item_id", "rank", "doc_id", "score")


def documents_for_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 highest-scoring ``documents`` of every item of ``benchmark``."""
    return search(spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/benchmark.parquet"))
