"""Benchmark items inside documents, exact or edited.

Texts are sequences of words (ended by blanks or punctuation, A-Z as a-z); in scripts
without blanks each character counts as a word.  A random
walk over a window of words copies one word per step and moves on or stays as a
random bit of that word says; edits then change only a few steps, so edit distance
becomes Hamming distance.  Windows start at every fourth word of a document and at
every word of an item.  Three repetitions each compare a random sample of steps, and an item
holds several windows, so an item copied with a few edits is hit almost surely.
Every hit is verified: the item must occur at the place with at most one edited
word in five.

Walks would often leave a short item before they end.  Items of fewer than ``WALKED_WORDS`` words are therefore cut
into one part more than they may have edits, so that some part is always copied word for word; the parts
are looked up at every word of a document.  Below five words the whole item must occur as it is.

Items go to the tasks in blocks of bounded size; documents are never shuffled.  Items without
words and null texts are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from diamondmart.llm.words import Words, in_slices, mix, slice_hashes, text_udf, word_blocks

STRIDE, STEPS, REPETITIONS = 4, 14, 3
WALKED_WORDS = 26
EDITED_SHARE = 0.2
#: Items sent to the tasks at once, and the bytes of text that they may have together.
ITEM_BLOCK, ITEM_BLOCK_BYTES = 20_000, 16 << 20
_FILTER_BITS = 22
#: Places at which parts of short items are compared at once.
_PLACES = 1 << 20

_RANDOM = np.random.Generator(np.random.PCG64(5))
_SEEDS = _RANDOM.integers(1, 2**63, REPETITIONS, dtype=np.uint64)
#: The first and the last step, and three others, for each repetition.
_SAMPLED = [{0, STEPS - 1, *_RANDOM.permutation(np.arange(1, STEPS - 1))[:3].tolist()} for _ in range(REPETITIONS)]


def walk_keys(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, repetition: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the walks from ``starts``, and which of the walks stayed before ``ends``."""
    steer, at = mix(hashes ^ _SEEDS[repetition]), starts.copy()
    key = np.full(len(starts), _SEEDS[repetition], np.uint64)
    last = max(len(hashes) - 1, 0)
    for step in range(STEPS):
        if step in _SAMPLED[repetition]:
            key = (key ^ hashes[at]) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(29)
        if step < STEPS - 1:
            at = np.minimum(at + ((steer[at] >> np.uint64(step)) & np.uint64(1)).astype(np.int64), last)
    return key, at < ends


class Items:
    """Benchmark items, with the keys of the walks from each of their words."""

    def __init__(self, ids: list[int], texts: list[str]):
        self.ids, self.texts = ids, texts

    def __getstate__(self) -> dict:
        return {"ids": self.ids, "texts": self.texts}

    @cached_property
    def words(self) -> list[np.ndarray]:
        return [words.hashes[a:b] for _, words in word_blocks(pa.array(self.texts, pa.string()), True, True, True)
                for a, b in zip(words.first, words.first[1:])]

    @cached_property
    def index(self) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """For each repetition: a quick filter, sorted keys, and the item and word of each."""
        long = [i for i, w in enumerate(self.words) if len(w) >= WALKED_WORDS]
        sizes = np.array([len(self.words[i]) for i in long], np.int64)
        hashes = np.concatenate([self.words[i] for i in long]) if long else np.zeros(0, np.uint64)
        item, begin = np.repeat(np.array(long, np.int64), sizes), np.repeat(np.cumsum(sizes) - sizes, sizes)
        starts, found = np.arange(len(hashes)), []
        for r in range(REPETITIONS):
            keys, inside = walk_keys(hashes, starts, begin + np.repeat(sizes, sizes), r)
            order = np.flatnonzero(inside)[np.argsort(keys[inside], kind="stable")]
            quick = np.zeros(1 << _FILTER_BITS, bool)
            quick[keys[order] >> np.uint64(64 - _FILTER_BITS)] = True
            found.append((quick, keys[order], item[order], (starts - begin)[order]))
        return found

    @cached_property
    def parts(self) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Parts of the short items by their number of words: sorted keys, and the item and first word of each."""
        rows: dict[int, list[tuple[np.ndarray, int, np.ndarray]]] = {}
        for i, w in enumerate(self.words):
            if 0 < len(w) < WALKED_WORDS:
                count = int(len(w) * EDITED_SHARE) + 1
                size = len(w) // count
                at = np.arange(count) * size
                rows.setdefault(size, []).append((slice_hashes(w, at, at + size), np.full(count, i), at))
        found = {}
        for size, parts in rows.items():
            keys, item, place = map(np.concatenate, zip(*parts))
            order = np.argsort(keys, kind="stable")
            found[size] = keys[order], item[order], place[order]
        return found

    @cached_property
    def short_words(self) -> tuple[np.ndarray, np.ndarray]:
        """The words of the short items, one row each, and their numbers."""
        rows, sizes = np.zeros((len(self.words), WALKED_WORDS - 1), np.uint64), np.zeros(len(self.words), np.int64)
        for i, w in enumerate(self.words):
            if len(w) < WALKED_WORDS:
                rows[i, :len(w)], sizes[i] = w, len(w)
        return rows, sizes

    @cached_property
    def masks(self) -> dict[int, dict[int, int]]:
        return {}

    def edits(self, item: int, hashes: list[int]) -> int:
        """Fewest word edits that turn the item into some run of the given words (bit-parallel dynamic programme)."""
        if item not in self.masks:
            mask = self.masks[item] = {}
            for i, word in enumerate(self.words[item].tolist()):
                mask[word] = mask.get(word, 0) | 1 << i
        mask, size = self.masks[item], len(self.words[item])
        full, top = (1 << size) - 1, 1 << size - 1
        up, down, score = full, 0, size
        best = score
        for word in hashes:
            equal = mask.get(word, 0)
            straight = (((equal & up) + up) ^ up) | equal | down
            right_up, right_down = down | ~(straight | up) & full, up & straight
            score += bool(right_up & top) - bool(right_down & top)
            right_up, right_down = right_up << 1 & full, right_down << 1 & full
            up, down = right_down | ~((equal | down) | right_up) & full, right_up & (equal | down)
            best = min(best, score)
        return best


def short_leaks_in(words: Words, items: Items) -> dict[tuple[int, int], int]:
    """(document, item) with the number of edited words, for each short item found in a block of documents."""
    found: dict[tuple[int, int], int] = {}
    for size, (keys, item, place) in items.parts.items():
        starts = np.arange(max(len(words.hashes) - size + 1, 0))
        runs = slice_hashes(words.hashes, starts, starts + size)
        low = np.searchsorted(keys, runs)
        hits = np.flatnonzero(keys[low.clip(max=len(keys) - 1)] == runs)
        low, many = low[hits], np.searchsorted(keys, runs[hits], "right") - low[hits]
        for some in np.split(np.arange(len(hits)), np.flatnonzero(np.diff(np.cumsum(many) // _PLACES)) + 1):
            rows = np.repeat(low[some] - np.cumsum(many[some]) + many[some], many[some]) + np.arange(many[some].sum())
            at, i = np.repeat(hits[some], many[some]), item[rows]
            document, begin = np.searchsorted(words.first, at, side="right") - 1, at - place[rows]
            for d, i, begin in zip(*(x.tolist() for x in _likely(words, items, document, i, begin))):
                length = len(items.words[i])
                allowed = int(length * EDITED_SHARE)
                if found.get((d, i)) == 0:
                    continue
                near = words.hashes[max(begin - allowed, int(words.first[d])):min(begin + length + allowed, int(words.first[d + 1]))]
                if (edits := items.edits(i, near.tolist())) <= allowed:
                    found[d, i] = min(edits, found.get((d, i), edits))
    return found


def _likely(words: Words, items: Items, document: np.ndarray, item: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """The distinct (document, item, begin) at which enough words of the item lie no further off than edits can move them."""
    rows, sizes = items.short_words
    sizes, first, end = sizes[item], words.first[document], words.first[document + 1]
    allowed, equal = (sizes * EDITED_SHARE).astype(np.int64), np.zeros(len(item), np.int64)
    for word in range(WALKED_WORDS - 1):
        there = np.zeros(len(item), bool)
        for shift in range(-int(allowed.max(initial=0)), int(allowed.max(initial=0)) + 1):
            at = begin + word + shift
            inside = (word < sizes) & (abs(shift) <= allowed) & (at >= first) & (at < end)
            there |= inside & (words.hashes[at.clip(0, len(words.hashes) - 1)] == rows[item, word])
        equal += there
    near = equal >= sizes - allowed
    return np.unique(np.stack([document[near], item[near], begin[near]]), axis=1)


def leaks_in(words: Words, items: Items) -> dict[tuple[int, int], int]:
    """(document, item) with the number of edited words, for each item found in a block of documents."""
    counts = np.diff(words.first)
    offset = np.arange(len(words.hashes)) - np.repeat(words.first[:-1], counts)
    starts = np.flatnonzero(offset % STRIDE == 0)
    document = np.repeat(np.arange(len(counts)), counts)[starts]
    ends, found, tried = words.first[1:][document], short_leaks_in(words, items), set()
    for r, (quick, keys, item, place) in enumerate(items.index):
        walked, inside = walk_keys(words.hashes, starts, ends, r)
        hits = np.flatnonzero(inside & quick[walked >> np.uint64(64 - _FILTER_BITS)])
        low, high = (np.searchsorted(keys, walked[hits], side) for side in ("left", "right"))
        for hit, a, b in zip(hits[low < high].tolist(), low[low < high].tolist(), high[low < high].tolist()):
            d = int(document[hit])
            for i, o in zip(item[a:b].tolist(), place[a:b].tolist()):
                begin = int(starts[hit]) - o
                if (d, i) in found or (d, i, begin) in tried:
                    continue
                tried.add((d, i, begin))
                size = len(items.words[i])
                allowed = int(size * EDITED_SHARE)
                near = words.hashes[max(begin - allowed, int(words.first[d])):min(begin + size + allowed, int(words.first[d + 1]))]
                if (edits := items.edits(i, near.tolist())) <= allowed:
                    found[d, i] = edits
    return found


def find_items(text: Column, items: Items) -> Column:
    """Array of (item_id, edits) for the items that occur in each text."""

    @text_udf("array<struct<item_id: long, edits: int>>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32())]))
        for texts in in_slices(batches):
            rows: list[list[dict]] = [[] for _ in range(len(texts))]
            for at, words in word_blocks(texts, fold_case=True, alphanumeric=True, characters=True):
                for (d, i), edits in leaks_in(words, items).items():
                    rows[at + d].append({"item_id": items.ids[i], "edits": edits})
            yield pa.array(rows, kind)

    return run(text)


def item_blocks(benchmark: DataFrame) -> Iterator[Items]:
    """The benchmark in blocks of bounded size; items without text are left out."""
    ids, texts, size = [], [], 0
    for row in benchmark.where("text is not null").select("item_id", "text").toLocalIterator():
        ids.append(row.item_id)
        texts.append(row.text)
        size += len(row.text)
        if len(ids) == ITEM_BLOCK or size >= ITEM_BLOCK_BYTES:
            yield Items(ids, texts)
            ids, texts, size = [], [], 0
    yield Items(ids, texts)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs (doc_id, item_id, edits) of documents and the items that occur in them."""
    found = None
    for items in item_blocks(benchmark):
        block = docs.select("doc_id", F.explode(find_items(F.col("text"), items)).alias("leak")).select("doc_id", "leak.*")
        found = block if found is None else found.union(block)
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item occurs."""
    for items in item_blocks(benchmark):
        docs = docs.where(F.size(find_items(F.coalesce("text", F.lit("")), items)) == 0)
    return docs


def document_benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items of ``benchmark`` that occur in ``documents``."""
    return benchmark_leaks(*(spark.read.parquet(f"{source_dir}/{t}.parquet") for t in ("documents", "benchmark")))
