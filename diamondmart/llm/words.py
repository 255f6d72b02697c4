"""Words and their 64-bit hashes for a whole Arrow batch of texts at once.

A word is a run of bytes other than space and the five ASCII control blanks
(tab to carriage return).  Hashes are sums of random byte values times powers
of an odd base, so the hash of any slice follows from two prefix sums; no
Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 19
SLICE_ROWS = 500
#: Bytes that go to a Python worker at once; texts are long, so a row count alone would not bound them.
BATCH_BYTES = 8 << 20
_BASE = 0x9E3779B97F4A7C15
_RANDOM = np.random.Generator(np.random.PCG64(20_11))
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]
_IS_BLANK = np.zeros(256, dtype=bool)
_IS_BLANK[[32, 9, 10, 11, 12, 13]] = True
_NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_powers: dict[int, np.ndarray] = {}


@dataclass
class Words:
    """Words of consecutive documents: word i lies at data[starts[i]:ends[i]], document d has words first[d]:first[d + 1]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(32)
    return x


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the base and of its inverse modulo 2**64."""
    if len(_powers.get(1, ())) <= n:
        size = max(n + 1, BLOCK_BYTES)
        for sign, base in ((1, _BASE), (-1, pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[sign] = np.multiply.accumulate(steps)
    return _powers[1], _powers[-1]


def slice_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of values[start:end] for every slice; equal slices have equal hashes wherever they lie."""
    up, down = powers(len(values))
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the offsets of each; nulls count as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def blocks(offsets: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole documents of about ``size`` bytes each, so that work arrays stay small."""
    at, n = 0, len(offsets) - 1
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
        yield at, to
        at = to


def unspaced(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the characters of scripts without blanks begin and end: Thai to Tibetan, Burmese, Khmer, kana and Han."""
    lead = np.flatnonzero(data >= 0xE0)
    first, second = data[lead], data[np.minimum(lead + 1, max(len(data) - 1, 0))]
    three = ((first == 0xE0) & (second >= 0xB8) | (first == 0xE1) & np.isin(second, (0x80, 0x81, 0x9E, 0x9F))
             | (first >= 0xE3) & (first <= 0xE9) | (first == 0xEF) & (second >= 0xA4) & (second <= 0xAB))
    four = (first == 0xF0) & (second >= 0xA0)
    return lead[three | four], (lead + 3 + four)[three | four]


def words_of(data: np.ndarray, offsets: np.ndarray, fold_case: bool = False, alphanumeric: bool = False, characters: bool = False) -> Words:
    """Split consecutive documents into words.

    ``fold_case`` hashes A-Z like a-z; ``alphanumeric`` ends words at ASCII punctuation too;
    ``characters`` takes each character of a script without blanks as a word.
    """
    solid = ~(_NOT_ALPHANUMERIC if alphanumeric else _IS_BLANK)[data]
    begins, finishes = solid.copy(), solid.copy()
    if len(data):
        begins[1:] &= ~solid[:-1]
        finishes[:-1] &= ~solid[1:]
        edges = offsets[:-1][offsets[:-1] < offsets[1:]]
        begins[edges] = solid[edges]
        lasts = offsets[1:][offsets[:-1] < offsets[1:]] - 1
        finishes[lasts] = solid[lasts]
    if characters:
        from_, to = unspaced(data)
        begins[from_] = finishes[to - 1] = True
        before, after = from_[from_ > 0] - 1, to[to < len(data)]
        finishes[before], begins[after] = solid[before], solid[after]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    values = (_FOLDED_VALUES if fold_case else _BYTE_VALUES)[data]
    return Words(data, starts, ends, slice_hashes(values, starts, ends), np.searchsorted(starts, offsets))


def word_blocks(texts: pa.Array, fold_case: bool = False, alphanumeric: bool = False, characters: bool = False) -> Iterator[tuple[int, Words]]:
    """Words of a batch in blocks of documents, each with the index of its first document."""
    data, offsets = text_buffer(texts)
    for at, to in blocks(offsets):
        lo, hi = offsets[at], offsets[to]
        yield at, words_of(data[lo:hi], offsets[at:to + 1] - lo, fold_case, alphanumeric, characters)


def in_slices(batches: Iterator) -> Iterator:
    """The rows of Arrow arrays, or of tuples of them, a few at a time, so that results stay small in memory."""
    for batch in batches:
        many = isinstance(batch, tuple)
        for at in range(0, len(batch[0] if many else batch), SLICE_ROWS):
            yield tuple(a.slice(at, SLICE_ROWS) for a in batch) if many else batch.slice(at, SLICE_ROWS)


def bound_batches() -> None:
    """Let the session send texts to Python in batches of bounded size."""
    SparkSession.active().conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def text_udf(returns: str) -> Callable:
    """An Arrow UDF over long texts."""
    bound_batches()
    return F.arrow_udf(returns)
