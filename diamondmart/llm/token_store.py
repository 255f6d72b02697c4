"""Token ids of a corpus in compact shards that open at any document.

Documents lie in ascending doc_id order, each closed by an end id.  A shard is a
block of documents whose ids are compressed by pair replacement: frequent pairs
of neighbouring symbols become new symbols, round after round, and the rules with
their expansion lengths are stored beside the rest.  No pair spans two
documents, so a document is read by expanding its own symbols only.

Rows of the stored Parquet table, one per shard:
``part``, ``shard``      position of the shard in the corpus
``n_tokens``             ids in the shard, end ids included
``doc_ids``              documents in order
``symbol_ends``          where the symbols of each document end
``base``                 first symbol that is a rule; smaller ones are token ids
``rules``                pairs of 32-bit symbols, rule i making symbol base + i
``lengths``              32-bit number of ids that each rule expands to
``symbols``              the compressed sequence, 32-bit little-endian like all numbers here

Null texts are empty, as are texts without any token: such documents hold the end id alone.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from tokenizers import Tokenizer, pre_tokenizers

from diamondmart.llm.words import bound_batches
from diamondmart.session import new_work_dir

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
SHARD_TOKENS = 1 << 20
LEAST_REPEATS = 8
CACHED_WORDS = 300_000
_BUCKET_BITS = 20
PIECES_AT_ONCE = 64
#: Words of ASCII, Latin letters and typographic marks: normalization leaves them as they are, but for their case.
_COMMON = re.compile("[!-~\u00a1-\u012f\u0131-\u017f\u2010-\u2027]+").fullmatch
_SCHEMA = ("part int, shard int, n_tokens long, doc_ids array<long>, symbol_ends array<int>, "
           "base int, rules binary, lengths binary, symbols binary")


class _EncodedWords(dict):
    """Packed ids of words without blanks; no token of this vocabulary kind spans a blank.

    Words of common letters and marks are cut where the tokenizer cuts them, in lower case, so that each piece is encoded
    once for all the words that hold it.
    """

    def __init__(self, specification: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(specification)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # Pieces are normalized and cut already, so only the blanks between them are left to find.
        self.of_pieces = Tokenizer.from_str(specification)
        self.of_pieces.no_truncation()
        self.of_pieces.no_padding()
        self.of_pieces.normalizer = None
        self.of_pieces.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        spec = json.loads(specification)
        self.cut = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] + "|\n").findall
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in spec["added_tokens"]) or "(?!)").search
        vocabulary, suffix = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.pieces: dict[str, bytes] = {"\n": b""}

    def _encode_pieces(self, pieces: list[str]) -> None:
        """Encode pieces many at a time; each ends with the one token that closes a word."""
        lines = [" ".join(pieces[at:at + PIECES_AT_ONCE]) for at in range(0, len(pieces), PIECES_AT_ONCE)]
        found = self.of_pieces.encode_batch_fast(lines, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(f.ids for f in found), "<u4")
        self.pieces.update(zip(pieces, _cut_bytes(ids.tobytes(), np.flatnonzero(self.closes[ids]) + 1), strict=True))

    def learn(self, words: list[str]) -> None:
        """Encode the words not met before; full tables first drop what came last, since frequent words are met early."""
        for table in (self, self.pieces):
            for last in list(islice(table, CACHED_WORDS, None)) if len(table) > 1.5 * CACHED_WORDS else ():
                del table[last]
        new = [w for w in words if w not in self]
        plain = [w for w in new if _COMMON(w)]
        if self.special("\n".join(plain)):
            plain = [w for w in plain if not self.special(w)]
        cut = self.cut("".join(f"{w}\n" for w in plain).lower())
        self._encode_pieces(list(set(cut).difference(self.pieces)))
        packed = list(map(self.pieces.__getitem__, cut))
        ends = np.cumsum(np.fromiter(map(len, packed), np.int64, len(packed)))[np.fromiter(map("\n".__eq__, cut), bool, len(cut))]
        self.update(zip(plain, _cut_bytes(b"".join(packed), ends // 4), strict=True))
        rare = [w for w in new if w not in self]
        found = self.tokenizer.encode_batch_fast(rare, add_special_tokens=False)
        self.update((word, array("I", f.ids).tobytes()) for word, f in zip(rare, found))


def _cut_bytes(packed: bytes, ends: np.ndarray) -> Iterator[bytes]:
    """Packed 32-bit ids cut after the given numbers of ids."""
    ends = (ends * 4).tolist()
    return (packed[a:b] for a, b in zip([0, *ends], ends))


@lru_cache(maxsize=1)
def _encoder(specification: str) -> _EncodedWords:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _EncodedWords(specification)


def encode_texts(texts: pa.Array, specification: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row, each text with the end id after it, and how many ids each has."""
    encoded = _encoder(specification)
    split = pc.ascii_split_whitespace(texts.fill_null(""))
    found = split.flatten().dictionary_encode()
    words = found.dictionary.to_numpy(zero_copy_only=False).tolist()
    encoded.learn(words)
    packed = [*map(encoded.__getitem__, words), np.array([END_ID], "<u4").tobytes()]
    known = np.frombuffer(b"".join(packed), "<u4")
    sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
    starts = np.cumsum(sizes) - sizes
    # The end id is one more word after the last of each text.
    borders = np.cumsum(split.value_lengths().to_numpy(zero_copy_only=False))
    sequence = np.insert(found.indices.to_numpy(zero_copy_only=False), borders, len(words))
    counts = sizes[sequence]
    ends = np.cumsum(counts)
    ids = known[np.repeat(starts[sequence] - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)]
    text_ends = ends[borders + np.arange(len(borders))]
    return ids, np.diff(text_ends, prepend=0)


def _distinct(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct numbers in order, which of them stands at each place, and how often each occurs.

    Numbers are sorted with their places in the low bits, which is much faster than sorting places by number.
    """
    bits = len(numbers).bit_length()
    if int(numbers.max(initial=0)).bit_length() + bits > 64:
        return np.unique(numbers, return_inverse=True, return_counts=True)
    ordered = np.sort(numbers << np.uint64(bits) | np.arange(len(numbers), dtype=np.uint64))
    places = (ordered & np.uint64((1 << bits) - 1)).astype(np.int64)
    ordered >>= np.uint64(bits)
    first = np.ones(len(ordered), bool)
    first[1:] = ordered[1:] != ordered[:-1]
    which = np.empty(len(ordered), np.int64)
    which[places] = np.cumsum(first) - 1
    starts = np.flatnonzero(first)
    return ordered[starts], which, np.diff(starts, append=len(ordered))


def compress(ids: np.ndarray, border: int = END_ID) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """Replace frequent pairs by new symbols: (first new symbol, rules, their lengths, remaining symbols).

    Each round replaces all pairs that have ``LEAST_REPEATS`` places, from the left where they overlap, until there are none.
    What it leaves of such a pair has lost a symbol to a neighbour, so old pairs can't become frequent again and the next
    round counts only the pairs beside a replacement.  Pairs with ``border`` are left alone.
    """
    base = int(ids.max(initial=border)) + 1
    symbols, rules = ids.astype(np.uint32), []
    lengths = np.ones(base, np.int64)
    at = np.arange(max(len(ids) - 1, 0))
    while True:
        at = at[(symbols[at] != border) & (symbols[at + 1] != border)]
        # Hashes of pairs are counted first; most pairs are rare and end here, before the exact count.
        bucket = (symbols[at] * np.uint32(0x9E3779B1) ^ symbols[at + 1] * np.uint32(0x85EBCA77)) >> np.uint32(32 - _BUCKET_BITS)
        at = at[np.bincount(bucket, minlength=1 << _BUCKET_BITS)[bucket] >= LEAST_REPEATS]
        width = np.uint64(base + len(rules))
        pairs, pair_of, repeats = _distinct(symbols[at] * width + symbols[at + 1])
        frequent = repeats >= LEAST_REPEATS
        if not frequent.any():
            break
        name = np.cumsum(frequent) - 1 + base + len(rules)
        chosen = frequent[pair_of]
        at, made = at[chosen], name[pair_of[chosen]]
        # In a run of overlapping pairs every second one is replaced.
        fresh = np.diff(at, prepend=-2) != 1
        run_start = np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))
        alternate = (np.arange(len(at)) - run_start) % 2 == 0
        at, made = at[alternate], made[alternate]
        symbols[at] = made
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols = symbols[keep]
        at -= np.arange(len(at))
        beside = np.zeros(len(symbols) + 1, bool)
        beside[at] = beside[at - 1] = True
        at = np.flatnonzero(beside[:-2])
        new = np.stack(np.divmod(pairs[frequent], width), axis=1).astype(np.int64)
        rules.extend(new.tolist())
        lengths = np.concatenate([lengths, lengths[new].sum(axis=1)])
    return base, np.array(rules, "<u4").reshape(-1, 2), lengths[base:].astype("<u4"), symbols.astype("<u4")


def expand(symbols: np.ndarray, base: int, rules: np.ndarray) -> np.ndarray:
    """The ids that a run of symbols stands for."""
    while len(symbols) and symbols.max() >= base:
        ruled = symbols >= base
        places = np.cumsum(ruled + 1) - ruled - 1
        wider = np.empty(len(symbols) + int(ruled.sum()), np.uint32)
        wider[places] = symbols
        wider[places[ruled]], wider[places[ruled] + 1] = rules[symbols[ruled] - base].T
        symbols = wider
    return symbols


def _shard(part: int, number: int, doc_ids: list[int], packed: list[np.ndarray]) -> tuple:
    ids = np.concatenate(packed)
    base, rules, lengths, symbols = compress(ids)
    ends = np.flatnonzero(symbols == END_ID) + 1
    sizes = np.array([len(p) for p in packed])
    if len(ends) != len(packed):
        # The end id is also an ordinary token here: find the documents by their lengths.
        expanded = np.cumsum(np.concatenate([np.ones(base, np.int64), lengths])[symbols])
        ends = np.searchsorted(expanded, np.cumsum(sizes)) + 1
    return part, number, int(sizes.sum()), doc_ids, ends.astype(np.int32), base, rules.tobytes(), lengths.tobytes(), symbols.tobytes()


def write_tokens(docs: DataFrame, specification: str, path: str) -> None:
    """Encode ``docs`` (doc_id, text) and store the ids in doc_id order at ``path``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            doc_ids, packed, size, number = [], [], 0, 0
            for batch in batches:
                part = batch.column("part")[0].as_py() if batch.num_rows else 0
                ids, sizes = encode_texts(batch.column("text"), specification)
                ends = np.cumsum(sizes).tolist()
                for doc_id, a, b in zip(batch.column("doc_id").to_pylist(), [0, *ends], ends):
                    doc_ids.append(doc_id)
                    packed.append(ids[a:b])
                    size += b - a
                    if size >= SHARD_TOKENS:
                        yield _shard(part, number, doc_ids, packed)
                        doc_ids, packed, size, number = [], [], 0, number + 1
            if doc_ids:
                yield _shard(part, number, doc_ids, packed)

        kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.int32(), *[pa.binary()] * 3]
        names = [field.split()[0] for field in _SCHEMA.split(", ")]
        for row in rows():
            yield pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip(row, kinds)], names=names)

    bound_batches()
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.withColumn("part", F.spark_partition_id()).mapInArrow(run, _SCHEMA).write.parquet(path)


def read_documents(shard: dict) -> Iterator[np.ndarray]:
    """The ids of each document of a stored shard, end id included."""
    rules = np.frombuffer(shard["rules"], "<u4").reshape(-1, 2)
    lengths, symbols = (np.frombuffer(shard[c], "<u4") for c in ("lengths", "symbols"))
    ids = expand(symbols, shard["base"], rules)
    sizes = np.concatenate([np.ones(shard["base"], np.int64), lengths])[symbols]
    ends = np.cumsum(sizes)[np.array(shard["symbol_ends"]) - 1]
    return (ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist()))


def read_document(shard: dict, doc_id: int) -> np.ndarray:
    """The ids of one document, without expanding the others."""
    at = shard["doc_ids"].index(doc_id)
    a, b = (shard["symbol_ends"][at - 1] if at else 0), shard["symbol_ends"][at]
    rules = np.frombuffer(shard["rules"], "<u4").reshape(-1, 2)
    return expand(np.frombuffer(shard["symbols"], "<u4")[a:b], shard["base"], rules)


def stored_documents(spark: SparkSession, path: str) -> DataFrame:
    """Per stored document: doc_id, start (ids before it in the corpus), n_tokens and the CRC-32 of its packed ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in (row for at in range(batch.num_rows) for row in batch.slice(at, 1).to_pylist()):
                found = [(len(ids), zlib.crc32(ids.tobytes())) for ids in read_documents(shard)]
                sizes = np.array([n for n, _ in found], np.int64)
                n = len(found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, shard["part"]), pa.int32()), pa.array(np.full(n, shard["shard"]), pa.int32()),
                     pa.array(shard["doc_ids"], pa.int64()), pa.array(np.cumsum(sizes) - sizes), pa.array(sizes),
                     pa.array([c for _, c in found], pa.int64())],
                    names=["part", "shard", "doc_id", "inside", "n_tokens", "ids_crc32"])

    shards = spark.read.parquet(path)
    docs = shards.mapInArrow(run, "part int, shard int, doc_id long, inside long, n_tokens long, ids_crc32 long")
    # The number of shards is that of the stored blocks; parts are added up first, then shards within each part.
    sizes = shards.select("part", "shard", "n_tokens")
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before_part"))
    before = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("shard")) - F.col("n_tokens")
    places = sizes.select("part", "shard", before.alias("before_shard")).join(parts, "part")
    return docs.join(places, ["part", "shard"]).select(
        "doc_id", (F.col("before_part") + F.col("before_shard") + F.col("inside")).cast(LongType()).alias("start"), "n_tokens", "ids_crc32")


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer file's text; by default the word-level vocabulary in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def stored_token_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the token ids of ``documents`` in the shared folder and report on them as read back."""
    path = f"{new_work_dir(spark, 'token-store')}/shards"
    write_tokens(spark.read.parquet(f"{source_dir}/documents.parquet"), read_tokenizer(), path)
    return stored_documents(spark, path)
