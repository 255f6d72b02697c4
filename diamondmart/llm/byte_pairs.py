"""Byte-pair encoding with an automaton over tokens, and decoding by arc labels.

The merge list of a byte-level vocabulary is compiled, merge by merge, into a
deterministic automaton whose states are the last token read.  The gadget of a
merge ``(u, v) -> w`` takes the arc ``v`` away from the state after ``u`` and
adds an arc ``w``: it may be taken wherever ``u`` could, and leads where ``v``
led.  A token sequence is the encoding of a word exactly when the automaton
accepts it.  Arcs that a gadget copies are not stored again: the table keeps the
gadgets in order, and an arc is looked up by following them backwards, once per
pair of tokens and then from the table.

Null texts encode like empty ones, to no tokens.  Ids outside the vocabulary
decode to nothing; bytes that are not UTF-8 decode to replacement characters.
"""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from diamondmart.llm.words import in_slices, text_udf

TOKENIZER_FILE = "byte_bpe_50k.json"
TEXT_BLOCK = 1 << 20
CACHED_ARCS = 200_000
CACHED_WORDS = 250_000

_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_WORD_END = regex.compile(r"(?<=\S)(?=\s)")


def spelled_tokens(spec: dict) -> dict[int, bytes]:
    """The bytes that each id stands for, special tokens included."""
    letters = byte_letters()
    plain = {i: bytes(letters[c] for c in token) for token, i in spec["model"]["vocab"].items()}
    return plain | {t["id"]: t["content"].encode() for t in spec["added_tokens"]}


def byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TokenAutomaton:
    """Merges compiled to gadgets, with a table of the arcs looked up so far."""

    def __init__(self, specification: str):
        spec = json.loads(specification)
        letters = byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        vocabulary = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        marks = sorted(self.special, key=len, reverse=True)
        self.border = regex.compile("(" + "|".join(map(regex.escape, marks)) + ")" if marks else "(?!)")
        # Symbols number the tokens in the order in which gadgets made them; bytes come first.
        self.symbols: dict[bytes, int] = {bytes([b]): b for b in range(256)}
        self.halves: list[tuple[int, int]] = [(b, b) for b in range(256)]
        self.removed: dict[tuple[int, int], int] = {}
        for merge in spec["model"]["merges"]:
            left, right = map(as_bytes, merge.split(" ") if isinstance(merge, str) else merge)
            self._add_gadget(left, right)
        of_byte = {b: c for c, b in letters.items()}
        self.ids = [vocabulary["".join(of_byte[b] for b in token)] for token in self.symbols]
        self.arcs: dict[int, bool] = {}
        self._add_spellings()

    def _add_gadget(self, left: bytes, right: bytes) -> None:
        made = len(self.halves)
        u, v = self.symbols[left], self.symbols[right]
        self.removed[u, v] = made
        self.symbols.setdefault(left + right, made)
        self.halves.append((u, v))

    def has_arc(self, state: int, token: int) -> bool:
        """Whether ``token`` may follow ``state``: no gadget took the arc away, or one that it was copied from."""
        found = self.arcs.get(state << 20 | token)
        if found is None:
            if len(self.arcs) >= CACHED_ARCS:
                self.arcs.clear()
            found = self.arcs[state << 20 | token] = self._follow(state, token)
        return found

    def _follow(self, u: int, v: int) -> bool:
        """Go back from the newest gadget; an arc of a merged token is that of the half that touches the border."""
        before = len(self.halves)
        while True:
            if self.removed.get((u, v), before) < before:
                return False
            if u < 256 and v < 256:
                return True
            if u > v or v < 256:
                # The state after u was copied from that after its right half, as it was when u was made.
                before, u = min(before, u), self.halves[u][1]
            else:
                # The arc v was copied from that of its left half, with v's own gadget already applied.
                before, v = min(before, v + 1), self.halves[v][0]

    def _add_spellings(self) -> None:
        """Byte transitions that spell the tokens, and for each token the next shorter one that starts it."""
        self.spelling: dict = {}
        self.shorter = [-1] * len(self.halves)
        self.sizes = [1] * len(self.halves)
        for token, symbol in sorted(self.symbols.items(), key=lambda x: len(x[0])):
            node, starts = self.spelling, -1
            for byte in token:
                starts = node.get(-1, starts)
                node = node.setdefault(byte, {})
            node[-1], self.shorter[symbol], self.sizes[symbol] = symbol, starts, len(token)

    def _longest(self, word: bytes, at: int) -> int:
        node, found = self.spelling, -1
        for byte in word[at:]:
            node = node.get(byte)
            if node is None:
                break
            found = node.get(-1, found)
        return found

    def encode_word(self, word: bytes) -> list[int]:
        """The one accepted path that spells ``word``: longest arcs first, stepping back from dead ends."""
        whole = self.symbols.get(word)
        if whole is not None:
            return [self.ids[whole]]
        arcs, shorter, sizes = self.arcs, self.shorter, self.sizes
        size, path, at, dead, state = len(word), [], 0, set(), -1
        token = self._longest(word, 0)
        while True:
            while token >= 0:
                if at + sizes[token] not in dead:
                    allowed = state < 0 or arcs.get(state << 20 | token)
                    if allowed or allowed is None and self.has_arc(state, token):
                        break
                token = shorter[token]
            if token >= 0:
                path.append(token)
                at += sizes[token]
                if at == size:
                    return [self.ids[t] for t in path]
                state, token = token, self._longest(word, at)
            else:
                dead.add(at)
                last = path.pop()
                at -= sizes[last]
                state, token = path[-1] if path else -1, shorter[last]


class EncodedWords(dict):
    """Words encoded so far, as little-endian 32-bit ids."""

    def __init__(self, automaton: TokenAutomaton):
        super().__init__()
        self.automaton = automaton

    def __missing__(self, word: str) -> bytes:
        ids = self.automaton.encode_word(word.encode())
        packed = struct.pack(f"<{len(ids)}i", *ids)
        if len(self) < CACHED_WORDS:
            self[word] = packed
        return packed


@lru_cache(maxsize=1)
def _encoder(specification: str) -> EncodedWords:
    """One automaton and its encoded words per Python worker, kept from task to task."""
    return EncodedWords(TokenAutomaton(specification))


def text_blocks(text: str, size: int = TEXT_BLOCK) -> Iterator[str]:
    """Cut a long text between a word and the blank after it, where no token can cross."""
    at = 0
    while len(text) - at > size and (cut := _WORD_END.search(text, at + size)):
        yield text[at:cut.start()]
        at = cut.start()
    yield text[at:]


def encode_text(text: str, words: EncodedWords) -> bytes:
    """Packed ids of one text; special tokens in it become their own ids."""
    special, packed = words.automaton.special, []
    for part in words.automaton.border.split(text):
        if part in special:
            packed.append(struct.pack("<i", special[part]))
        elif part:
            for block in text_blocks(part):
                packed.extend(map(words.__getitem__, _WORDS.findall(block)))
    return b"".join(packed)


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer file's text; by default the byte-level vocabulary in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def _encoded(texts: pa.Array, words: EncodedWords) -> pa.ListArray:
    packed = [encode_text(t.as_py() or "", words) for t in texts]
    ends = np.cumsum([0, *map(len, packed)], dtype=np.int64) // 4
    return pa.ListArray.from_arrays(ends.astype(np.int32), np.frombuffer(b"".join(packed), "<i4"))


@lru_cache(maxsize=1)
def _spellings(specification: str) -> list[bytes]:
    """The bytes of each id, and nothing for the number after the last."""
    labels = spelled_tokens(json.loads(specification))
    return [labels.get(i, b"") for i in range(max(labels) + 2)]


def _decoded(lists: pa.ListArray, spelled: list[bytes]) -> pa.Array:
    values = lists.flatten().to_numpy(zero_copy_only=False)
    known = np.where((values >= 0) & (values < len(spelled)), values, len(spelled) - 1)
    ends = np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0))]).tolist()
    return pa.array([b"".join(map(spelled.__getitem__, known[a:b].tolist())).decode("utf-8", "replace") for a, b in zip(ends, ends[1:])], pa.string())


def encode(text: Column, specification: str) -> Column:
    """Token ids (array<int>) of a text column."""

    @text_udf("array<int>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = _encoder(specification)
        for texts in in_slices(batches):
            yield _encoded(texts, words)

    return run(text)


def decode(ids: Column, specification: str) -> Column:
    """Text of a column of token ids, special tokens included."""

    @text_udf("string")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in in_slices(batches):
            yield _decoded(lists, _spellings(specification))

    return run(ids)


def round_trip(text: Column, specification: str) -> Column:
    """Token ids of a text column, and the text decoded from them, in one pass through one Python worker for each task."""

    @text_udf("ids array<int>, decoded string")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = _encoder(specification)
        for texts in in_slices(batches):
            ids = _encoded(texts, words)
            yield pa.StructArray.from_arrays([ids, _decoded(ids, _spellings(specification))], names=["ids", "decoded"])

    return run(text)


def token_digests(docs: DataFrame, specification: str) -> DataFrame:
    """Per document the number of tokens, and SHA-256 digests of its ids and of the text decoded from them."""
    both = docs.select("doc_id", round_trip(F.col("text"), specification).alias("both")).select("doc_id", "both.*")
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def documents_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode and decode every document of ``documents`` with the byte-level vocabulary."""
    return token_digests(spark.read.parquet(f"{source_dir}/documents.parquet"), read_tokenizer())
