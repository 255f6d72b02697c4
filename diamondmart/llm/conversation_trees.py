"""Chat conversations as prefix trees in which shared turns are written once.

A turn is written as ``<turn ROLE>TEXT</turn>`` and a line feed.  Inside roles and texts a
backslash becomes ``\\\\``, ``<`` becomes ``\\l`` and ``>`` becomes ``\\g``, so no text can
imitate a mark and every text can be read back.

Conversations are sorted by their turns over the whole cluster, which brings
those with the same beginning side by side, and go into packs of bounded size.  A pack holds a text
with each distinct turn once, depth first, and for each turn its place in the text, the
position id of its first character (its distance from the start of the conversation) and
the stretches of its ancestors, the only earlier text it may attend to.  Characters are
counted as code points.  A beginning that is shared by more conversations than a pack holds is
repeated in the next pack.

Null texts and roles count as empty.  Rows with equal conv_id and turn all stay, ordered by role and text.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import chain
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diamondmart.session import new_work_dir

PACK_CHARS, PACK_CONVERSATIONS = 1 << 20, 10_000
LEARNED_ROLE = "assistant"
_ESCAPES = {"\\": "\\\\", "<": "\\l", ">": "\\g"}
_PLAIN = {v: k for k, v in _ESCAPES.items()}
_TURN = re.compile(r"<turn ([^<>]*)>([^<>]*)</turn>\n")
_STRETCH = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_TURNS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("position", pa.int32()),
                             ("learned", _STRETCH), ("ancestors", pa.list_(_STRETCH))]))
_MEMBERS = pa.list_(pa.struct([("conv_id", pa.int64()), ("turn", pa.int32())]))
PACKS = ("text string, turns array<struct<start: int, end: int, position: int, learned: struct<start: int, end: int>, "
         "ancestors: array<struct<start: int, end: int>>>>, conversations array<struct<conv_id: long, turn: int>>")


def escape(text: str) -> str:
    return re.sub(r"[\\<>]", lambda m: _ESCAPES[m[0]], text)


def unescape(text: str) -> str:
    return re.sub(r"\\[\\lg]", lambda m: _PLAIN[m[0]], text)


class _Pack:
    """A prefix tree under construction; conversations come in sorted order."""

    def __init__(self):
        self.parts: list[str] = []
        self.size = 0
        self.turns: list[dict] = []
        self.conversations: list[dict] = []
        self.path: list[tuple[tuple[str, str], int]] = []

    def add(self, conv_id: int, turns: list[tuple[str, str]]) -> None:
        shared = 0
        while shared < min(len(turns), len(self.path)) and self.path[shared][0] == turns[shared]:
            shared += 1
        del self.path[shared:]
        for role, text in turns[shared:]:
            head, body = f"<turn {escape(role)}>", escape(text)
            ancestors = self._through(self.path[-1][1]) if self.path else []
            start, written = self.size, f"{head}{body}</turn>\n"
            begin = start + len(head)
            self.parts.append(written)
            self.size += len(written)
            self.path.append(((role, text), len(self.turns)))
            self.turns.append({
                "start": start, "end": self.size, "position": sum(a["end"] - a["start"] for a in ancestors),
                "learned": {"start": begin, "end": begin + len(body)} if role == LEARNED_ROLE else None, "ancestors": ancestors})
        self.conversations.append({"conv_id": conv_id, "turn": self.path[-1][1]})

    def _through(self, turn: int) -> list[dict]:
        """The stretches of a turn and its ancestors; those that adjoin are one, so a long chat has few."""
        *before, last = [*self.turns[turn]["ancestors"], {k: self.turns[turn][k] for k in ("start", "end")}]
        if before and before[-1]["end"] == last["start"]:
            last = {"start": before.pop()["start"], "end": last["end"]}
        return [*before, last]

    def row(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(["".join(self.parts)]), pa.array([self.turns], _TURNS), pa.array([self.conversations], _MEMBERS)],
            names=["text", "turns", "conversations"])


def pack_conversations(conversations: DataFrame) -> DataFrame:
    """Packs (see the module's text) of rows conv_id, turn, role, text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = _Pack()
        for batch in batches:
            for conv_id, turns in zip(batch.column("conv_id"), batch.column("turns")):
                pack.add(conv_id.as_py(), [(t["role"], t["text"]) for t in turns.as_py()])
                if pack.size >= PACK_CHARS or len(pack.conversations) >= PACK_CONVERSATIONS:
                    yield pack.row()
                    pack = _Pack()
        if pack.conversations:
            yield pack.row()

    rows = conversations.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    keyed = whole.withColumn("path", F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"])))
    ordered = keyed.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    return ordered.select("conv_id", "turns").mapInArrow(run, PACKS)


def read_conversation(text: str, turn: dict) -> tuple[list[tuple[str, str]], int]:
    """Turns (role, text) that end with the given one, and the number of characters that they take in the pack."""
    formatted = "".join(text[s["start"]:s["end"]] for s in (*turn["ancestors"], turn))
    return [(unescape(m[1]), unescape(m[2])) for m in _TURN.finditer(formatted)], len(formatted)


def conversation_digests(packs: DataFrame) -> DataFrame:
    """Per packed conversation: its turns, its learned text and its formatted length, as read from the pack."""

    def digests(text: str, turns: list[dict], at: int) -> tuple:
        found, size = read_conversation(text, turns[at])
        begin = itemgetter("start")
        path = chain(*(turns[bisect_left(turns, s["start"], key=begin):bisect_left(turns, s["end"], key=begin)]
                       for s in (*turns[at]["ancestors"], turns[at])))
        learned = "".join(unescape(text[t["learned"]["start"]:t["learned"]["end"]]) for t in path if t["learned"])
        spoken = "".join(f"{role}\n{said}\n" for role, said in found)
        return len(found), hashlib.sha256(spoken.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest(), size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
        for batch in batches:
            for at in range(batch.num_rows):
                pack = batch.slice(at, 1).to_pylist()[0]
                known = {t: digests(pack["text"], pack["turns"], t) for t in {c["turn"] for c in pack["conversations"]}}
                rows = [(c["conv_id"], *known[c["turn"]]) for c in pack["conversations"]]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    names = [field.split()[0] for field in schema.split(", ")]
    return packs.mapInArrow(run, schema)


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Write the packs of all conversations to the shared folder and report on them as read back."""
    path = f"{new_work_dir(conversations.sparkSession, 'conversation-trees')}/packs"
    pack_conversations(conversations).write.parquet(path)
    return conversation_digests(conversations.sparkSession.read.parquet(path))
