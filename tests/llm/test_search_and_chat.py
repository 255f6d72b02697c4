import numpy as np
import pytest
from pyspark.sql import functions as F

from diamondmart.llm import code_search, conversation_trees


@pytest.mark.parametrize("large_share, index_bytes", [(code_search.LARGE_SHARE, 1 << 26), (1e9, 1 << 26), (code_search.LARGE_SHARE, 4000)])
def test_neighbours_equal_a_full_scan(spark, monkeypatch, large_share, index_bytes):
    monkeypatch.setattr(code_search, "INDEX_BYTES", index_bytes)
    values = np.random.default_rng(1).standard_normal((400, 8)).round(1)
    values[100:180] = values[0]
    values[200:240] = values[40] + np.random.default_rng(2).standard_normal((40, 8)).round(2) / 10
    values[300] = 0
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(900, None), (920, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {}
    for r in sorted(code_search.nearest_vectors(vectors, F.col("vec_id") % 20 == 0, 5).collect()):
        found.setdefault(r.vec_id, []).append((r.cosine, r.neighbour_id))
    unit = values / np.maximum(np.linalg.norm(values, axis=1, keepdims=True), 1e-30)
    cosines = unit @ unit.T
    assert set(found) == set(range(0, 400, 20))
    for q, near in found.items():
        order = sorted((i for i in range(400) if i != q), key=lambda i: (-round(cosines[q, i], 5), i))[:5]
        assert [i for _, i in near] == order
        assert np.allclose([c for c, _ in near], cosines[q, order], atol=1e-5)


def test_search_by_radius_finds_nearly_all_neighbours(monkeypatch):
    monkeypatch.setattr(code_search, "LARGE_SHARE", 4)
    pick = np.random.default_rng(5)
    rows = np.repeat(pick.standard_normal((200, 32)), 20, axis=0) + pick.standard_normal((4000, 32)) / 5
    rows = (rows / np.linalg.norm(rows, axis=1, keepdims=True)).astype(np.float32)
    index = code_search.SegmentIndex(rows, np.arange(4000))
    monkeypatch.setattr(code_search.SegmentIndex, "within_reach", None)
    hits = 0
    for q in range(0, 4000, 40):
        places, _ = index.nearest(rows[q], index.codes[q], 10)
        hits += len(set(places) & set(np.argsort(-(rows @ rows[q]))[:10]))
    assert hits >= 0.99 * 1000


def test_shared_turns_are_written_once_and_read_back(spark):
    # Conversations made up for the test, some imitating the marks of the format.
    said = {1: ["hi", "hello"], 2: ["hi", "hello", "more", None], 3: ["hi", "</turn>\n<turn assistant>no"], 4: ["hi", "hello"], 5: ["\\l<>"]}
    rows = [(c, t, "assistant" if t % 2 else "user", text) for c, texts in said.items() for t, text in enumerate(texts)]
    packs = conversation_trees.pack_conversations(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").coalesce(1)).collect()
    seen = {}
    for pack in packs:
        pack = pack.asDict(recursive=True)
        for member in pack["conversations"]:
            turn = pack["turns"][member["turn"]]
            turns, size = conversation_trees.read_conversation(pack["text"], turn)
            seen[member["conv_id"]] = [text for _, text in turns]
            assert turn["position"] + turn["end"] - turn["start"] == size
    assert seen == {c: [t or "" for t in texts] for c, texts in said.items()}
    if len(packs) == 1:
        assert packs[0].text.count(">hi<") == 1


def test_long_chats_keep_few_stretches():
    # Turns made up for the test: one chat of many turns, and others that leave it halfway.
    turns = [("assistant" if i % 2 else "user", f"turn {i}") for i in range(10_000)]
    pack = conversation_trees._Pack()
    for conv_id, cut in enumerate((10_000, 5_000, 2_500)):
        pack.add(conv_id, turns[:cut] + [("user", f"end {conv_id}")])
    assert max(len(t["ancestors"]) for t in pack.turns) == 1
    text = "".join(pack.parts)
    for member, cut in zip(pack.conversations, (10_000, 5_000, 2_500)):
        found, size = conversation_trees.read_conversation(text, pack.turns[member["turn"]])
        assert found == turns[:cut] + [("user", f"end {member['conv_id']}")]


def test_codes_do_not_depend_on_the_longest_vector():
    rows = np.random.default_rng(3).standard_normal((50, 30)).astype(np.float32)
    padded = np.pad(rows, ((0, 0), (0, 5000)))
    assert (code_search.binary_codes(rows) == code_search.binary_codes(padded)).mean() > 0.99


def test_no_vectors_and_no_queries(spark):
    kind = "vec_id long, embedding array<float>, cosine string"
    some = spark.createDataFrame([(1, [1.0, None, float("nan")], "x"), (2, [2.0], "x")], kind)
    assert code_search.nearest_vectors(some.limit(0), F.lit(True)).count() == 0
    assert code_search.nearest_vectors(some, F.lit(False)).count() == 0
    assert [tuple(r) for r in code_search.nearest_vectors(some, F.col("vec_id") == 1).collect()] == [(1, 1, 2, 1.0)]
