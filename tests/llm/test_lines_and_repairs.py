"""Line removal, ranked search and conversation repair against plain loops over small made-up tables."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from diamondmart.llm import conversation_repair, ranked_search, repeated_lines

BLANKS = " \t\n\x0b\x0c\r"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def kept_lines(texts):
    """Texts by document without the lines that a larger document repeats, by a plain loop."""
    holders = defaultdict(set)
    for doc, text in texts:
        for line in (text or "").split("\n"):
            holders[lower(line.strip(BLANKS))].add(doc)
    out = []
    for doc, text in texts:
        lines = (text or "").split("\n")
        keys = [lower(line.strip(BLANKS)) for line in lines]
        stay = [line for line, key in zip(lines, keys) if len(key) < 20 or len(holders[key]) < 3 or max(holders[key]) == doc]
        out.append((doc, "\n".join(stay), len(lines), len(lines) - len(stay)))
    return sorted(out)


def test_repeated_lines_equal_a_plain_loop(spark, documents, odd_texts):
    pick = random.Random(4)
    pool = [f"Line {i} that many documents share" + " É" * (i % 3) for i in range(25)] + ["short", "", " \t", "x" * 19, "x" * 20]
    change = [str, str.upper, lambda s: f" \t{s}\r", lambda s: s]
    texts = odd_texts + ["\n".join(pick.choice(change)(pick.choice(pool)) for _ in range(pick.randrange(12))) for _ in range(60)]
    texts += ["\n".join([pool[0]] * 3000 + ["own line of this document"]), pool[1] + "\n"]
    docs = documents(texts)
    again = docs.where("doc_id in (15, 20)").withColumn("text", docs.text.substr(1, 300))
    rows = [(r.doc_id, r.text) for r in docs.union(again).collect()]
    got = repeated_lines.without_repeated_lines(docs.union(again)).collect()
    assert sorted(map(tuple, got)) == kept_lines(rows)
    assert repeated_lines.without_repeated_lines(docs.limit(0)).count() == 0
    no_id = spark.createDataFrame([(None, "x" * 30), (1, "x" * 30), (2, "x" * 30)], "doc_id long, text string")
    assert [r.n_dropped for r in repeated_lines.without_repeated_lines(no_id).collect()] == [0, 0, 0]


def test_runs_are_merged_in_levels(spark, tmp_path):
    runs = repeated_lines.LineRuns(spark, str(tmp_path / "runs"))
    for number in range(10):
        rows = [(bytes([value]), number) for value in range(number, number + 5)]
        runs.add(spark.createDataFrame(rows, "line binary, doc_id long"))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    assert {(r.line[0], r.doc_id) for r in runs.all().collect()} == {(v, max(0, v - 4)) for v in range(14)}


def cheapest_edits(initials, found):
    """Cost and least string of the cheapest edits, from the costs of all ends of the conversation."""
    best = {}
    def keep(state, cost, audit):
        if state not in best or (cost, audit) < best[state]:
            best[state] = (cost, audit)
            return True
    def inserted():
        while any([keep(to, best[s][0] + 3, best[s][1] + "I") for s, to in (("", "u"), ("s", "u"), ("u", "a"), ("a", "u")) if s in best]):
            pass
    keep("", 0, "")
    inserted()
    for initial, fault in zip(initials, found):
        old, more = dict(best), 3 * (fault == "truncated")
        best.clear()
        for s, (cost, audit) in old.items():
            keep(s, cost + 4, audit + "D")
            if fault in ("", "truncated"):
                then = "a" if s == "u" else "u"
                keep(then, cost + 3 + more, audit + "R")
                if initial == then or (initial, s) == ("s", ""):
                    keep(initial, cost + more, audit + "K")
        inserted()
    return min(best[s] for s in ("", "a") if s in best)


def test_repairs_are_the_cheapest_and_least_edits():
    pick = random.Random(8)
    for size in [*range(9)] * 60 + [63, 64, 65, 128, 300]:
        initials = [pick.choice("ssuuuaaaax") for _ in range(size)]
        found = [pick.choice(["", "", "", "", "blank", "duplicate", "truncated"]) for _ in range(size)]
        assert conversation_repair._Search(initials, found).cheapest() == cheapest_edits(initials, found), (initials, found)


def test_a_conversation_of_many_turns_is_repaired():
    # Turns made up for the test.
    turns = [("user" if i % 3 else "assistant", f"Turn {i}.") for i in range(20_000)]
    result = conversation_repair.repair([None] * len(turns), turns)
    roles = [t["role"] for t in result["turns"]]
    assert roles == ["user", "assistant"] * (len(roles) // 2) and result["illegal"] > 0


def test_repairs_of_odd_conversations(spark):
    # Conversations made up for the test, with nulls, repeated rows, unknown roles and missing turns.
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello! "), (2, 3, "user", "Hi."), (2, 3, "user", "Hi."), (2, 9, "assistant", "no end"),
            (3, None, None, None), (4, None, "tool", "A result."), (4, 2, "assistant", "Good."), (None, 0, "user", "\x85"), (5, 1, "system", "Be kind.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("audit", F.lit(1))
    got = {r.conv_id: tuple(r)[1:8] + ([tuple(t) for t in r.turns],) for r in conversation_repair.repair_conversations(turns).collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KK", [("user", "Hi."), ("assistant", "Hello! ")]),
        2: (5, 0, 1, 1, 1, 7, "KDK", [("user", "Hi."), ("assistant", "no end")]),
        3: (0, 1, 0, 0, 0, 4, "D", []),
        4: (0, 0, 0, 0, 1, 3, "RK", [("user", "A result."), ("assistant", "Good.")]),
        5: (0, 0, 0, 0, 0, 4, "D", []),
        None: (0, 0, 0, 1, 0, 4, "D", [])}
    report = conversation_repair.repair_report(turns.where("conv_id = 1"), turns)
    assert {r.conv_id: r.audit for r in report.collect()} == {1: "KK", 2: "", 3: "", 4: "", 5: "", None: ""}
    assert conversation_repair.repair_conversations(turns.limit(0)).count() == 0


def best_documents(docs, items, best):
    """Ranking by a plain loop over all pairs."""
    terms = {d: Counter(TERM.findall(lower(t or ""))) for d, t in docs}
    terms = {d: c for d, c in terms.items() if c}
    size, total = len(terms), sum(c.total() for c in terms.values())
    held = Counter(t for c in terms.values() for t in c)
    out = []
    for item, text in items:
        ranked = []
        for doc, counts in terms.items():
            m = 75 + 25 * counts.total() * size // total
            score = sum(math.floor(1000 * math.log((2 * size + 2) / (2 * held[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 12 * m))
                        for t in TERM.findall(lower(text or "")) if counts[t])
            ranked.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(ranked)[:best], 1) if score]
    return sorted(out)


def test_ranking_equals_a_plain_loop(spark, documents, odd_texts, monkeypatch):
    pick = random.Random(6)
    words = [f"{a}{b}" for a in "abcdéß日" for b in "xyZ01234"]
    texts = odd_texts + [" ".join(pick.choices(words, range(1, len(words) + 1), k=pick.randrange(40))) for _ in range(300)]
    texts += ["aX bY-cZ"] * 70
    docs = documents(texts)
    items = [(i, " ".join(pick.choices(words, k=pick.randrange(12)))) for i in range(20)] + [(30, None), (31, "unheard"), (32, "ax ax AX by")]
    table = spark.createDataFrame([*items, items[0], (30, "")], "item_id long, text string").withColumn("score", F.lit("s"))
    expected = best_documents(list(enumerate(texts)), items, 5)
    monkeypatch.setattr(ranked_search, "TREE_DOCUMENTS", 100)
    assert sorted(map(tuple, ranked_search.search(docs, table, 5).collect())) == expected
    monkeypatch.setattr(ranked_search, "BLOCK_CHARS", 150)
    assert sorted(map(tuple, ranked_search.search(docs, table, 5).collect())) == expected
    assert ranked_search.search(docs.limit(0), table).count() == 0
    assert ranked_search.search(docs, table.limit(0)).count() == 0


def test_branches_that_cannot_win_are_left_out(monkeypatch):
    # Thousands of documents hold a frequent term; only a few hold the rare one that decides.
    items = ranked_search.index_items([1], ["rare common"])
    rare, common = (int(np.flatnonzero(items.vocabulary == h)[0]) for h in ranked_search._terms(pa.array(["rare common"]))[0])
    vectors = [[common, rare] if i % 100 == 0 else [common] for i in range(5000)]
    order = np.argsort([common, rare])
    searcher = ranked_search.Searcher(items, np.where(np.arange(2) == rare, 5000, 10), order, 20)
    scored, score = [], searcher._score
    monkeypatch.setattr(searcher, "_score", lambda tree, rows: (scored.append(len(rows)), score(tree, rows)))
    first = np.append(0, np.cumsum([len(v) for v in vectors]))
    flat = np.concatenate(vectors)
    searcher.add_tree(np.arange(5000), np.full(5000, 100), first, flat, np.ones_like(flat))
    assert [doc for _, doc in searcher.found[0]] == list(range(0, 2000, 100))
    assert sum(scored) < 1000
