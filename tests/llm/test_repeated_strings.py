import random

import numpy as np
from pyspark.sql import functions as F

from diamondmart.llm import repeated_strings


def loop(texts):
    """The same removal by a plain loop over all windows."""
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for s in range(len(data) - 99):
            if data[s:s + 100] in seen:
                gone[s:s + 100] = b"\1" * 100
            seen.add(data[s:s + 100])
        runs = sum(g and not (j and gone[j - 1]) for j, g in enumerate(gone))
        expected[i] = (len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone) if not g))
    return expected


def test_equals_a_loop_over_windows(documents, odd_texts):
    pick = random.Random(4)
    letters = lambda n: "".join(pick.choice("abé \n\x00") for _ in range(n))
    passage = letters(300)
    texts = odd_texts + [letters(pick.randrange(200)) + passage[pick.randrange(150):] + letters(pick.randrange(200)) for _ in range(50)]
    texts += [texts[-1], passage * 3, "ab" * 150, None]
    rows = repeated_strings.without_repeated_strings(documents(texts)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows} == loop(texts)


def test_a_seed_in_most_documents_is_split(spark, documents, tmp_path):
    pick = random.Random(6)
    letters = lambda n: "".join(pick.choice("abcdefgh") for _ in range(n))
    phrase, sides = letters(60), [letters(45) for _ in range(4)]
    texts = [letters(70) + pick.choice(sides)[pick.randrange(45):] + phrase + pick.choice(sides)[:pick.randrange(45)] + letters(70) for _ in range(150)]
    rows = repeated_strings.without_repeated_strings(documents(texts), seed_bytes=2000).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows} == loop(texts)

    pieces = [(1, 52, i, 0, 18, (letters(52) + phrase[:48] + letters(52)).encode()) for i in range(150)]
    table = spark.createDataFrame(pieces, "seed long, left int, doc_id long, version long, start int, piece binary")
    split, _ = repeated_strings.split_seeds(table, str(tmp_path), 2000)
    assert all(r.bytes <= 2000 for r in split.groupBy("seed").agg(F.sum(F.length("piece")).alias("bytes")).collect())


def test_merged_transforms_are_sorted():
    pick = np.random.default_rng(2)
    texts = [pick.integers(1, 4, n).astype(np.uint8) for n in (700, 900)]
    merged, interval = repeated_strings.merge(repeated_strings.transform(texts[0], 0), repeated_strings.transform(texts[1], 700))
    around = [np.resize(t, len(t) + 100) for t in texts]
    windows = [(around[0][p:p + 100] if p < 700 else around[1][p - 700:p - 600]).tobytes() for p in merged.starts]
    assert windows == sorted(windows)
    assert [a == b for a, b in zip(windows, windows[1:])] == (np.diff(interval) == 0).tolist()


def test_versions_of_one_document_are_documents_of_their_own(spark):
    passage = "".join(random.Random(9).choices("abcdefgh", k=150))
    rows = [(1, passage + " one"), (1, "short"), (1, "two " + passage), (2, None), (2, passage), (2, passage)]
    got = repeated_strings.without_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_removed) for r in got if r.doc_id == 2) == [(2, 0, 0), (2, 150, 150), (2, 150, 150)]
    assert sorted(r.n_removed for r in got if r.doc_id == 1) == [0, 0, 150]
