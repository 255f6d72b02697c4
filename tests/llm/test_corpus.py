"""Operators on documents against plain loops over small made-up tables."""

import base64
import gzip
import random
import re
import zlib
from urllib.parse import quote

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from diamondmart.llm import decontamination, near_duplicates, repeated_passages, secrets, toxicity
from diamondmart.llm.words import word_blocks

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SECRET = "password=hunter2hunter2"  # made up for the tests


def near_copies():
    pick = random.Random(3)
    base = [f"w{pick.randrange(10**6)}" for _ in range(120)]
    texts = [" ".join(base)]
    for _ in range(80):
        changed = list(base)
        for _ in range(pick.randrange(14)):
            changed[pick.randrange(len(base))] = f"v{pick.randrange(10**6)}"
        texts.append(" ".join(changed))
    return texts


@pytest.mark.parametrize("small_band, block_sets", [(near_duplicates.SMALL_BAND, near_duplicates.BLOCK_SETS), (1, 2048), (1, 20)])
def test_components_equal_all_pairs(documents, odd_texts, monkeypatch, small_band, block_sets):
    monkeypatch.setattr(near_duplicates, "SMALL_BAND", small_band)
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", block_sets)
    texts = odd_texts + near_copies() + ["One two", "short text here", "short text HERE"]
    sets = [frozenset(zip(w, w[1:])) if len(w) > 1 else frozenset([tuple(w)] if w else [])
            for w in (WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for t in texts)]
    component = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                old, new = max(component[i], component[j]), min(component[i], component[j])
                component = [new if c == old else c for c in component]
    rows = near_duplicates.near_duplicates(documents(texts), shingle_words=2).collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == {
        i: (len(s), component[i], component[i] == i) for i, s in enumerate(sets)}


def test_a_pair_at_the_threshold_with_a_low_estimate_is_linked(documents):
    # These two sets share 40 of 50 words, but only 135 of their 200 registers.
    texts = [" ".join([f"12053c{i}" for i in range(40)] + [f"12053{side}{i}" for i in range(5)]) for side in "ab"]
    assert {r.component_id for r in near_duplicates.near_duplicates(documents(texts), shingle_words=1).collect()} == {0}


def test_repeats_equal_a_loop_over_windows(documents, odd_texts):
    pick = random.Random(5)
    passage = [f"p{i}" for i in range(70)]
    texts = odd_texts + [" ".join([f"a{pick.randrange(99)}" for _ in range(pick.randrange(60))] + passage[pick.randrange(20):]
                                  + [f"b{pick.randrange(99)}" for _ in range(pick.randrange(60))]) for _ in range(60)]
    texts += ["word " * 200, texts[-1], " ".join(passage * 3)]
    earliest, expected = {}, {}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for s in range(len(words) - 49):
            if earliest.setdefault(tuple(words[s:s + 50]), i) < i:
                gone[s:s + 50] = [True] * 50
        expected[i] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    assert {r.doc_id: tuple(r)[1:] for r in repeated_passages.without_repeats(documents(texts)).collect()} == expected


def test_edited_items_are_found_and_clean_documents_left_alone(spark, documents, odd_texts):
    pick = random.Random(9)
    items = [" ".join(f"i{pick.randrange(500)}" for _ in range(pick.randrange(14, 40))) for _ in range(20)]
    texts, planted = list(odd_texts), set()
    for number in range(200):
        item = number % 20
        words = items[item].split()
        for _ in range(len(words) // 10):
            words[pick.randrange(len(words))] = "edited"
        planted.add((len(texts), item))
        texts.append("Before. " * pick.randrange(9) + " ".join(words).upper() + ", after it")
    texts += [" ".join(f"i{pick.randrange(500)}" for _ in range(200)) for _ in range(50)]
    benchmark = spark.createDataFrame([*enumerate(items), (98, None), (99, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(documents(texts), benchmark).collect()}
    assert found <= planted and len(found) >= 0.98 * len(planted)
    kept = decontamination.without_leaks(documents(texts), benchmark)
    assert kept.count() == len(texts) - len({d for d, _ in found}) and kept.columns == documents([]).columns


def test_short_items_are_found_at_every_place():
    items = [[f"s{size}w{i}" for i in range(size)] for size in range(1, 17)]
    unspaced = "\u65e5\u672c\u8a9e\u306e\u554f\u984c\u3067\u3059"
    index = decontamination.Items(list(range(17)), [*map(" ".join, items), unspaced])
    texts, expected = [], set()
    for size, item in enumerate(items, 1):
        copies = [item]
        if 5 <= size < decontamination.WALKED_WORDS:
            copies += [item[:i] + new + item[i + 1:] for i in range(size) for new in ([], ["new"], [item[i], "new"])]
        for copy in copies:
            for before in range(5):
                expected.add((len(texts), size - 1))
                texts.append(" ".join(["other"] * before + copy + ["end"]))
    expected |= {(len(texts), 16), (len(texts) + 1, 16)}
    texts += [f"\u4eca\u65e5{unspaced}\u304b", f"see{unspaced}now", unspaced[:5], "s2w0 s2w2", "s3w0 s3w1 other s3w2", ""]
    (_, words), = word_blocks(pa.array(texts), True, True, True)
    assert set(decontamination.leaks_in(words, index)) == expected


def test_nested_secrets_are_found_where_they_lie():
    packed = base64.b64encode(zlib.compress(SECRET.encode() * 3)).decode()
    for text, layer in ((SECRET, 0), (quote(SECRET, safe=""), 1), (quote(quote(SECRET, safe="")), 2),
                        (base64.b64encode(SECRET.encode()).decode(), 1), (packed, 1), (SECRET.replace("w", "\\u0077"), 1)):
        found = secrets.scan(f"é {text} end")
        assert (found[0][0], found[0][1], found[0][3]) == ("assign", 2, layer), text
        assert secrets.redact(f"é {text} end") == "é [secret] end"


def fewest_edits(item, words):
    """Edits that turn the item into some run of the words, by the plain table of all beginnings."""
    row = [0] * (len(words) + 1)
    for i, word in enumerate(item, 1):
        last, row = row, [i]
        for j, other in enumerate(words, 1):
            row.append(min(last[j - 1] + (word != other), last[j] + 1, row[-1] + 1))
    return min(row)


@pytest.mark.parametrize("size", [15, 20, 26, 27, 40])
def test_items_with_the_most_edits_allowed_are_found(size):
    pick = random.Random(size)
    items = [[f"i{pick.randrange(5000)}" for _ in range(size)] for _ in range(150)]
    texts = []
    for item in items:
        copy = list(item)
        for _ in range(int(size * decontamination.EDITED_SHARE)):
            at = pick.randrange(len(copy))
            copy[at:at + pick.randrange(2)] = pick.choice([[], ["new"], ["new"]])
        texts.append([f"o{pick.randrange(5000)}" for _ in range(pick.randrange(30))] + copy + ["end"] * pick.randrange(9))
    index = decontamination.Items(list(range(len(items))), [*map(" ".join, items)])
    found = {}
    for at, words in word_blocks(pa.array([*map(" ".join, texts)]), True, True, True):
        found |= {(at + d, i): edits for (d, i), edits in decontamination.leaks_in(words, index).items()}
    within = {(i, i) for i in range(len(items)) if fewest_edits(items[i], texts[i]) <= size * decontamination.EDITED_SHARE}
    assert set(found) <= within and len(found) >= 0.95 * len(within) and len(within) == len(items)
    assert all(fewest_edits(items[i], texts[i]) <= edits for (i, _), edits in found.items())


def test_passages_of_versions_of_one_document_stay(spark):
    passage = " ".join(f"p{i}" for i in range(60))
    rows = [(1, f"{passage} one"), (1, "short"), (1, f"two {passage}"), (2, f"{passage} three"), (2, f"{passage} three"), (2, None), (2, passage)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id, r.kept) for r in repeated_passages.without_repeats(docs).collect())
    assert got == sorted([(1, f"{passage} one"), (1, "short"), (1, f"two {passage}"), (2, "three"), (2, "three"), (2, ""), (2, "")])


def test_all_members_of_compressed_layers_are_read(monkeypatch):
    filler = "".join(random.Random(2).choices("abcdefgh ", k=3000))
    for size in (secrets.PIECE_BYTES, 5000):
        monkeypatch.setattr(secrets, "PIECE_BYTES", size)
        for parts in (["plain text first", SECRET], [filler, filler, SECRET], [SECRET, filler, filler]):
            packed = base64.b64encode(b"".join(gzip.compress(part.encode()) for part in parts)).decode()
            assert secrets.redact(f"see {packed} end") == "see [secret] end"
    assert secrets.redact(base64.b64encode(b"x^ is no header, " + SECRET.encode()).decode()) == "[secret]"


def test_every_copy_of_a_hidden_secret_is_found():
    run = base64.b64encode(SECRET.encode()).decode()
    packed = base64.b64encode(zlib.compress(run.encode())).decode()
    for copy in (run, packed, quote(run)):
        assert secrets.redact(f"{copy} and {copy}, {copy}") == "[secret] and [secret], [secret]"
    escaped = quote(f"{run} {SECRET}", safe="")
    assert secrets.redact(f"{escaped} {run}\n{escaped}") == "[secret][secret] [secret]\n[secret][secret]"


def test_secrets_across_lines_of_base64_are_found():
    for before in range(40, 60):
        for pack in (bytes, zlib.compress):
            run = base64.b64encode(pack(f"{'x y ' * before}{SECRET} {random.Random(before).random()}".encode())).decode()
            for width in (64, 76):
                lines = "\n".join(run[i:i + width] for i in range(0, len(run), width))
                assert secrets.redact(f"-----BEGIN-----\n{lines}\n-----END-----\nof it") == "-----BEGIN-----\n[secret]\n-----END-----\nof it"


def test_large_compressed_layers_are_read_in_pieces(monkeypatch):
    monkeypatch.setattr(secrets, "PIECE_BYTES", 1 << 20)
    hidden = base64.b64encode(SECRET.encode()).decode()
    for at in ((1 << 20) - 10, 3 << 20):
        for secret in (SECRET, hidden):
            text = "\u00e9 no " * (at // 6) + secret + " end" * (1 << 18)
            run = base64.b64encode(zlib.compress(zlib.compress(text.encode()))).decode()
            assert secrets.redact(f"a {run} b") == "a [secret] b"


def test_secret_report_keeps_every_document(documents, odd_texts):
    rows = {r.doc_id: r for r in secrets.secret_report(documents([*odd_texts, f"{SECRET} token: short", "a" * 40])).collect()}
    n = len(odd_texts)
    assert len(rows) == n + 2 and not any(rows[i].spans for i in range(n) if i != 7)
    assert (rows[n].n_assign, rows[n].spans, rows[n + 1].n_hex) == (1, "assign:0:23", 1)


def test_toxicity_ranks_held_out_texts(spark, documents, odd_texts):
    pick = random.Random(2)
    neutral = [f"n{i}" for i in range(300)]
    texts, marks = [], []
    for i in range(1500):
        words = [pick.choice(neutral) for _ in range(pick.randrange(5, 60))]
        if i % 5 == 0:
            words[pick.randrange(len(words))] = pick.choice(["Awful!", "nasty", "vile,"])
        texts.append(" ".join(words))
        marks.append(int(i % 5 == 0))
    labels = spark.createDataFrame([*enumerate(marks), (10**6, None)], "doc_id long, toxic int")
    rows = toxicity.toxicity_scores(documents(texts + odd_texts), labels).collect()
    assert len(rows) == len(texts) + len(odd_texts) and all(0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.held_out and r.doc_id < len(texts)]
    assert sum(r.predicted == marks[r.doc_id] for r in held) >= 0.97 * len(held)
    unlabelled = toxicity.toxicity_scores(documents(["a b"]), labels.where(F.lit(False))).first()
    assert unlabelled.score == 0.5


def test_empty_tables(spark, documents):
    none, benchmark = documents([]), spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates.near_duplicates(none).count() == 0
    assert repeated_passages.without_repeats(none).count() == 0
    assert decontamination.benchmark_leaks(none, benchmark).count() == 0
    assert secrets.secret_report(none).count() == 0
