import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from diamondmart.llm import byte_pairs, token_store


def library(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def random_texts(n):
    """Made-up strings of letters, blanks, marks and broken special tokens."""
    pick = random.Random(1)
    parts = ["a", "aa", "the", "ing", " ", "  ", "\n", "'ll", "é", "é", "Σ", "12", "--", "日本", "\x85", "\x1c", "<|endoftext|>", "<|endof"]
    return ["".join(pick.choice(parts) for _ in range(pick.randrange(40))) for _ in range(n)]


def test_round_trip_equals_the_library(documents, odd_texts):
    texts = odd_texts + random_texts(300)
    known = library(byte_pairs.TOKENIZER_FILE)
    rows = byte_pairs.token_digests(documents(texts), byte_pairs.read_tokenizer()).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = known.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((texts[row.doc_id] or "").encode()).hexdigest()


def test_ids_outside_the_vocabulary_decode_to_nothing(spark):
    ids = spark.createDataFrame([([-1, 64, 10**6],), ([],)], "ids array<int>")
    assert [r[0] for r in ids.select(byte_pairs.decode(F.col("ids"), byte_pairs.read_tokenizer())).collect()] == ["a", ""]


def test_stored_ids_equal_the_library(spark, documents, odd_texts, tmp_path):
    texts = odd_texts + random_texts(300)
    known, start = library(token_store.TOKENIZER_FILE), 0
    token_store.write_tokens(documents(texts), token_store.read_tokenizer(), f"{tmp_path}/ids")
    rows = sorted(token_store.stored_documents(spark, f"{tmp_path}/ids").collect())
    assert [r.doc_id for r in rows] == list(range(len(texts)))
    for row in rows:
        ids = known.encode(texts[row.doc_id] or "", add_special_tokens=False).ids + [token_store.END_ID]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    shard = spark.read.parquet(f"{tmp_path}/ids").first().asDict()
    wanted = known.encode(texts[shard["doc_ids"][-1]] or "", add_special_tokens=False).ids + [token_store.END_ID]
    assert token_store.read_document(shard, shard["doc_ids"][-1]).tolist() == wanted


def test_words_are_encoded_together_and_once(monkeypatch):
    """Made-up texts whose words share pieces; full tables must not change the ids."""
    monkeypatch.setattr(token_store, "CACHED_WORDS", 5)
    known, specification = library(token_store.TOKENIZER_FILE), token_store.read_tokenizer()
    texts = ["The the, THE! don't Élan élan\u2019s \u0130x <|ENDOFTEXT|> a<|endoftext|>b", None, " \n", "e\u0301lan the-the \u00bd \u03a3\u03a3 12ab"] * 2
    for _ in range(2):
        ids, sizes = token_store.encode_texts(pa.array(texts, pa.string()), specification)
        wanted = [known.encode(t or "", add_special_tokens=False).ids + [token_store.END_ID] for t in texts]
        assert sizes.tolist() == list(map(len, wanted)) and ids.tolist() == sum(wanted, [])
    assert token_store.encode_texts(pa.array([], pa.string()), specification)[0].tolist() == []


@pytest.mark.parametrize("symbols", [3, 50])
def test_compression_is_lossless_and_smaller(symbols):
    ids = np.random.default_rng(0).integers(1, symbols, 20_000).astype("<u4")
    base, rules, lengths, rest = token_store.compress(ids)
    assert len(rest) < len(ids) and len(rules) == len(lengths)
    assert (token_store.expand(rest, base, rules) == ids).all()


def test_long_repeats_are_compressed_to_the_end():
    ids = np.tile(np.random.default_rng(1).integers(2, 5000, 1000), 40).astype("<u4")
    base, rules, lengths, rest = token_store.compress(ids)
    assert (token_store.expand(rest, base, rules) == ids).all() and lengths.max() > 16
    assert np.unique(np.stack([rest[:-1], rest[1:]]), axis=1, return_counts=True)[1].max(initial=0) < token_store.LEAST_REPEATS
