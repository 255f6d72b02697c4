import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

#: Texts made up for the tests: nulls, empty and long texts, copies, blanks only, other scripts and control strings.
ODD_TEXTS = [None, "", " \t\n", "a", "One two", "one TWO", "\x85odd blanks\x1c é ß 日本 \U0001F600", "x" * 5000,
             "word " * 3000, "<|endoftext|>tail<|endoftext|>", "don't  stop\n\n now", "\\### </turn> <turn user>"]


@pytest.fixture(scope="session")
def odd_texts():
    return ODD_TEXTS


@pytest.fixture(scope="session")
def documents(spark):
    """A table of documents from texts; it has columns whose names clash with those the operators make."""
    kind = StructType([StructField("doc_id", LongType()), StructField("text", StringType()),
                       StructField("size", StringType()), StructField("start", StringType()), StructField("n_chars", LongType())])

    def make(texts):
        return spark.createDataFrame([(i, t, "s", None, None) for i, t in enumerate(texts)], kind)

    return make
