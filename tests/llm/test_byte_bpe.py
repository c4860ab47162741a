import random

import pytest
import tiktoken

from sitelens.llm import byte_bpe

SCHEMA = "doc_id long, text string, token_ids string, decoded int"


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.load_ranks()


@pytest.fixture(scope="module")
def plain(ranks):
    return tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={})


def test_random_texts_encode_as_by_merging(ranks, plain):
    encoder = byte_bpe.Encoder(byte_bpe.Vocabulary(ranks))
    draw = random.Random(5)
    parts = ["ab", "aaa", " ", "  ", "\n", "é", "ß", "12", "the", "ing", "'s", "!!", "漢", "😀",
             "\x1c", "\x85", " ", "z", "er", "<|endoftext|>"]
    for _ in range(3000):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(0, 25)))
        assert encoder.encode(text) == plain.encode_ordinary(text)
        word = "".join(draw.choice("abcdeinrst") for _ in range(draw.randint(1, 50)))
        assert encoder.encode(word) == plain.encode_ordinary(word)


def test_one_very_long_word(ranks, plain):
    encoder = byte_bpe.Encoder(byte_bpe.Vocabulary(ranks))
    word = "abcab" * 20000
    assert encoder.encode(word) == plain.encode_ordinary(word)


def test_round_trip_with_odd_rows(spark, ranks, plain):
    rows = [(1, "Some text, twice", "a", 1), (1, "Some text, twice", "a", 1), (None, None, None, None),
            (2, "", "b", 2), (3, "x" * 50000 + " ends\n\n", None, None)]
    encoded = byte_bpe.encode_texts(spark.createDataFrame(rows, SCHEMA), ranks)
    got = byte_bpe.decode_texts(encoded, ranks).collect()
    assert len(got) == len(rows)
    for row in got:
        assert row.token_ids == plain.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()


def test_empty_table(spark, ranks):
    encoded = byte_bpe.encode_texts(spark.createDataFrame([], SCHEMA), ranks)
    assert byte_bpe.decode_texts(encoded, ranks).collect() == []


def test_one_pass_equals_two(spark, ranks):
    rows = [(i, text, "a", 1) for i, text in enumerate([None, "", "a b" * 9, "x " * 3_000_000, "é" * 4, "tail"])]
    docs = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    two = byte_bpe.decode_texts(byte_bpe.encode_texts(docs, ranks), ranks)
    one = byte_bpe.encode_and_decode(docs, ranks)
    assert one.columns == two.columns and one.exceptAll(two).isEmpty() and one.count() == 6
