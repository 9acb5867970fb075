from __future__ import annotations

import base64
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import TEXT_SCHEMA, create_df, random_text, read_sample_rows
from tests.support import assert_rows_equal, get_physical_plan
from varvelake.llm import byte_pairs
from varvelake.llm.byte_pairs import BytePairCodec, decode_ids, encode_texts
from varvelake.llm.perfect_hash import MinimalPerfectHash
from varvelake.llm.queries import byte_pair_round_trip
from varvelake.llm.token_cache import TokenCache, read_vocabulary
from varvelake.llm.words import mix64

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,'s1é\0\x1c\x85  　́語😀",
    "the",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def rank_file() -> bytes:
    return read_vocabulary(None, byte_pairs.DEFAULT_RANKS)


@pytest.fixture(scope="module")
def codec(rank_file) -> BytePairCodec:
    return BytePairCodec(rank_file)


@pytest.fixture(scope="module")
def expected_ids(rank_file):
    lines = map(bytes.split, rank_file.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "own",
        pat_str=byte_pairs.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.mark.parametrize("size", [1, 2, 3, 10, 5000])
def test_perfect_hash_is_minimal(size):
    keys = mix64(np.arange(size, dtype=np.uint64))
    assert sorted(MinimalPerfectHash(keys).slots(keys)) == list(range(size))


def test_whole_token_lookup_matches_exactly_the_vocabulary(codec, rank_file):
    tokens = [base64.b64decode(line.split()[0]) for line in rank_file.splitlines()]
    actual = codec.whole_token_ids(
        pa.array([*tokens, b" qzxqzx", b""], pa.large_binary())
    )
    assert actual.tolist() == [*range(len(tokens)), -1, -1]


@settings(deadline=None, database=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join),
        max_size=5,
    )
)
def test_token_ids_match_tiktoken_and_round_trip(codec, expected_ids, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(expected_ids, texts))
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_token_cache_resets_when_full():
    def encode_as_bytes(strings):
        encoded = [string.encode() for string in strings]
        return np.frombuffer(b"".join(encoded), np.uint8), np.array(
            list(map(len, encoded))
        )

    texts = [random_text(300, seed % 3) + " " + "x" * 500 for seed in range(6)]
    ids, offsets = TokenCache(encode_as_bytes, slots=64).encode(pa.array(texts))
    assert [
        bytes(ids[a:b].tolist()).decode() for a, b in zip(offsets, offsets[1:])
    ] == texts


@pytest.mark.parametrize("ids", [[-1], [50_256], [None]])
def test_decode_rejects_unknown_ids(codec, ids):
    with pytest.raises(ValueError):
        codec.decode(pa.array([ids], pa.list_(pa.int32())))


def test_edge_case_rows_round_trip_without_shuffle(spark, expected_ids):
    texts = [
        None,
        "",
        " ",
        "same",
        "same",
        "ab" * 20_000,
        f"{random_text(500, 0)}. " * 400,
    ]
    df = create_df(
        spark,
        [(None, text, "old", 7) for text in texts],
        f"{TEXT_SCHEMA}, ids string, row int",
    )
    result = decode_ids(encode_texts(df))
    assert "Exchange" not in get_physical_plan(result)
    expected = [
        (None, text, expected_ids(text), 7, (text or "").encode()) for text in texts
    ]
    assert_rows_equal(result, expected)
    assert_rows_equal(decode_ids(encode_texts(create_df(spark, []))), [])


def test_round_trip_query(spark, sample_dir, expected_ids):
    def build_expected_row(row: dict) -> tuple:
        ids = expected_ids(row["text"])
        texts = " ".join(map(str, ids)), row["text"]
        return (
            row["doc_id"],
            len(ids),
            *(sha256(text.encode()).hexdigest() for text in texts),
        )

    expected = map(build_expected_row, read_sample_rows(sample_dir, "documents"))
    assert_rows_equal(byte_pair_round_trip(spark, sample_dir), expected)
