"""Test byte-pair encoding against tiktoken, and decoding with round trips."""

import base64
import hashlib
import os
import re
from pathlib import Path
from random import Random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from growthmill.llm import bpe, queries
from growthmill.llm.tables import read_table
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    edge_case_documents,
    prose,
    add_conflicting_columns,
)
from tests.support import create_df, get_physical_plan, collect_sorted_rows


def build_encoder_pair(ranks):
    reference = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return bpe.ByteCodec(ranks), reference.encode_ordinary


def read_ranks(filename):
    lines = Path(os.environ["TOKENIZER_DIR"], filename).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


@pytest.fixture(scope="module", params=[bpe.RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def encoders(request):
    return build_encoder_pair(read_ranks(request.param))


def test_sample_corpus_matches_tiktoken(spark, data_dir):
    _, encode = build_encoder_pair(read_ranks(bpe.RANKS_FILE))

    def build_expected_row(doc_id, text):
        ids = encode(text or "")
        digests = (
            hashlib.sha256(part.encode())
            for part in (" ".join(map(str, ids)), text or "")
        )
        return doc_id, len(ids), *(digest.hexdigest() for digest in digests)

    documents = collect_sorted_rows(
        read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    expected = [build_expected_row(*row) for row in documents]
    assert collect_sorted_rows(queries.token_round_trip(spark, data_dir)) == expected


@settings(deadline=None, max_examples=300)
@given(st.text() | st.text("ab 's\n\t\x1c\x85 =-0é苔", max_size=200))
def test_arbitrary_text_matches_tiktoken(encoders, text):
    codec, encode = encoders
    assert codec.encode(text).tolist() == encode(text)


def test_unicode_splitting_matches_tiktoken(encoders):
    codec, encode = encoders
    for start in [*range(0, 0xD800, 256), *range(0xE000, 0x34000, 256)]:
        text = "".join(
            f"{chr(code_point)}'s" for code_point in range(start, start + 256)
        )
        assert codec.encode(text).tolist() == encode(text), f"{start:x}"


@pytest.mark.parametrize("unit", ["a", " ", "=-", "0123", "🌿", "<|endoftext|>"])
def test_very_long_pieces_match_tiktoken(encoders, unit):
    codec, encode = encoders
    assert codec.encode(unit * 20_001).tolist() == encode(unit * 20_001)


@pytest.mark.parametrize("seed", range(20))
def test_shuffled_merge_ranks_match_tiktoken(seed):
    rng = Random(seed)
    tokens = sorted(
        {bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(60)}
    )
    rng.shuffle(tokens)
    byte_tokens = [bytes([byte]) for byte in range(256)]
    codec, encode = build_encoder_pair(
        {token: rank for rank, token in enumerate(byte_tokens + tokens)}
    )
    for length in range(60):
        text = "".join(rng.choices("abc", k=length))
        assert codec.encode(text).tolist() == encode(text)


def test_full_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(bpe, "_MEMO_ENTRIES", 8)
    codec, encode = build_encoder_pair(read_ranks(bpe.RANKS_FILE))
    assert codec.encode(prose(0, 2000)).tolist() == encode(prose(0, 2000))


@pytest.mark.parametrize("short_piece_bytes", [0, 5, 10_000])
def test_batch_encoding_matches_per_text_encoding(
    monkeypatch, encoders, short_piece_bytes
):
    monkeypatch.setattr(bpe, "_SHORT_PIECE_BYTES", short_piece_bytes)
    monkeypatch.setattr(bpe, "_PIECES_PER_SEARCH", 37)
    codec, encode = encoders
    # Adjacent texts whose bytes would merge into one token if concatenated.
    fragments = ["inter", "national", "t", "h", "e", " ", "", "\n", "\n\n"]
    texts = [
        "",
        *fragments,
        prose(1, 300),
        "=" * 200,
        "\x00",
        prose(1, 300),
        "苔" * 40,
        "",
    ]
    assert codec.encode_batch(texts).to_pylist() == [encode(text) for text in texts]


def test_encodes_empty_batches_and_empty_texts(encoders):
    codec, _ = encoders
    assert codec.encode_batch([]).to_pylist() == []
    assert codec.encode_batch(["", ""]).to_pylist() == [[], []]


@pytest.mark.parametrize("merges", [[], [b"ab"]])
def test_vocabularies_without_long_tokens(merges):
    tokens = [*(bytes([byte]) for byte in range(256)), *merges]
    codec, encode = build_encoder_pair(
        {token: rank for rank, token in enumerate(tokens)}
    )
    assert codec.encode("\x00\x00 abba é").tolist() == encode("\x00\x00 abba é")


def in_two_steps(documents, codec):
    return bpe.decode_tokens(bpe.encode_texts(documents, codec), codec)


@pytest.mark.parametrize("round_trip", [bpe.round_trip, in_two_steps])
def test_each_text_is_encoded_once(spark, data_dir, round_trip):
    result = round_trip(read_table(spark, data_dir, "documents"), bpe.load_codec(spark))
    plan = get_physical_plan(queries.token_digests(result, "token_ids"))
    assert len(re.findall(r"\bencode\w*\(", plan)) == 1


@pytest.mark.parametrize("round_trip", [bpe.round_trip, in_two_steps])
def test_round_trip_preserves_edge_case_rows(spark, round_trip):
    codec = bpe.load_codec(spark)
    rows = edge_case_documents()
    documents = add_conflicting_columns(
        create_documents_df(spark, rows), "token_ids", "decoded"
    )
    result = round_trip(documents, codec).collect()
    assert len(result) == len(rows)
    assert all(row.decoded == (row.text or "").encode() for row in result)
    assert_conflicting_columns_preserved(result[0])
    assert round_trip(documents.limit(0), codec).collect() == []


def test_unknown_ids_decode_to_null(spark):
    id_lists = [[], None, [None], [-1], [64, 50256], [64, 127]]
    encoded = create_df(
        spark, "n int, token_ids array<int>", enumerate(id_lists)
    ).coalesce(1)
    decoded = collect_sorted_rows(
        bpe.decode_tokens(encoded, bpe.load_codec(spark)), "n", "decoded"
    )
    assert [value for _, value in decoded] == [b"", None, None, None, None, b"a\xc3"]
