import os
import struct

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, with_clashing_columns
from vacancylens.llm.bpe import (
    SPLIT_PATTERN,
    Vocabulary,
    encode_block,
    make_word_splitter,
)
from vacancylens.llm.tables import RANK_FILE, load_tokenizer


def load_with_tiktoken(rank_file: str) -> tuple[Vocabulary, tiktoken.Encoding]:
    vocabulary = Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], rank_file))
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens)}
    return vocabulary, tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module", params=[RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def encoders(request):
    return load_with_tiktoken(request.param)


@settings(max_examples=100, deadline=None)
@given(
    st.lists(
        st.text() | st.text("a0 .=\n'st\x1c\x85é\u2003\u088f\U00011de0"), min_size=1
    )
)
def test_encode_block_matches_tiktoken(encoders, texts):
    vocabulary, reference_encoder = encoders
    ids = encode_block([text.encode() for text in texts], vocabulary).to_pylist()
    assert ids == [reference_encoder.encode_ordinary(text) for text in texts]


@pytest.mark.parametrize("kind", [r"\p{L}", r"\p{N}", r"\s", r"[^\s\p{L}\p{N}]"])
def test_unicode_character_classes_match_tiktoken(kind):
    all_chars = "".join(
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point <= 0xDFFF
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    reference_encoder = tiktoken.Encoding(
        "test", pat_str=kind, mergeable_ranks=byte_ranks, special_tokens={}
    )
    matched = reference_encoder.decode(reference_encoder.encode_ordinary(all_chars))
    assert not set(make_word_splitter(kind)(all_chars.encode())) ^ set(matched)


def test_edge_case_texts_round_trip(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "a" * 5001),
        (2, "-" * 333 + " <|endoftext|> it's"),
        (3, prose(1, 200_000)),
    ]
    tokenizer, (_, reference_encoder) = load_tokenizer(spark), load_with_tiktoken(
        RANK_FILE
    )
    encoded_df = with_clashing_columns(documents(spark, rows)).withColumn(
        "ids", tokenizer.encode("text")
    )
    result = encoded_df.select(
        "text",
        "ids",
        tokenizer.decode("ids"),
        tokenizer.round_trip("text", packed=True),
    ).collect()

    assert len(result) == len(rows)
    for text, ids, decoded, round_trip in result:
        assert ids == reference_encoder.encode_ordinary(text or "")
        assert decoded == (text or "").encode()
        assert round_trip == (struct.pack(f"<{len(ids)}I", *ids), decoded)


def test_unknown_ids_decode_to_null(spark):
    ids_df = documents(
        spark,
        [([64],), ([64, 60_000],), ([-1],), ([None],), (None,), ([],)],
        "ids array<int>",
    )
    decoded = [
        row[0] for row in ids_df.select(load_tokenizer(spark).decode("ids")).collect()
    ]
    assert decoded == [b"a", None, None, None, None, b""]


def test_encoding_empty_table_returns_no_rows(spark):
    assert (
        documents(spark, []).select(load_tokenizer(spark).encode("text")).collect()
        == []
    )


def test_rejects_invalid_merge_ranks():
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    with pytest.raises(ValueError, match="merge of two"):
        Vocabulary.from_ranks(byte_ranks | {b"abc": 256})
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary.from_ranks({b"a": 0})
