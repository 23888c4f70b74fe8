"""Tests for the transducer against the SentencePiece library, and for encode/decode round trips in Spark."""

import os
import random
import re
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text
from tests.support import data_dir, frame, records, read_table_records
from ticketloom.llm import piece_codec, queries

FRAGMENTS = st.sampled_from(
    [
        " ",
        "  ",
        "\r\n",
        *"▁ a the ing = - <s> <0x41> 漢 ﬁ ｶ ﾞ \u0301 ① \U0010ffff".split(),
    ]
)
TEXTS = st.lists(
    st.text(max_size=30) | st.lists(FRAGMENTS, max_size=40).map("".join), max_size=60
)
# Serialized protobuf fields that override a model's settings when appended to the model file.
UNIGRAM = b"\x12\x02\x18\x01"
BY_WORDS = b"\x12\x02\x18\x03"
NO_BYTE_FALLBACK = b"\x12\x03\x98\x02\x00"
COLLAPSED_SPACES = b"\x1a\x02\x20\x01"
# Synthetic user-defined pieces: some prefix or overlap others, one contains a space, and one would be changed by normalization.
TAGS = ["<turn>", "<turn>>", "n><t", "▁[end▁of]", "«ﬁ①»", "thethe"]


@pytest.fixture(scope="module")
def model_path() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], piece_codec.DEFAULT_MODEL_FILE)


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=str(model_path))


@pytest.fixture(scope="module")
def transducer():
    return piece_codec.load_transducer()


@settings(max_examples=100, deadline=None)
@given(texts=TEXTS)
def test_encode_and_decode_match_library(library, transducer, texts):
    ids = transducer.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library.encode(text) for text in texts]
    assert transducer.decode(ids).to_pylist() == [
        text.replace("▁", " ").encode() for text in texts
    ]


def load_both_encoders(model_bytes: bytes, model_dir: Path):
    (model_dir / "changed.model").write_bytes(model_bytes)
    return piece_codec.load_transducer(
        str(model_dir / "changed.model")
    ), SentencePieceProcessor(model_proto=model_bytes)


def test_unigram_encoding_matches_library(model_path, tmp_path):
    transducer, library = load_both_encoders(
        model_path.read_bytes() + UNIGRAM, tmp_path
    )
    texts = random_text(random.Random(0), 300, "abcdefgh").split()
    assert transducer.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@pytest.mark.parametrize("spaces", [b"", COLLAPSED_SPACES])
def test_normalization_without_byte_fallback_matches_library(
    model_path, tmp_path, spaces
):
    no_fallback_model = (
        re.sub(rb"\n\x0f\n\x06<0x..>\x15\x00{4}\x18\x06", b"", model_path.read_bytes())
        + NO_BYTE_FALLBACK
    )
    normalizer = SentencePieceNormalizer(
        rule_name="nmt_nfkc", add_dummy_prefix=True, escape_whitespaces=True
    )
    transducer, library = load_both_encoders(
        no_fallback_model + normalizer.serialized_model_proto() + spaces, tmp_path
    )

    @settings(max_examples=60, deadline=None)
    @given(TEXTS)
    def assert_matches_library(texts):
        assert transducer.encode(pa.array(texts, pa.string())).to_pylist() == [
            library.encode(text) for text in texts
        ]

    assert_matches_library()


def serialize_user_defined_pieces(texts: list[str]) -> bytes:
    """Return protobuf fields that add `texts` as user-defined pieces when appended to a model file."""
    entries = (
        b"\n%c%b\x18\x04" % (len(text.encode()), text.encode()) for text in texts
    )
    return b"".join(b"\n%c%b" % (len(entry), entry) for entry in entries)


@pytest.mark.parametrize("rule", ["identity", "nmt_nfkc"])
def test_user_defined_pieces_are_not_merged_or_normalized(model_path, tmp_path, rule):
    normalizer = SentencePieceNormalizer(
        rule_name=rule, add_dummy_prefix=True, escape_whitespaces=True
    )
    model_bytes = (
        model_path.read_bytes()
        + serialize_user_defined_pieces(TAGS)
        + normalizer.serialized_model_proto()
    )
    transducer, library = load_both_encoders(model_bytes, tmp_path)
    fragments = FRAGMENTS | st.sampled_from(
        [*TAGS, " [end of]", "<tur", "urn>", "＜turn＞"]
    )

    @settings(max_examples=60, deadline=None)
    @given(st.lists(st.lists(fragments, max_size=20).map("".join), max_size=40))
    def assert_matches_library(texts):
        ids = transducer.encode(pa.array(texts, pa.string()))
        expected = [library.encode(text) for text in texts]
        assert ids.to_pylist() == expected
        assert transducer.decode(ids).to_pylist() == [
            library.decode(token_ids).encode() for token_ids in expected
        ]

    assert_matches_library()
    full_ids, prefix_ids, _ = transducer.encode(
        pa.array(["a<turn>", "a<tu", "rn>"])
    ).to_pylist()
    assert (
        full_ids[-1] == library.piece_to_id("<turn>") and full_ids[-1] not in prefix_ids
    )


def test_user_defined_pieces_in_unigram_model(model_path, tmp_path):
    # The model scores runs of spaces as -1e9, which is not a real log probability and makes the library's sums lose precision.
    model_bytes = model_path.read_bytes().replace(
        struct.pack("<f", -1e9), struct.pack("<f", -20)
    )
    transducer, library = load_both_encoders(
        model_bytes + serialize_user_defined_pieces(TAGS) + UNIGRAM, tmp_path
    )
    parts = [*TAGS, "<tur", "urn>", "a", " "]
    texts = [first + second + "x" for first in parts for second in parts]
    ids = transducer.encode(pa.array(texts))
    assert ids.to_pylist() == library.encode(texts)
    assert set(library.piece_to_id(TAGS)) <= set(ids.flatten().to_pylist())


def test_unsupported_model_type_raises(model_path, tmp_path):
    with pytest.raises(ValueError, match="neither BPE nor unigram"):
        load_both_encoders(model_path.read_bytes() + BY_WORDS, tmp_path)


def test_edge_cases_round_trip(spark, library):
    transducer = piece_codec.load_transducer()
    texts = [
        *EDGE_CASE_TEXTS,
        "one",
        "a▁b",
        "a" * 50_000,
        random_text(random.Random(0), 500_000, "ab"),
    ]
    encoded = piece_codec.encode(
        documents(spark, list(enumerate(texts)), "token_ids", "note"), transducer
    )
    actual = records(piece_codec.decode(encoded, transducer), "doc_id")
    assert [row["token_ids"] for row in actual] == [
        None if text is None else library.encode(text) for text in texts
    ]
    assert [row["text"] for row in actual] == [
        text and text.replace("▁", " ") for text in texts
    ]
    assert [row["round_trip"] for row in actual] == [text != "a▁b" for text in texts]
    assert actual[0]["note"] == "extra"
    assert (
        records(
            piece_codec.decode(
                piece_codec.encode(documents(spark, []), transducer), transducer
            )
        )
        == []
    )


def test_decode_handles_control_and_invalid_token_ids(spark, library):
    rows = [
        (1, [1, *library.encode("hi"), 2]),
        (2, [264, None, 99_999, -1]),
        (3, [library.piece_to_id("<0xFF>")]),
    ]
    decoded = piece_codec.decode(
        frame(spark, rows, "doc_id int, token_ids array<int>"),
        piece_codec.load_transducer(),
    )
    assert [row["text"] for row in records(decoded, "doc_id")] == [
        "hi",
        "a" + " ⁇ " * 3,
        "�",
    ]


def test_query_matches_library_on_corpus(spark, library):
    docs = read_table_records(data_dir("sf0.001"), "documents")
    actual = records(queries.sentencepiece(spark, data_dir("sf0.001")), "doc_id")
    assert [row["token_ids"] for row in actual] == library.encode(
        [doc["text"] for doc in docs]
    )
    assert all(
        row["round_trip"] and row["n_tokens"] == len(row["token_ids"]) for row in actual
    )
