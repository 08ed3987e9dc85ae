"""Test the rebuilt tokenizer for token ID parity with ``sentencepiece`` and round-trip decoding."""

import os
import struct
from importlib.resources import files
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from provender.llm import piece_model
from provender.llm.queries import PIECE_MODEL, document_tokens
from provender.llm.tokenization import SentencePieceCodec, decode, encode
from tests.support import assert_rows, read_rows

EDGE_CASE_TEXTS = [
    "",
    " ",
    "Hello, world.",
    "  two  spaces  ",
    "a" + " " * 37 + "b",
    "tab\tnew\nline\r\n \n",
    "<s> </s> <unk> <0x41> ⁇",
    "雪 🍷 \U0010ffff \x00 é ﬁ Ａ１",
    "12345.678",
]
FRAGMENTS = [" ", "  ", "\n", "▁", "a", "the", "<s>", "é", "雪", "🜲", "1", "."]


def encode_all(codec, texts):
    return pa.concat_arrays(codec.encode(pa.array(texts, pa.string())))


def field(field_number, content):
    """Encode an integer or bytes value as a protobuf field."""

    def varint(value):
        return (
            bytes([value])
            if value < 128
            else bytes([value % 128 + 128]) + varint(value // 128)
        )

    if isinstance(content, int):
        return varint(field_number * 8) + varint(content)
    return varint(field_number * 8 + 2) + varint(len(content)) + content


def build_unigram_model(byte_fallback, normaliser_spec=b""):
    """Build a serialised unigram model with a synthetic vocabulary."""
    pieces = [("<unk>", 0, piece_model.UNKNOWN), ("<s>", 0, piece_model.CONTROL)]
    pieces += [("[x]", 0, piece_model.USER_DEFINED)]
    pieces += [
        (f"<0x{n:02X}>", 0, piece_model.BYTE) for n in range(256 * byte_fallback)
    ]
    normal_pieces = "▁ab ▁a bc abc ▁ a b c s < > f i 1 A ▁t wo".split()
    pieces += [
        (text, -1.5 - 0.37 * n, piece_model.NORMAL)
        for n, text in enumerate(normal_pieces)
    ]
    piece_fields = (
        field(
            1,
            field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + field(3, piece_type),
        )
        for text, score, piece_type in pieces
    )
    return (
        b"".join(piece_fields)
        + field(2, field(35, int(byte_fallback)))
        + field(3, normaliser_spec)
    )


@pytest.fixture(scope="module")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"], PIECE_MODEL).read_bytes()


@pytest.fixture(scope="module")
def codec(model_file):
    return SentencePieceCodec(model_file)


@pytest.fixture(scope="module")
def original(model_file):
    return SentencePieceProcessor(model_proto=model_file)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=5)
)
def test_codec_matches_sentencepiece_on_arbitrary_text(codec, original, texts):
    ids, parity, _ = encode_all(codec, texts).flatten()
    expected = [original.encode(text) for text in texts]
    assert ids.to_pylist() == expected and all(parity.to_pylist())
    assert codec.decode(ids).to_pylist() == [original.decode(row) for row in expected]


@pytest.mark.parametrize("byte_fallback", [True, False])
@pytest.mark.parametrize("normaliser", ["default", "nfkc", "no_prefix", "keep_spaces"])
def test_unigram_models_match_sentencepiece_for_each_normaliser(
    byte_fallback, normaliser
):
    character_map = (
        files("sentencepiece") / "package_data" / "nmt_nfkc.bin"
    ).read_bytes()
    specs = dict(
        nfkc=field(2, character_map), no_prefix=field(3, 0), keep_spaces=field(4, 0)
    )
    model_file = build_unigram_model(byte_fallback, specs.get(normaliser, b""))
    codec = SentencePieceCodec(model_file)
    reference = SentencePieceProcessor(model_proto=model_file)
    texts = [*EDGE_CASE_TEXTS, "abc abcabc cab", "a[x]b [x]"]
    ids = encode_all(codec, texts).field("token_ids")
    assert ids.to_pylist() == reference.encode(texts)
    assert codec.decode(ids).to_pylist() == [
        reference.decode(row) for row in ids.to_pylist()
    ]


def test_parity_mismatch_flags_only_affected_texts(model_file, monkeypatch):
    real_encode = SentencePieceProcessor.encode

    def faulty_encode(self, words, **options):
        return real_encode(
            self, [word.replace("odd", "even") for word in words], **options
        )

    monkeypatch.setattr(SentencePieceProcessor, "encode", faulty_encode)
    encoded = encode_all(
        SentencePieceCodec(model_file), ["a b", "an odd one", "", "odd"]
    )
    assert encoded.field("parity").to_pylist() == [True, False, True, False]


@pytest.mark.parametrize("content", [b"", b"not a model", field(1, b"\x0a\x7f")])
def test_rejects_invalid_model_files(content):
    with pytest.raises(ValueError):
        SentencePieceCodec(content)


def test_edge_case_rows_round_trip_through_spark(corpus, codec):
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "again",
        "again",
        "long text " * 300_000,
        "x" * 300_000,
        None,
    ]
    docs = corpus(*((None, text) for text in texts)).withColumn(
        "token_ids", F.lit("old")
    )
    encoded_df = encode(docs, codec)
    assert encoded_df.columns == [*docs.columns, "n_tokens", "parity", "round_trip"]
    assert_rows(
        decode(encoded_df.drop("text"), codec).select("text", "parity", "round_trip"),
        [(text, *[None if text is None else True] * 2) for text in texts],
    )


def test_literal_space_marker_is_reported_as_lossy(corpus, codec):
    docs = corpus((1, "a▁b"))
    assert_rows(encode(docs, codec).select("parity", "round_trip"), [(True, False)])
    assert_rows(
        encode(docs, codec, verify=False).select("parity", "round_trip"), [(None, None)]
    )


def test_decode_skips_control_null_and_out_of_range_ids(spark, codec, original):
    ids = [1, None, -5, *original.encode("hi there"), 10**6, 2]
    df = spark.createDataFrame([(ids,), ([],)], "token_ids array<int>")
    assert_rows(decode(df, codec).select("text"), [("hi there",), ("",)])


def test_empty_corpus_returns_no_rows(corpus, codec):
    assert decode(encode(corpus(), codec), codec).collect() == []


def test_job_matches_sentencepiece_on_full_documents(spark, typical_dir, original):
    docs = read_rows(typical_dir, "documents")
    verified_rows = (
        document_tokens(spark, typical_dir).filter("parity AND round_trip").collect()
    )
    assert {row.doc_id: row.token_ids for row in verified_rows} == {
        row["doc_id"]: original.encode(row["text"]) for row in docs
    }
