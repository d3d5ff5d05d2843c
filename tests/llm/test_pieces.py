"""Compare SentencePiece ids, source spans and decoded text with the reference library."""

from functools import cache
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyweek.llm.arrays import to_ragged_bytes
from tallyweek.llm.jobs import PIECE_MODEL_FILE
from tallyweek.llm.piece_normalizer import (
    CHARACTER_MAP,
    NORMALIZER,
    PIECE_TYPE,
    PIECES,
    TRAINER,
    iter_protobuf_fields,
)
from tallyweek.llm.pieces import (
    BYTE,
    USER_DEFINED,
    PieceEncoder,
    decode_pieces,
    encode_pieces,
)
from tallyweek.llm.word_cache import resolve_tokenizer_path
from tests.llm.corpora import create_corpus_df, odd_rows, read_sample_rows

FRAGMENTS = [
    *" \n\t\x00\x07\xa0　​▁aeZ5éﬁ㍿½¨ｶﾞ́通🙂\U0002000b",
    "  ",
    " the",
    "<s>",
    "<ﬁx>",
    "한",
]


def field(field_number: int, value: bytes | int) -> bytes:
    def encode_varint(n: int) -> bytes:
        return (
            bytes([n]) if n < 0x80 else bytes([n & 0x7F | 0x80]) + encode_varint(n >> 7)
        )

    if isinstance(value, int):
        return encode_varint(field_number << 3) + encode_varint(value)
    return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value


@cache
def encoder_for(variant: str) -> PieceEncoder:
    """Build an encoder from the bundled model with the variant's normalization and vocabulary overrides."""
    model = Path(resolve_tokenizer_path(PIECE_MODEL_FILE)).read_bytes()
    normalizer_spec = sentencepiece.SentencePieceNormalizer(
        rule_name="nmt_nfkc"
    ).serialized_normalizer_spec()
    char_map_field = field(
        NORMALIZER,
        field(
            CHARACTER_MAP, dict(iter_protobuf_fields(normalizer_spec))[CHARACTER_MAP]
        ),
    )
    model_without_byte_pieces = b"".join(
        field(field_number, value)
        for field_number, value in iter_protobuf_fields(model)
        if field_number != PIECES
        or dict(iter_protobuf_fields(value)).get(PIECE_TYPE) != BYTE
    )
    variants = {
        "as given": model,
        "character map": model + char_map_field,
        "trimmed spaces": model + char_map_field + field(NORMALIZER, field(4, 1)),
        "no dummy space": model + field(NORMALIZER, field(3, 0) + field(4, 1)),
        "space as suffix": model + char_map_field + field(TRAINER, field(24, 1)),
        "own symbol": model
        + char_map_field
        + field(PIECES, field(1, "<ﬁx>".encode()) + field(PIECE_TYPE, USER_DEFINED)),
        "no bytes": model_without_byte_pieces
        + char_map_field
        + field(TRAINER, field(35, 0)),
    }
    return PieceEncoder(variants[variant])


def encode_with_sentencepiece(processor, text: str) -> list[tuple]:
    encoding = processor.encode_as_offset_mapping(text.encode())
    return [
        (piece_id, *span)
        for piece_id, span in zip(encoding["ids"], encoding["offsets"], strict=True)
    ]


@pytest.mark.parametrize(
    "variant",
    [
        "as given",
        "character map",
        "trimmed spaces",
        "no dummy space",
        "space as suffix",
        "own symbol",
        "no bytes",
    ],
)
@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=15).map("".join),
        min_size=1,
        max_size=3,
    )
)
def test_ids_and_spans_match_sentencepiece(variant, texts):
    encoder = encoder_for(variant)
    *columns, offsets = encoder.encode(*to_ragged_bytes(pa.array(texts)))
    pieces = list(zip(*(column.tolist() for column in columns), strict=True))
    expected = [encode_with_sentencepiece(encoder.processor, text) for text in texts]
    assert [pieces[start:end] for start, end in pairwise(offsets)] == expected


def test_corpus_round_trip_with_edge_case_rows(spark, sample_dir):
    rows = read_sample_rows(sample_dir) + odd_rows()
    model_path = resolve_tokenizer_path(PIECE_MODEL_FILE)
    processor = sentencepiece.SentencePieceProcessor(model_file=model_path)
    expected = [
        (doc_id, processor.encode(text or ""), len((text or "").encode()))
        for doc_id, text in rows
    ]
    encoded_df = encode_pieces(
        create_corpus_df(spark, rows), model_path, with_decoded=True
    )
    encoded_rows = encoded_df.toArrow().to_pylist()

    summaries = [
        (row["doc_id"], row["ids"], max(row["ends"], default=0)) for row in encoded_rows
    ]
    assert sorted(summaries, key=str) == sorted(expected, key=str)
    assert all(row["starts"] == [0, *row["ends"]][:-1] for row in encoded_rows)
    assert all(
        row["decoded"] == (processor.decode(row["ids"]) or "") for row in encoded_rows
    )
    decoded_rows = sorted(
        str(tuple(row)) for row in decode_pieces(encoded_df, model_path).collect()
    )
    assert decoded_rows == sorted(
        str((row["doc_id"], row["decoded"])) for row in encoded_rows
    )


def test_handles_empty_input_and_null_ids(spark):
    model_path = resolve_tokenizer_path(PIECE_MODEL_FILE)
    assert decode_pieces(
        encode_pieces(create_corpus_df(spark, []), model_path), model_path
    ).isEmpty()
    missing_ids_df = spark.createDataFrame(
        [(1, None), (2, []), (3, [None])], "doc_id long, ids array<int>"
    )
    assert [
        row.text for row in decode_pieces(missing_ids_df, model_path).collect()
    ] == [""] * 3
