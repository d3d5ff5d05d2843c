"""Check that ids read from token files match the tokenizer's output on the full texts."""

from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyweek.llm.arrays import to_ragged_bytes
from tallyweek.llm.jobs import BYTE_TOKENIZER_FILE
from tallyweek.llm.stream_vbyte import decode_values, encode_values
from tallyweek.llm.token_files import (
    TextEncoder,
    decode_block,
    read_token_files,
    write_token_files,
)
from tallyweek.llm.word_cache import resolve_tokenizer_path
from tests.llm.corpora import create_corpus_df, odd_rows, read_sample_rows
from tests.support import collect_sorted_tuples

FRAGMENTS = [
    *" \n\t\r\x1c\x1f\x7f\x85\xa0 　'.,aZ5é通🙂",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
    "<|end",
]


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(
        Path(resolve_tokenizer_path(BYTE_TOKENIZER_FILE)).read_text(encoding="utf-8")
    )


def compute_expected_rows(rows, tokenizer_file: str) -> list[tuple]:
    rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, (row[1] or "").encode())
    )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_file))
    ids_per_doc = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for _, text in rows
    ]
    starts = accumulate(map(len, ids_per_doc), initial=0)
    return [
        (start, row[0], len(token_ids), token_ids)
        for row, token_ids, start in zip(rows, ids_per_doc, starts, strict=False)
    ]


def read_stored_rows(spark, output_dir) -> list[tuple]:
    return collect_sorted_tuples(
        read_token_files(spark, str(output_dir)), "start", "doc_id", "n_tokens", "ids"
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 32).flatmap(lambda bits: st.integers(0, (1 << bits) - 1)))
)
def test_stream_vbyte_round_trip(values):
    assert (
        decode_values(*encode_values(np.array(values, np.uint32)), len(values)).tolist()
        == values
    )


def test_stream_vbyte_byte_layout():
    control, data = encode_values(np.array([0x01, 0x0302, 0x060504, 0x0A090807, 0xFF]))
    assert (control.tolist(), data.tolist()) == (
        [0b11100100, 0],
        [*range(1, 11), 0xFF, 0, 0, 0],
    )


@settings(max_examples=1000, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_word_splitting_preserves_token_ids(encoder, texts):
    ids, offsets = encoder.encode(*to_ragged_bytes(pa.array(texts)))
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


def test_blocks_are_sorted_frequency_ranked_compact_and_validated(
    spark, sample_dir, tmp_path
):
    rows = read_sample_rows(sample_dir)
    write_token_files(
        create_corpus_df(spark, rows),
        str(tmp_path),
        resolve_tokenizer_path(BYTE_TOKENIZER_FILE),
        2,
        block_bytes=100_000,
    )
    expected = compute_expected_rows(rows, BYTE_TOKENIZER_FILE)
    assert read_stored_rows(spark, tmp_path) == expected

    blocks = [path.read_bytes() for path in sorted((tmp_path / "blocks").iterdir())]
    documents, ranks = (
        np.concatenate(parts) for parts in zip(*map(decode_block, blocks), strict=True)
    )
    assert len(blocks) > 20 and documents["doc_id"].tolist() == [
        row[1] for row in expected
    ]
    assert (np.diff(np.bincount(ranks)) <= 0).all()
    assert sum(map(len, blocks)) < 1.6 * len(ranks)
    with pytest.raises(ValueError, match="intact"):
        decode_block(blocks[0][:-1])


def test_other_tokenizers_fall_back_to_full_text_encoding(spark, sample_dir, tmp_path):
    rows = [*read_sample_rows(sample_dir)[:20], (-1, "  ")]
    write_token_files(
        create_corpus_df(spark, rows),
        str(tmp_path),
        resolve_tokenizer_path("word_bpe_49k.json"),
        2,
    )
    assert read_stored_rows(spark, tmp_path) == compute_expected_rows(
        rows, "word_bpe_49k.json"
    )


@pytest.mark.parametrize("make_rows", [odd_rows, list])
def test_handles_edge_case_rows_and_empty_table(spark, tmp_path, make_rows):
    write_token_files(
        create_corpus_df(spark, make_rows()),
        str(tmp_path),
        resolve_tokenizer_path(BYTE_TOKENIZER_FILE),
        2,
    )
    assert read_stored_rows(spark, tmp_path) == compute_expected_rows(
        make_rows(), BYTE_TOKENIZER_FILE
    )
