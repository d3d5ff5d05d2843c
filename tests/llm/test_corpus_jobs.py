"""Tests that compare corpus jobs with their SQL definitions or with independently computed digests."""

import hashlib
import zlib

import duckdb
import numpy as np
import pytest
import sentencepiece

from tallyweek.llm import jobs
from tallyweek.llm.definitions import SQL_DEFINITIONS
from tallyweek.llm.word_cache import resolve_tokenizer_path
from tests.llm import test_personal_data, test_substring_dedup, test_token_files
from tests.llm.corpora import read_sample_rows
from tests.support import collect_sorted_tuples


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return str(data_root / "sf0.001")


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


@pytest.mark.parametrize("name", sorted(SQL_DEFINITIONS))
def test_job_matches_sql_definition(spark, sample_dir, name):
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'"
        )
    expected = connection.execute(SQL_DEFINITIONS[name])
    actual_df = getattr(jobs, name)(spark, sample_dir)
    assert actual_df.columns == [column[0] for column in expected.description]
    assert collect_sorted_tuples(actual_df) == sorted(expected.fetchall())


def test_repeated_passages(spark, folder):
    expected = [
        (doc_id, size, size - len(deduped_text), len(spans), sha256(deduped_text))
        for doc_id, (
            size,
            spans,
            deduped_text,
        ) in test_substring_dedup.brute_force_substring_dedup(
            read_sample_rows(folder), 50
        ).items()
    ]
    assert collect_sorted_tuples(jobs.repeated_passages(spark, folder)) == expected


def test_document_shards(spark, folder):
    actual = collect_sorted_tuples(jobs.document_shards(spark, folder))
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "key")
        for doc_id, text in sorted(read_sample_rows(folder))
    ]
    assert [row[:4] for row in actual] == expected
    assert all(
        0 <= shard < 24 and shard_after_resize in (shard, 24)
        for *_, shard, _, shard_after_resize in actual
    )


def test_token_file_contents(spark, folder):
    expected = [
        (doc_id, start, count, zlib.crc32(np.array(ids, "<u4").tobytes()))
        for start, doc_id, count, ids in test_token_files.compute_expected_rows(
            read_sample_rows(folder), jobs.BYTE_TOKENIZER_FILE
        )
    ]
    assert collect_sorted_tuples(jobs.token_file_contents(spark, folder)) == expected


def test_piece_round_trip(spark, folder):
    processor = sentencepiece.SentencePieceProcessor(
        model_file=resolve_tokenizer_path(jobs.PIECE_MODEL_FILE)
    )
    expected = [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(processor.decode(ids)),
            len(text.encode()),
        )
        for doc_id, text in sorted(read_sample_rows(folder))
        for ids in [processor.encode(text)]
    ]
    assert collect_sorted_tuples(jobs.piece_round_trip(spark, folder)) == expected


def test_personal_data_spans(spark, sample_dir):
    texts = dict(read_sample_rows(sample_dir))
    actual = jobs.personal_data_spans(spark, sample_dir).collect()
    assert len(actual) == len(texts)
    for row in actual:
        spans = test_personal_data.plain_spans(texts[row.doc_id])
        span_strings = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert row.base_sha256 == sha256(",".join(span_strings))
        assert set(span_strings) <= set(row.spans.split(",")) and bool(
            span_strings
        ) == bool(row.spans)


def test_language_mixture(spark, large_dir):
    languages_df = jobs.read_table(spark, large_dir, "documents").select(
        "doc_id", "lang"
    )
    rates = (
        jobs.language_mixture(spark, large_dir).join(languages_df, "doc_id").toPandas()
    )
    assert (
        len(rates) == languages_df.count()
        and (rates.domain == rates.lang).mean() > 0.93
    )
    sampled_tokens = (rates.copies * rates.n_tokens).groupby(rates.lang).sum()
    assert (sampled_tokens / sampled_tokens.sum()).to_dict() == pytest.approx(
        jobs.LANGUAGE_WEIGHTS, abs=0.02
    )
