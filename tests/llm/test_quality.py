"""Tests for the quality classifier trained with positive-unlabeled (PU) learning."""

import numpy as np
import pytest
from pyspark.sql.functions import col, nullifzero, when, xxhash64

from tallyweek.llm import jobs
from tallyweek.llm.quality import (
    drop_low_quality,
    fit_quality_model,
    extract_corpus_features,
    score_quality,
)
from tests.llm.corpora import create_corpus_df, odd_rows, generate_text
from tests.support import collect_sorted_tuples


def generate_low_quality_text(seed: int) -> str:
    """Generate synthetic, deliberately corrupted text."""
    words = generate_text(seed, 60 + seed % 200).split()
    return [
        " ### ".join(words),
        "!! ".join(words).upper(),
        " ".join(sorted(words[:4] * 30)),
    ][seed % 3]


@pytest.mark.parametrize("good_tenths", [4, 8])
def test_estimates_prior_and_drops_low_quality_without_negative_labels(
    spark, good_tenths
):
    rows = [
        (
            i,
            (
                generate_text(i, 60 + i % 200)
                if i % 10 < good_tenths
                else generate_low_quality_text(i)
            ),
        )
        for i in range(3000)
    ]
    docs_df = create_corpus_df(spark, rows)
    positives_df = (
        spark.range(3000).toDF("doc_id").where(col("doc_id") % 10 < good_tenths)
    )
    model = fit_quality_model(
        extract_corpus_features(
            docs_df, positives_df.where(xxhash64("doc_id") % 3 == 0)
        ),
        max_examples=1500,
    )
    assert model.prior == pytest.approx(good_tenths / 10, abs=0.03)
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert (
        len(
            set(collect_sorted_tuples(filtered_df, "doc_id"))
            ^ set(collect_sorted_tuples(positives_df))
        )
        <= 15
    )


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_held_out_accuracy(spark, data_root, size):
    labels_df = jobs.read_table(spark, data_root / size, "labels")
    held_out_pdf = (
        jobs.quality_scores(spark, data_root / size)
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert np.mean(held_out_pdf.predicted[held_out_pdf.quality == 1]) >= 0.97
    assert np.mean(held_out_pdf.predicted == held_out_pdf.quality) >= 0.95


def test_held_out_and_negative_labels_do_not_affect_scores(spark, sample_dir, tmp_path):
    docs_df, labels_df = (
        jobs.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    docs_df.drop("lang", "source").write.parquet(f"{tmp_path}/documents.parquet")
    perturbed_label = when(jobs.is_held_out(), 1 - col("quality")).otherwise(
        nullifzero("quality")
    )
    labels_df.withColumn("quality", perturbed_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert collect_sorted_tuples(
        jobs.quality_scores(spark, tmp_path)
    ) == collect_sorted_tuples(jobs.quality_scores(spark, sample_dir))


def test_handles_edge_case_rows_and_empty_tables(spark):
    docs_df = create_corpus_df(spark, odd_rows())
    trusted_df = spark.createDataFrame([(4,), (4,), (1,), (None,), (9,)], "doc_id long")
    scores = collect_sorted_tuples(score_quality(docs_df, trusted_df))
    assert [row[0] for row in scores] == [
        row[0] for row in collect_sorted_tuples(docs_df, "doc_id")
    ]
    assert all(0 <= score <= 1 for _, score in scores)
    assert [dict(scores)[doc_id] for doc_id in (1, 2, 3)] == [0, 0, 0] and dict(scores)[
        4
    ] == dict(scores)[5] > 0.3
    assert {
        score
        for _, score in collect_sorted_tuples(
            score_quality(docs_df, trusted_df.limit(0))
        )
    } == {0, 0.5}
    assert score_quality(create_corpus_df(spark, []), trusted_df).isEmpty()
