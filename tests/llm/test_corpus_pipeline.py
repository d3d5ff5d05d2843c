"""Tests for the corpus pipeline, where each stage consumes the previous stage's output."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size, split

import corpus_pipeline
from tallyweek.llm import jobs
from tallyweek.llm.corpus import write_step
from tests.llm.corpora import create_corpus_df, odd_rows
from tests.llm.test_jaccard_join import compute_expected_components
from tests.support import collect_sorted_tuples


def test_each_stage_filters_previous_stage_output(spark, sample_dir):
    stage_dfs = [jobs.read_table(spark, sample_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        stage_dfs.append(write_step(stage(spark, stage_dfs[-1], sample_dir)))
        assert (
            stage_dfs[-1].dtypes == stage_dfs[0].dtypes
            and stage_dfs[-1].exceptAll(stage_dfs[-2]).isEmpty()
        )
    _, high_quality, exact_deduped, near_deduped, sampled = (
        dict(collect_sorted_tuples(df, "doc_id", "text")) for df in stage_dfs
    )

    labels = collect_sorted_tuples(
        jobs.read_table(spark, sample_dir, "labels"), "doc_id", "quality"
    )
    assert sum(
        (doc_id in high_quality) == quality for doc_id, quality in labels
    ) >= 0.98 * len(labels)
    assert (
        set(exact_deduped)
        == set({text: doc_id for doc_id, text in high_quality.items()}.values())
        < set(high_quality)
    )
    assert (
        set(near_deduped)
        == {root for _, _, root in compute_expected_components(exact_deduped.items())}
        < set(exact_deduped)
    )
    word_counts = dict(
        stage_dfs[-1].groupBy("lang").agg(F.sum(size(split("text", r"\s+")))).collect()
    )
    shares = {
        lang: count / sum(word_counts.values()) for lang, count in word_counts.items()
    }
    assert shares == pytest.approx(jobs.LANGUAGE_WEIGHTS, abs=0.05)
    assert collect_sorted_tuples(corpus_pipeline.run(spark, sample_dir), "doc_id") == [
        (doc_id,) for doc_id in sampled
    ]


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_cases_and_empty_input(spark, sample_dir, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs_df = create_corpus_df(spark, odd_rows())
    result_df = write_step(stage(spark, docs_df, sample_dir))
    assert result_df.count() > 0
    assert name == "sentencepiece" or (
        result_df.dtypes == docs_df.dtypes
        and set(result_df.collect()) <= set(docs_df.collect())
    )
    assert stage(spark, create_corpus_df(spark, []), sample_dir).isEmpty()
