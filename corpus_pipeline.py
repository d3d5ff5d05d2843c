"""Corpus pipeline from raw documents to token ids: filter, deduplicate, mix and tokenize.

Each stage takes a session, the previous stage's output, and the directory of input tables, whose labels
are used to train the two classifiers. All but the last return a subset of their input rows with all columns.

Null and blank texts are dropped in the first stage. The second stage drops rows with a null id and also
deduplicates by id. Texts may have any length, and an empty input produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyweek.llm.corpus import write_step
from tallyweek.llm.exact_dedup import drop_exact_duplicates
from tallyweek.llm.jaccard_join import drop_near_duplicates
from tallyweek.llm.jobs import (
    LANGUAGE_WEIGHTS,
    PIECE_MODEL_FILE,
    load_language_examples,
    piece_digests,
    read_table,
    load_trusted_ids,
)
from tallyweek.llm.mixing import sample_mixture, fit_mixture
from tallyweek.llm.pieces import encode_pieces
from tallyweek.llm.quality import (
    drop_low_quality,
    fit_quality_model,
    extract_corpus_features,
)
from tallyweek.llm.word_cache import resolve_tokenizer_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with no words."""
    model = fit_quality_model(
        extract_corpus_features(
            read_table(spark, sf_dir, "documents"), load_trusted_ids(spark, sf_dir)
        )
    )
    return drop_low_quality(docs, model)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, keeping the largest id. Null text is treated as an empty string."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates (80% five-word shingle similarity), keeping each cluster's smallest id and blank texts."""
    return drop_near_duplicates(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample languages to their target weights without replacement, dropping documents with no words."""
    return sample_mixture(
        docs,
        fit_mixture(
            docs, load_language_examples(spark, sf_dir), LANGUAGE_WEIGHTS, max_rate=1.0
        ),
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's SentencePiece ids and byte spans, with digests of the ids and the decoded text."""
    encoded_df = encode_pieces(
        docs, resolve_tokenizer_path(PIECE_MODEL_FILE), with_decoded=True
    )
    return encoded_df.select("doc_id", *piece_digests(), "ids", "starts", "ends")


STAGES = [
    ("quality_filter", filter_quality),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_languages),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each is written as Parquet to the shared folder and read by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = write_step(stage(spark, docs, sf_dir))
    return docs
