"""Jobs that run each corpus operator with production settings, given a Spark session and a data directory.

The directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality) for a subset of them,
and ``embeddings`` (vec_id, embedding). Full texts and token ids are replaced by digests in the results.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    broadcast,
    coalesce,
    col,
    concat_ws,
    crc32,
    get,
    lit,
    map_from_arrays,
    octet_length,
    sha2,
    size,
    transform,
    try_element_at,
)

from tallyweek.llm.corpus import (
    deduplicate_by_id,
    deterministic_sample,
    text_or_empty,
    select_texts,
)
from tallyweek.llm.exact_dedup import find_exact_duplicates
from tallyweek.llm.jaccard_join import JaccardJoin
from tallyweek.llm.mixing import fit_mixture
from tallyweek.llm.personal_data import (
    find_personal_data,
    fit_span_model,
    label_by_patterns,
)
from tallyweek.llm.personal_patterns import PII_KINDS
from tallyweek.llm.pieces import encode_pieces
from tallyweek.llm.quality import QUALITY_THRESHOLD, score_quality
from tallyweek.llm.sharding import assign_shards, rendezvous_shard
from tallyweek.llm.substring_dedup import remove_repeated_passages
from tallyweek.llm.token_files import read_token_files, write_token_files
from tallyweek.llm.top_k_search import quantize, find_top_inner_products
from tallyweek.llm.word_cache import resolve_tokenizer_path
from tallyweek.workspace import get_job_folder

BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
LANGUAGE_WEIGHTS = {"en": 0.45, "de": 0.2, "fr": 0.2, "es": 0.15}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out as the test set."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def load_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ids of the training documents labelled as high quality."""
    return (
        read_table(spark, data_dir, "labels")
        .filter((col("quality") == 1) & ~is_held_out())
        .select("doc_id")
    )


def load_language_examples(
    spark: SparkSession, data_dir: str, max_examples: int = 5000
) -> DataFrame:
    """Sample up to ``max_examples`` trusted documents, with their language as ``domain``."""
    sampled_ids = broadcast(
        deterministic_sample(load_trusted_ids(spark, data_dir), max_examples, "doc_id")
    )
    examples = read_table(spark, data_dir, "documents").join(
        sampled_ids, "doc_id", "left_semi"
    )
    return examples.select("text", col("lang").alias("domain"))


def piece_digests() -> list[Column]:
    """Return columns for the token count and the SHA-256 digests of the token ids and decoded text."""
    return [
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 10, query_every: int = 100
) -> DataFrame:
    """Find the ``k`` nearest neighbours by quantised inner product for one in ``query_every`` embeddings."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(col("embedding")).alias("vector")
    )
    return find_top_inner_products(
        vectors.filter(col("vec_id") % query_every == 0), vectors, k
    )


def language_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's language posteriors, and its sampling rate and copy count for the target weights."""
    docs = read_table(spark, data_dir, "documents")
    mixture = fit_mixture(
        docs, load_language_examples(spark, data_dir), LANGUAGE_WEIGHTS
    )
    posteriors = map_from_arrays(
        lit(mixture.domains).cast("array<string>"), "posteriors"
    )
    posterior_cols = (
        try_element_at(posteriors, lit(lang)).alias(f"p_{lang}")
        for lang in LANGUAGE_WEIGHTS
    )
    return mixture.rates.select(
        "doc_id", "n_tokens", "domain", *posterior_cols, "rate", "copies"
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, min_bytes: int = 50
) -> DataFrame:
    """Return how much of each document duplicates an earlier one, and a digest of the remaining text."""
    removed_bytes = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents"), min_bytes
    ).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Return each document's shard and slot, and its shard if one more is added. Sizes include an 8-byte id."""
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 8).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded = assign_shards(records, "doc_id", shards, order_by=["doc_id"])
    return sharded.withColumn(
        "grown_shard", rendezvous_shard(col("doc_id"), shards + 1)
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at 80% Jaccard similarity on five-word shingles."""
    return JaccardJoin(read_table(spark, data_dir, "documents")).components()


def token_file_contents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as binary token files, then read back each document's offset, token count and checksum."""
    token_dir = get_job_folder(spark, output_dir)
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER_FILE, tokenizer_dir)
    write_token_files(
        read_table(spark, data_dir, "documents"), token_dir, tokenizer_path, end_id=2
    )
    stored = read_token_files(spark, token_dir, packed=True)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with SentencePiece; ``n_source_bytes`` is the input length its pieces span."""
    model_path = resolve_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir)
    n_source_bytes = coalesce(
        try_element_at("ends", lit(-1)) - get("starts", 0), lit(0)
    ).cast("long")
    encoded = encode_pieces(
        read_table(spark, data_dir, "documents"), model_path, with_decoded=True
    )
    return encoded.select(
        "doc_id", *piece_digests(), n_source_bytes.alias("n_source_bytes")
    )


def personal_data_spans(
    spark: SparkSession, data_dir: str, max_documents: int = 20_000
) -> DataFrame:
    """Detect PII spans in each document, using a model trained on sections of up to ``max_documents`` documents."""
    docs = read_table(spark, data_dir, "documents")
    sampled_ids = broadcast(
        deterministic_sample(docs.select("doc_id"), max_documents, "doc_id")
    )
    model = fit_span_model(
        label_by_patterns(docs.join(sampled_ids, "doc_id", "left_semi"))
    )

    def format_spans(spans_col: str) -> Column:
        return array_join(
            transform(
                spans_col, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_pattern_spans(kind: str) -> Column:
        return (
            size(F.filter("pattern_spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_personal_data(docs, model).select(
        "doc_id",
        *map(count_pattern_spans, PII_KINDS),
        sha2(format_spans("pattern_spans"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on the high-quality documents outside the test set."""
    scores = score_quality(
        read_table(spark, data_dir, "documents"), load_trusted_ids(spark, data_dir)
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, the id retained for that group, and a digest of the text."""
    texts = deduplicate_by_id(select_texts(read_table(spark, data_dir, "documents")))
    return find_exact_duplicates(texts).join(
        texts.select("doc_id", sha2("text", 256).alias("text_sha256")), "doc_id"
    )


JOBS = [
    quality_scores,
    exact_duplicate_groups,
    near_duplicate_groups,
    repeated_passages,
    personal_data_spans,
    language_mixture,
    document_shards,
    piece_round_trip,
    token_file_contents,
    nearest_vectors,
]
