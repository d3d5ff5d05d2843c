"""Small synthetic corpora for tests."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

# Extra input columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "score",
    "bucket",
    "start",
    "ids",
    "spans",
    "row",
    "count",
    "rate",
    "copies",
    "host",
    "kept",
    "a.b",
]


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "né",
        "ru",
        "sta",
        "ob",
        "ün",
        "ti",
        "ve",
        "an",
        "dre",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def odd_rows() -> list[tuple]:
    """Return edge cases: nulls, blanks, ties, duplicate rows and IDs, extreme IDs, unusual characters, long texts."""
    shared_text = generate_text(1, 80)
    long_text = generate_text(2, 200_000)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, shared_text),
        (4, shared_text),
        (5, shared_text),
        (6, "Short"),
        (6, "short"),
        (7, "SHORT"),
        (None, shared_text),
        (None, None),
        (-(1 << 63), f"{generate_text(3, 30)} {shared_text}"),
        ((1 << 63) - 1, apply_random_edits(shared_text, 1, 1)),
        (
            8,
            "nul\x00 tab\t nbsp   x 通販 🙂 ﬁ é ▁ ▁▁a  b　 <|endoftext|> <s> it's we'll ..\n\n x.\nY ",
        ),
        (9, long_text),
        (10, f"{long_text} and more"),
        (11, "x" * 300_000),
        (12, "x" * 200_000 + "y"),
    ]


def create_corpus_df(spark, rows, num_partitions: int = 3):
    """Create a DataFrame from ``(doc_id, text)`` rows, adding ``CONFLICTING_COLUMNS``."""
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    extra_cols = {
        name: pa.array([None if i % 2 else name for i in range(len(rows))], pa.string())
        for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(
        pa.table({"text": texts, **extra_cols, "doc_id": ids})
    ).repartition(num_partitions)


def get_texts_by_id(rows) -> dict[int, str]:
    """Map each document ID to its text, normalizing ``rows`` as the operators keyed on ``doc_id`` do.

    Null IDs are dropped, null texts become empty strings, and a duplicate ID keeps its maximum text.
    """
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def read_sample_rows(data_dir) -> list[tuple]:
    return [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    ]


def get_shingles(text: str, width: int = 5) -> set:
    words = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    }
