"""Read and write a tokenized corpus as compact binary files of token ids.

Token ids are replaced by their frequency rank in the corpus, most frequent first, so that most take one
byte in :mod:`~tallyweek.llm.stream_vbyte`. An output folder contains:

- ``ranks``: Parquet with the ``token_id`` and ``count`` of each ``rank``.
- ``blocks/<part>-<number>.bin``: whole documents, in ascending ``doc_id`` order by file name. The header
  (:data:`HEADER_FORMAT`) is followed by an int64 id, a null flag and a uint32 token count per document,
  then the control bytes and then the data bytes.
- ``index``: Parquet with each block's ``file``, ``n_docs``, ``n_tokens`` and ``start``, the number of
  tokens before it. It is committed last, and readers open only the files that it lists.
"""

import json
import os
import struct
import uuid
import zlib
from functools import partial
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode
from tokenizers import Tokenizer, pre_tokenizers

from tallyweek.llm.arrays import (
    Batches,
    binary_column,
    list_column,
    lengths_to_offsets,
    to_ragged_bytes,
    concat_ranges,
    split_batches,
    iter_rows,
)
from tallyweek.llm.corpus import select_texts, count_text_bytes, write_step
from tallyweek.llm.stream_vbyte import decode_values, encode_values
from tallyweek.llm.word_cache import WordCache, to_ragged_ids
from tallyweek.sources.files import get_task_filesystem

MAGIC = b"TOKBLK01"
# Magic bytes, document count, token count, and the CRC-32 of the block body.
HEADER_FORMAT = "<8sQQI"
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("n_tokens", "<u4")])

PART_BYTES = 64 << 20
STAGED_BLOCK_SCHEMA = "part int, number int, before long, n_tokens long, documents binary, ids binary, counts map<int, long>"

# Latin, Greek, Cyrillic, Han and Hangul characters that are letters in every Unicode version.
LETTER_RUN_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ǵΑ-ΡΣ-ώА-я一-龥가-힣]+$"
WORDS_PER_CALL = 200
# The byte that delimits words batched into one tokenizer call, and its token in a byte-level vocabulary.
SEPARATOR, SEPARATOR_TOKEN = "\0", "Ā"


def write_token_files(
    docs_df: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    block_bytes: int = 2 << 20,
) -> None:
    """Encode every row with a ``tokenizers`` file, append ``end_id``, and write the ids to a new ``output_dir``.

    No special tokens are added. A block covers about ``block_bytes`` of text, and longer texts are never
    split. A null text is treated as empty, so it yields only the end id. Null ids sort first, and rows
    with duplicate ids are all written, ordered by text. Other columns are ignored, and an empty corpus
    produces a folder without blocks.
    """
    spark = docs_df.sparkSession
    texts_df = select_texts(docs_df)
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    total_bytes = count_text_bytes(texts_df)
    n_partitions = max(
        -(-total_bytes // PART_BYTES),
        min(spark.sparkContext.defaultParallelism, total_bytes // block_bytes + 1),
    )
    staged_df = write_step(
        texts_df.repartitionByRange(n_partitions, "doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(
            partial(
                _stage_blocks,
                definition=definition,
                end_id=end_id,
                block_bytes=block_bytes,
            ),
            STAGED_BLOCK_SCHEMA,
        )
    )

    # Both results are small enough to collect: one row per vocabulary id, and one per partition.
    counts_df = staged_df.select(explode("counts").alias("token_id", "count"))
    ranks = counts_df.groupBy("token_id").agg(F.sum("count").alias("count")).toArrow()
    ranks = ranks.sort_by([("count", "descending"), ("token_id", "ascending")])
    partition_totals = dict(
        sorted(staged_df.groupBy("part").agg(F.sum("n_tokens")).collect())
    )
    partition_starts = dict(
        zip(
            partition_totals,
            accumulate(partition_totals.values(), initial=0),
            strict=False,
        )
    )

    ranks_df = spark.createDataFrame(
        ranks.append_column("rank", pa.array(np.arange(len(ranks), dtype=np.int32)))
    )
    ranks_df.coalesce(1).write.parquet(f"{output_dir}/ranks")
    filesystem, path = get_task_filesystem(spark, f"{output_dir}/blocks")
    filesystem.create_dir(path)
    layout = spark.sparkContext.broadcast(
        (ranks["token_id"].to_numpy(), partition_starts)
    )
    index_df = staged_df.drop("counts").mapInArrow(
        partial(_write_blocks, system=filesystem, path=path, layout=layout),
        "file string, start long, n_docs long, n_tokens long",
    )
    index_df.write.parquet(f"{output_dir}/index")


def read_token_files(
    spark: SparkSession, input_dir: str, packed: bool = False
) -> DataFrame:
    """Read the ``doc_id``, ``start``, ``n_tokens`` and ``ids`` of every document, failing on a corrupt block.

    ``ids`` is an array, or with ``packed`` a binary column of little-endian unsigned 32-bit integers.
    """
    ids_by_rank = (
        spark.read.parquet(f"{input_dir}/ranks")
        .toArrow()
        .sort_by("rank")["token_id"]
        .to_numpy()
    )
    filesystem, path = get_task_filesystem(spark, f"{input_dir}/blocks")
    index_df = spark.read.parquet(f"{input_dir}/index").select("file", "start")
    return index_df.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "file"
    ).mapInArrow(
        partial(
            _read_blocks,
            system=filesystem,
            path=path,
            by_rank=ids_by_rank,
            packed=packed,
        ),
        f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}",
    )


def encode_block(documents: np.ndarray, ranks: np.ndarray) -> bytes:
    body = b"".join(section.tobytes() for section in (documents, *encode_values(ranks)))
    return (
        struct.pack(HEADER_FORMAT, MAGIC, len(documents), len(ranks), zlib.crc32(body))
        + body
    )


def decode_block(block: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Decode a block into :data:`DOCUMENT_DTYPE` records and token ranks. Needs no Spark, so data loaders can call it."""
    magic, n_docs, n_tokens, checksum = struct.unpack_from(HEADER_FORMAT, block)
    body = np.frombuffer(block, np.uint8, offset=struct.calcsize(HEADER_FORMAT))
    if magic != MAGIC or zlib.crc32(body) != checksum:
        raise ValueError("This is not an intact block of token ids.")
    documents, control, data = np.split(
        body,
        lengths_to_offsets([n_docs * DOCUMENT_DTYPE.itemsize, -(-n_tokens // 4)])[1:],
    )
    return documents.view(DOCUMENT_DTYPE), decode_values(control, data, n_tokens)


class TextEncoder:
    """Encode texts to the same ids that the ``tokenizers`` library produces for whole texts.

    A plain byte-level tokenizer never merges across certain boundaries, so texts are split there and
    each distinct word is encoded once and cached. Any other tokenizer receives whole texts.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        self.cuts_words = (
            config["normalizer"] is None
            and (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
            == ("ByteLevel", False)
            and pre_tokenizer.get("use_regex", True)
        )
        model = config["model"]
        self.joins_words = (
            self.cuts_words
            and model["type"] == "BPE"
            and not any(
                map(
                    model.get,
                    [
                        "dropout",
                        "continuing_subword_prefix",
                        "end_of_word_suffix",
                        "ignore_merges",
                    ],
                )
            )
            and [token for token in model["vocab"] if SEPARATOR_TOKEN in token]
            == [SEPARATOR_TOKEN]
        )
        self.unsplit = Tokenizer(self.tokenizer.model)
        self.unsplit.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        self.added = [token["content"].encode() for token in config["added_tokens"]]
        self.cache = WordCache()

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode a ragged array of UTF-8 texts, returning the token ids and per-text offsets."""
        is_word_start = np.zeros(len(data), bool)
        if self.cuts_words:
            is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
            # All non-ASCII whitespace starts with the byte C2 or E1 to E3.
            is_non_space = (data > 0x20) & (data != 0xC2) & (data - np.uint8(0xE1) > 2)
            is_word_start[1:] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
            is_word_start[:-1] |= (data[:-1] == 0x20) & is_non_space[1:]
            is_word_start[2:] |= (
                is_non_space[:-2]
                & (data[:-2] < 0x80)
                & (data[1:-1] == 0x0A)
                & is_non_space[2:]
            )
            content = data.tobytes()
            for token in (token for token in self.added if token in content):
                for start, end in pairwise(offsets.tolist()):
                    is_word_start[start:end] &= content.find(token, start, end) < 0
        return self.cache.encode(data, offsets, is_word_start, self._encode_words)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words. The pre-tokenizer never splits a run of letters, so such words bypass it and are batched."""
        is_run = (
            pc.match_substring_regex(words, LETTER_RUN_PATTERN).to_numpy(
                zero_copy_only=False
            )
            & self.joins_words
        )
        texts = words.to_numpy(zero_copy_only=False)
        run_chunks = np.array_split(texts[is_run], 1 + is_run.sum() // WORDS_PER_CALL)
        run_ids, _ = _encode_texts(
            self.unsplit, [SEPARATOR.join([*chunk, ""]) for chunk in run_chunks]
        )
        other_ids, other_offsets = _encode_texts(
            self.tokenizer, texts[~is_run].tolist()
        )

        ends = np.flatnonzero(run_ids == self.tokenizer.token_to_id(SEPARATOR_TOKEN))
        starts, counts = np.empty((2, len(words)), np.int64)
        counts[is_run], counts[~is_run] = np.diff(ends, prepend=-1) - 1, np.diff(
            other_offsets
        )
        starts[is_run], starts[~is_run] = (
            ends - counts[is_run],
            len(run_ids) + other_offsets[:-1],
        )
        return np.concatenate([run_ids, other_ids])[
            concat_ranges(starts, counts)
        ], lengths_to_offsets(counts)


def _encode_texts(
    tokenizer: Tokenizer, texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    return to_ragged_ids(
        [
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
    )


def _stage_blocks(
    batches: Batches, definition: Broadcast, end_id: int, block_bytes: int
) -> Batches:
    """Yield one row per block with its raw token ids, which cannot be ranked until all blocks are counted."""
    encoder, token_offset = None, 0
    for block_number, batch in enumerate(split_batches(batches, block_bytes)):
        encoder = encoder or TextEncoder(definition.value)
        ids, offsets = encoder.encode(*to_ragged_bytes(batch["text"]))
        ids = np.insert(ids, offsets[1:], end_id)
        documents = np.zeros(len(batch), DOCUMENT_DTYPE)
        documents["doc_id"] = batch["doc_id"].fill_null(0)
        documents["is_null"] = batch["doc_id"].is_null()
        documents["n_tokens"] = np.diff(offsets) + 1
        counts = np.bincount(ids)
        distinct_ids = np.flatnonzero(counts).astype(np.int32)
        yield pa.record_batch(
            {
                "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                "number": pa.array([block_number], pa.int32()),
                "before": [token_offset],
                "n_tokens": [len(ids)],
                "documents": [documents.tobytes()],
                "ids": [
                    ids.astype("<u2" if len(counts) <= 1 << 16 else "<u4").tobytes()
                ],
                "counts": pa.MapArray.from_arrays(
                    [0, len(distinct_ids)], distinct_ids, counts[distinct_ids]
                ),
            }
        )
        token_offset += len(ids)


def _write_blocks(
    batches: Batches, system: fs.FileSystem, path: str, layout: Broadcast
) -> Batches:
    ids_by_rank, partition_starts = layout.value
    ranks_by_id = np.zeros(ids_by_rank.max(initial=0) + 1, np.uint32)
    ranks_by_id[ids_by_rank] = np.arange(len(ids_by_rank))
    for partition_id, block_number, token_offset, n_tokens, documents, ids in iter_rows(
        batches
    ):
        documents = np.frombuffer(documents, DOCUMENT_DTYPE)
        ids = np.frombuffer(ids, f"<u{len(ids) // n_tokens}")
        # The write is idempotent across task retries, and moving a temporary file into place makes it atomic.
        filename = f"{partition_id:08d}-{block_number:06d}.bin"
        temp_path = f"{path}/.{uuid.uuid4().hex}"
        with system.open_output_stream(temp_path) as stream:
            stream.write(encode_block(documents, ranks_by_id.take(ids)))
        system.move(temp_path, f"{path}/{filename}")
        row = {
            "file": filename,
            "start": partition_starts[partition_id] + token_offset,
            "n_docs": len(documents),
            "n_tokens": n_tokens,
        }
        yield pa.RecordBatch.from_pylist([row])


def _read_blocks(
    batches: Batches,
    system: fs.FileSystem,
    path: str,
    by_rank: np.ndarray,
    packed: bool,
) -> Batches:
    for filename, start in iter_rows(batches):
        with system.open_input_stream(f"{path}/{filename}") as stream:
            documents, ranks = decode_block(stream.read())
        ids = by_rank.astype("<i4").take(ranks)
        offsets = lengths_to_offsets(documents["n_tokens"])
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    documents["doc_id"].copy(), mask=documents["is_null"].copy()
                ),
                "start": start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": (binary_column if packed else list_column)(ids, offsets),
            }
        )
