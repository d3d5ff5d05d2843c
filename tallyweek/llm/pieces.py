"""SentencePiece encoding that maps each piece to its byte offsets in the original text.

Texts are normalised by :mod:`~tallyweek.llm.piece_normalizer`, which records the source offset of each
byte. The ``sentencepiece`` library only segments the normalised text, and the piece lengths are then
mapped back through that alignment.
"""

from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, col
from sentencepiece import SentencePieceProcessor

from tallyweek.llm.arrays import (
    Batches,
    list_column,
    lengths_to_offsets,
    to_ragged_bytes,
    iter_slices,
    split_batches,
)
from tallyweek.llm.corpus import select_texts
from tallyweek.llm.piece_normalizer import (
    ADDS_DUMMY_SPACE,
    CHARACTER_MAP,
    MODEL_TYPE,
    NORMALIZER,
    PIECE_TEXT,
    PIECE_TYPE,
    PIECES,
    SPACE,
    SPACE_IS_SUFFIX,
    SPACE_SYMBOL,
    TRAINER,
    TRIMS_SPACES,
    Normalizer,
    iter_protobuf_fields,
)
from tallyweek.llm.word_cache import WordCache, to_ragged_ids

# Enum values of the model type and the piece type in a model file.
BPE = 2
USER_DEFINED, BYTE = 4, 6

# Appending this to a serialised model clears its character map and disables the dummy space and space trimming.
_DISABLED_NORMALIZER_SPEC = bytes(
    [CHARACTER_MAP << 3 | 2, 0, ADDS_DUMMY_SPACE << 3, 0, TRIMS_SPACES << 3, 0]
)
NO_NORMALISATION = (
    bytes([NORMALIZER << 3 | 2, len(_DISABLED_NORMALIZER_SPEC)])
    + _DISABLED_NORMALIZER_SPEC
)


def encode_pieces(
    docs: DataFrame, model_path: str, with_decoded: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``ids``, ``starts`` and ``ends`` for every row, and optionally the ``decoded`` text.

    The ids match the library's exactly, without BOS or EOS ids. Piece ``i`` covers the UTF-8 bytes from
    ``starts[i]`` to ``ends[i]`` (exclusive). When one character produces several pieces, the last covers
    its bytes and the others get an empty span at its start.

    Null text is treated as empty and has no pieces. Duplicate rows and null ids are encoded normally.
    Other columns are ignored, texts may have any length, and an empty corpus returns no rows.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(model_path).read_bytes()
    )

    def encode_batches(batches: Batches) -> Batches:
        encoder = None
        for batch in split_batches(batches):
            encoder = encoder or PieceEncoder(model_broadcast.value)
            ids, starts, ends, offsets = encoder.encode(*to_ragged_bytes(batch["text"]))
            columns = {"ids": ids, "starts": starts, "ends": ends}
            columns = {
                name: list_column(values, offsets) for name, values in columns.items()
            }
            if with_decoded:
                columns["decoded"] = _decode(encoder.processor, ids, offsets)
            yield pa.record_batch({"doc_id": batch["doc_id"], **columns})

    schema = "doc_id long, ids array<int>, starts array<int>, ends array<int>"
    return select_texts(docs).mapInArrow(
        encode_batches, f"{schema}, decoded string" if with_decoded else schema
    )


def decode_pieces(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id`` and the ``text`` decoded from ``ids``. Null arrays decode as empty; null ids are skipped."""
    model_broadcast = encoded_df.sparkSession.sparkContext.broadcast(
        Path(model_path).read_bytes()
    )

    def decode_batches(batches: Batches) -> Batches:
        processor = SentencePieceProcessor(model_proto=model_broadcast.value)
        for batch in batches:
            lengths = batch["ids"].value_lengths().fill_null(0).to_numpy()
            for rows in iter_slices(lengths_to_offsets(lengths)):
                text = _decode(
                    processor,
                    batch["ids"][rows].flatten().to_numpy(),
                    lengths_to_offsets(lengths[rows]),
                )
                yield pa.record_batch({"doc_id": batch["doc_id"][rows], "text": text})

    ids_df = encoded_df.select(
        col("doc_id").cast("long"), array_compact("ids").alias("ids")
    )
    return ids_df.mapInArrow(decode_batches, "doc_id long, text string")


class PieceEncoder:
    """Encodes text with a serialised SentencePiece model."""

    def __init__(self, model_proto: bytes):
        pieces, specs = [], {TRAINER: {}, NORMALIZER: {}}
        for field_number, value in iter_protobuf_fields(model_proto):
            if field_number == PIECES:
                pieces.append(dict(iter_protobuf_fields(value)))
            elif field_number in specs:
                specs[field_number].update(iter_protobuf_fields(value))
        user_symbols = [
            piece[PIECE_TEXT]
            for piece in pieces
            if piece.get(PIECE_TYPE) == USER_DEFINED
        ]
        self.normalizer = Normalizer(
            specs[NORMALIZER], user_symbols, bool(specs[TRAINER].get(SPACE_IS_SUFFIX))
        )
        self.processor = SentencePieceProcessor(model_proto=model_proto)
        self.segmenter = SentencePieceProcessor(
            model_proto=model_proto + NO_NORMALISATION
        )

        piece_texts = [
            b"?" if piece.get(PIECE_TYPE) == BYTE else self._plain(piece[PIECE_TEXT])
            for piece in pieces
        ]
        self.widths = np.array([len(text) for text in piece_texts], np.int32)
        # If no piece crosses a word boundary, no BPE merge does either, so words can be segmented independently.
        respects_word_boundaries = b" " in piece_texts and not any(
            b" " in text.lstrip(b" ") for text in piece_texts
        )
        self.cuts_words = (
            specs[TRAINER].get(MODEL_TYPE) == BPE and respects_word_boundaries
        )
        self.cache = WordCache()

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Encode ragged texts, returning piece ids, source starts, source ends and per-text offsets into them."""
        normalised = [
            self.normalizer.normalize(data[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        texts, alignments = zip(*normalised, strict=True)
        data, source_offsets = np.concatenate(texts), np.concatenate(alignments)
        is_split_point = np.zeros(len(data), bool)
        if self.cuts_words:
            is_split_point[1:] = (data[1:] == SPACE) & (data[:-1] != SPACE)
        ids, id_offsets = self.cache.encode(
            data,
            lengths_to_offsets([len(text) for text in texts]),
            is_split_point,
            self._segment_words,
        )

        widths = self.widths.take(ids)
        rows = np.arange(len(texts)).repeat(np.diff(id_offsets))
        # An unknown piece can cover any number of bytes, so re-encode to piece strings to get its length.
        for row in np.unique(rows[ids == self.processor.unk_id()]):
            pieces = self.segmenter.encode(texts[row].tobytes().decode(), out_type=str)
            widths[id_offsets[row] : id_offsets[row + 1]] = [
                len(self._plain(piece.encode())) for piece in pieces
            ]
        # Shift by the row index, since each preceding text has one more alignment entry than bytes.
        ends = lengths_to_offsets(widths)[1:] + rows
        return ids, source_offsets[ends - widths], source_offsets[ends], id_offsets

    def _plain(self, piece: bytes) -> bytes:
        return piece.replace(SPACE_SYMBOL, b" ") if self.normalizer.escapes else piece

    def _segment_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return to_ragged_ids(
            self.segmenter.encode(
                words.to_numpy(zero_copy_only=False).tolist(), num_threads=1
            )
        )


def _decode(
    processor: SentencePieceProcessor, ids: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    id_lists = (ids[start:end].tolist() for start, end in pairwise(offsets.tolist()))
    return pa.array(
        [processor.decode(piece_ids) if piece_ids else "" for piece_ids in id_lists],
        pa.string(),
    )
