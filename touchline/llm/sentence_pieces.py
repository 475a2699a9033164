"""SentencePiece encoding and decoding of full texts, producing the same ids as the SentencePiece library.

Both run in one scan without a shuffle. Pieces never cross word boundaries, so a batch's distinct words are
concatenated and segmented once. Tasks hold a few megabytes of text at a time, or one longer text.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.types import StructType

from touchline.llm.piece_lattice import SEPARATOR, Segmenter
from touchline.llm.piece_model import SPACE_MARK, PieceModel, load_piece_model
from touchline.llm.rows import slice_by_budget

_TEXT_BATCH_BYTES = 4 << 20
_INDEX_BATCH_BYTES = 1 << 18
_ID_BATCH_SIZE = 1 << 18
_ENCODED_SCHEMA = "token_ids array<int>, n_tokens long, round_trip boolean"


def encode_texts(
    documents: DataFrame,
    model_path: str,
    keep: Sequence[str] = ("doc_id",),
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each row, returning the ``keep`` columns, ``token_ids``, ``n_tokens`` and ``round_trip``.

    ``round_trip`` is true if decoding the ids reproduces the text. It is false only for texts containing
    U+2581, which SentencePiece treats as a space, or invalid UTF-8, which is replaced with U+FFFD.
    Empty text has no ids; null text has null ids and 0 tokens. Duplicate rows are preserved, result
    columns replace ``keep`` columns of the same name, and empty input returns an empty result.
    """
    result_schema = StructType.fromDDL(_ENCODED_SCHEMA)
    keep = [name for name in keep if name.lower() not in result_schema.names]
    model = _broadcast_model(documents.sparkSession, model_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = Segmenter(PieceModel(**model.value))
        for batch in batches:
            for chunk in slice_by_budget(
                pc.binary_length(batch["text"]).fill_null(0).to_numpy(),
                _TEXT_BATCH_BYTES,
            ):
                *passthrough, texts = batch[chunk].columns
                ids = encode_batch(texts.to_pylist(), segmenter)
                round_trip = pc.equal(
                    decode_batch(ids, segmenter.model).cast(texts.type), texts
                ).fill_null(True)
                counts = pc.list_value_length(ids).fill_null(0).cast(pa.int64())
                yield pa.record_batch(
                    [*passthrough, ids, counts, round_trip], keep + result_schema.names
                )

    inputs = documents.select(*keep, col(text_column).cast("binary"))
    schema = StructType([*inputs.schema.fields[:-1], *result_schema])
    return inputs.toDF(*(f"kept_{i}" for i in range(len(keep))), "text").mapInArrow(
        encode, schema
    )


def decode_texts(
    encoded: DataFrame,
    model_path: str,
    ids_column: str = "token_ids",
    text_column: str = "text",
) -> DataFrame:
    """Decode each row's token ids into ``text_column``, replacing the column if it exists.

    A null id array decodes to null, and control ids produce no text. A null or out-of-vocabulary
    id decodes as the unknown piece, and invalid UTF-8 is replaced with U+FFFD.
    """
    model = _broadcast_model(encoded.sparkSession, model_path)

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return decode_batch(ids, PieceModel(**model.value))

    return encoded.withColumn(text_column, decode(ids_column))


def encode_batch(texts: list[bytes | None], segmenter: Segmenter) -> pa.ListArray:
    dummy_prefix = " " if segmenter.model.adds_space else ""
    decoded = (
        dummy_prefix + text.decode(errors="replace") if text else "" for text in texts
    )
    normalized = [text.replace(SPACE_MARK, " ").encode() for text in decoded]
    text_offsets = np.cumsum([0, *map(len, normalized)])
    data = np.frombuffer(b"".join(normalized), np.uint8)

    # A word is a run of spaces plus everything up to the next space.
    is_boundary = np.zeros(len(data) + 1, bool)
    is_space = data == ord(" ")
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(word_offsets) - 1, buffers
    ).dictionary_encode()

    ids_by_word = _segment_words(words.dictionary, segmenter).take(words.indices)
    token_offsets = ids_by_word.offsets.take(
        np.searchsorted(word_offsets, text_offsets)
    )
    is_null = pa.array([text is None for text in texts], pa.bool_())
    return pa.ListArray.from_arrays(token_offsets, ids_by_word.values, mask=is_null)


def decode_batch(ids: pa.ListArray, model: PieceModel) -> pa.StringArray:
    surfaces = pa.array(model.surfaces, pa.large_binary())
    counts = pc.list_value_length(ids).fill_null(0).to_numpy()
    texts = []
    for chunk in slice_by_budget(counts, _ID_BATCH_SIZE):
        flat_ids = ids[chunk].flatten().fill_null(model.unknown_id).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(surfaces)), flat_ids, model.unknown_id
        )
        offsets, data = _offsets_and_bytes(surfaces.take(flat_ids))
        text_offsets = offsets[np.append(0, np.cumsum(counts[chunk]))]
        # Strip the leading space added during encoding from the first non-empty piece.
        starts_word = np.append(model.opens_word[flat_ids], False)[
            np.searchsorted(offsets, text_offsets[:-1], "right") - 1
        ]
        starts = text_offsets[:-1] + (starts_word & model.adds_space)
        texts += [
            data[start:stop].tobytes().decode(errors="replace")
            for start, stop in zip(starts, text_offsets[1:])
        ]
    return pa.array(
        texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False)
    )


def _broadcast_model(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the model's fields (a few megabytes for any corpus) so executors need no access to the file."""
    return spark.sparkContext.broadcast(vars(load_piece_model(path)))


def _segment_words(words: pa.LargeBinaryArray, segmenter: Segmenter) -> pa.ListArray:
    offsets, data = _offsets_and_bytes(words)
    ids, counts = [np.zeros(0, np.int32)], [[0]]
    for chunk in slice_by_budget(np.diff(offsets), _INDEX_BATCH_BYTES):
        start = offsets[chunk.start]
        ends = offsets[1:][chunk]
        chunk_ids, chunk_counts = segmenter.segment(
            np.insert(data[start : ends[-1]], ends - start, SEPARATOR)
        )
        ids.append(chunk_ids)
        counts.append(chunk_counts)
    return pa.ListArray.from_arrays(
        np.cumsum(np.concatenate(counts), dtype=np.int32), np.concatenate(ids)
    )


def _offsets_and_bytes(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    _, offsets, data = values.buffers()
    return np.frombuffer(offsets, np.int64, len(values) + 1), np.frombuffer(
        data or b"", np.uint8
    )
