import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    get_physical_plan,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, read_table_rows
from touchline.llm import queries
from touchline.llm.piece_lattice import SEPARATOR, Segmenter, build_suffix_array
from touchline.llm.piece_model import load_piece_model
from touchline.llm.sentence_pieces import (
    decode_batch,
    decode_texts,
    encode_batch,
    encode_texts,
)


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=queries.piece_model_path())


@pytest.fixture(scope="module")
def segmenter() -> Segmenter:
    return Segmenter(load_piece_model(queries.piece_model_path()))


def test_suffix_array_is_sorted():
    rng = random.Random(1)
    text = bytes([*rng.choices([97, 98, SEPARATOR], [30, 3, 1], k=5000), SEPARATOR])
    suffix_array = build_suffix_array(np.frombuffer(text, np.uint8), 32).tolist()
    prefixes = [
        text[start : text.index(SEPARATOR, start) + 1][:32] for start in suffix_array
    ]
    assert prefixes == sorted(prefixes) and sorted(suffix_array) == list(
        range(len(text))
    )


def test_encoding_concatenated_pieces_matches_sentencepiece(library, segmenter):
    rng = random.Random(2)
    pieces = [library.id_to_piece(piece_id) for piece_id in range(259, len(library))]
    texts = [
        *pieces,
        *(
            "".join(rng.choices(pieces[: rng.choice([300, 40_000])], k=6))
            for _ in range(20_000)
        ),
    ]
    texts += [
        filler * count + "x"
        for filler in (" ", "=", "a", "ab", "-*", "é")
        for count in range(70)
    ]
    assert encode_batch(
        [text.encode() for text in texts], segmenter
    ).to_pylist() == library.encode(texts)


@settings(max_examples=60, deadline=None, database=None)
@given(texts=st.lists(st.text() | st.text(" \n\r▁the<s>"), max_size=20))
def test_encoding_and_decoding_arbitrary_text_matches_sentencepiece(
    library, segmenter, texts
):
    ids = encode_batch([text.encode() for text in texts], segmenter)
    assert ids.to_pylist() == [library.encode(text) for text in texts]
    assert decode_batch(ids, segmenter.model).to_pylist() == [
        library.decode(row) for row in ids.to_pylist()
    ]


def test_decoding_special_ids_matches_sentencepiece(library, segmenter):
    rows = [[], [1], [1, 272, 2, 272], [0, 272], [35, 272], [259, 272], [272, 200, 272]]
    assert decode_batch(pa.array(rows), segmenter.model).to_pylist() == [
        library.decode(row) for row in rows
    ]


def test_query_matches_sentencepiece(spark, sample, library):
    encoded = [
        (row["doc_id"], library.encode(row["text"]))
        for row in read_table_rows(sample, "documents")
    ]
    assert_rows_equal(
        queries.sentencepiece_tokens(spark, sample),
        [(doc_id, ids, len(ids), True) for doc_id, ids in encoded],
    )


def test_round_trip_handles_edge_cases_and_conflicting_columns(spark, library):
    long_text = generate_text(random.Random(3), 100_000) + "z" * 3000
    rows = [
        (1, ""),
        (2, " "),
        (None, "x"),
        *[(3, "naïve 梦\U0001f9ff\x00\n")] * 2,
        (4, long_text),
    ]
    documents_df = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, [*rows, (5, None), (6, "a▁b")])
    )
    encoded_df = encode_texts(
        documents_df, queries.piece_model_path(), keep=("doc_id", "token_ids")
    )
    expected = [
        (doc_id, library.encode(text), len(library.encode(text)), True)
        for doc_id, text in rows
    ]
    assert_rows_equal(
        encoded_df,
        [*expected, (5, None, 0, True), (6, library.encode("a b"), 2, False)],
    )
    decoded_df = decode_texts(encoded_df, queries.piece_model_path())
    assert_rows_equal(
        decoded_df.select("doc_id", "text"), [*rows, (5, None), (6, "a b")]
    )
    assert "Exchange" not in get_physical_plan(decoded_df)


def test_out_of_vocabulary_ids_decode_as_unknown(spark, library):
    df = table(spark, "token_ids array<int>", [([272, -4, None, 99_999],)])
    assert decode_texts(df, queries.piece_model_path()).first().text == library.decode(
        [272, 0, 0, 0]
    )


def test_rejects_non_bpe_model(tmp_path):
    proto = ModelProto.FromString(Path(queries.piece_model_path()).read_bytes())
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    (tmp_path / "other.model").write_bytes(proto.SerializeToString())
    with pytest.raises(ValueError, match="byte-pair"):
        load_piece_model(str(tmp_path / "other.model"))


def test_empty_table(spark):
    assert (
        encode_texts(
            table(spark, DOCUMENTS_SCHEMA, []), queries.piece_model_path()
        ).count()
        == 0
    )
