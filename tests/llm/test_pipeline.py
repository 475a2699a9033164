import random

import pytest
from pyspark.sql.functions import col, length

import corpus_pipeline
from tests.llm.corpus import generate_text, table, with_conflicting_columns
from tests.support import assert_rows_equal, to_tuples
from touchline.llm import queries
from touchline.llm.sentence_pieces import decode_texts
from touchline.runtime import materialize

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int"


@pytest.fixture
def write_corpus(spark, tmp_path):
    def write(documents: list[tuple], labels: list[tuple]) -> str:
        with_conflicting_columns(
            table(spark, DOCUMENTS_SCHEMA, documents)
        ).write.parquet(str(tmp_path / "documents.parquet"))
        table(spark, LABELS_SCHEMA, labels).write.parquet(
            str(tmp_path / "labels.parquet")
        )
        return str(tmp_path)

    return write


def test_each_stage_consumes_previous_stage_output(spark, write_corpus):
    texts = {i: generate_text(random.Random(i), 80) for i in range(60)}
    # Synthetic, intentionally corrupted texts.
    low_quality = {i + 100: texts[i].upper().replace(" ", "!! ") for i in range(20)}
    long_text = generate_text(random.Random(-99), 20_000)
    suffix = generate_text(random.Random(-98), 40)
    texts |= low_quality | {
        200: f"{texts[1]}\n{suffix}",
        201: long_text,
        202: f"Well, {long_text}",
        203: None,
        204: "",
    }
    rows = [
        (key, text, None, ["a", "b", None][key % 3], len(text or ""))
        for key, text in texts.items()
    ]
    rows += [rows[2], (None, suffix.swapcase().capitalize()[::-1], "en", "a", None)]
    data_dir = write_corpus(rows, [(key, int(key not in low_quality)) for key in texts])

    docs = source = spark.read.parquet(f"{data_dir}/documents.parquet")
    outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == source.dtypes
        outputs[name] = to_tuples(docs.select("doc_id", "text"))

    assert len(outputs["quality_classifier"]) == len(rows) - len(low_quality)
    assert not low_quality.keys() & dict(outputs["quality_classifier"])
    assert dict(outputs["line_dedup"]) == dict(outputs["quality_classifier"]) | {
        200: suffix
    }
    assert len(outputs["simhash_dedup"]) == len(dict(outputs["simhash_dedup"]))
    assert dict(outputs["line_dedup"]).keys() - dict(outputs["simhash_dedup"]) == {
        202,
        204,
    }
    assert set(outputs["source_mixing"]) < set(outputs["simhash_dedup"])
    assert len(outputs["source_mixing"]) > len(set(outputs["source_mixing"]))
    assert docs.filter(~col("n_chars").eqNullSafe(length("text"))).isEmpty()
    decoded = decode_texts(
        corpus_pipeline.tokenize(spark, docs, data_dir), queries.piece_model_path()
    )
    assert sorted(to_tuples(decoded.select("doc_id", "text")), key=repr) == sorted(
        outputs["source_mixing"], key=repr
    )
    assert_rows_equal(
        corpus_pipeline.run(spark, data_dir),
        corpus_pipeline.tokenize(spark, docs, data_dir),
    )


def test_empty_corpus(spark, write_corpus):
    result = corpus_pipeline.run(spark, write_corpus([], []))
    assert (
        result.columns
        == ["doc_id", "lang", "source", "token_ids", "n_tokens", "round_trip"]
        and result.isEmpty()
    )
