import math
import random
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, struct

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    get_physical_plan,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, read_table_rows, to_tuples
from touchline.llm import queries
from touchline.llm.quality import (
    TextStatistics,
    fit_quality_model,
    filter_by_quality,
    score_quality,
    text_statistics,
)
from touchline.llm.rule_ensemble import fit_rule_ensemble, fit_lasso_logistic

LABELS_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def labelled() -> list[tuple]:
    """Return synthetic labelled rows, with every fourth text corrupted by uppercasing and exclamation marks."""
    texts = [generate_text(random.Random(i), 30 + i % 50) for i in range(200)]
    return [
        (n, text, 1) if n % 4 else (n, text.upper().replace(" ", "!! "), 0)
        for n, text in enumerate(texts)
    ]


def reference_statistics(text: str) -> TextStatistics:
    words = text.split()
    lines = [line.strip() for line in text.split("\n") if line.strip()]
    if not (word_chars := "".join(words)):
        return TextStatistics()
    n_letters, n_upper, n_digits = (
        sum(map(predicate, word_chars))
        for predicate in (str.isalpha, str.isupper, str.isdigit)
    )
    n_punctuation = sum(map(word_chars.count, ".,;:。、，"))
    n_short_words = sum(len(word) <= 3 and word.isalpha() for word in words)
    n_adjacent_repeats = sum(a == b for a, b in pairwise(words))
    return TextStatistics(
        float(len(words)),
        len(words) / len(lines),
        len(word_chars) / len(words),
        *(
            count / len(word_chars)
            for count in (
                n_letters,
                n_upper,
                n_digits,
                len(word_chars) - n_letters - n_digits - n_punctuation,
            )
        ),
        *(
            count / len(words)
            for count in (
                n_punctuation,
                n_short_words,
                len(set(words)),
                max(Counter(words).values()),
                n_adjacent_repeats,
            )
        ),
        len(set(lines)) / len(lines),
        sum(line[-1] in ".!?\"'”»。！？" for line in lines) / len(lines),
    )


def test_statistics_and_scores_match_python_reference(spark, sample):
    documents = spark.read.parquet(f"{sample}/documents.parquet")
    expected_stats = {
        row["doc_id"]: reference_statistics(row["text"])
        for row in read_table_rows(sample, "documents")
    }
    statistics = documents.select("doc_id", text_statistics("text").alias("of")).select(
        "doc_id", "of.*"
    )
    assert_rows_equal(
        statistics, [(key, *features) for key, features in expected_stats.items()]
    )

    model = queries.quality_model(spark, documents, sample)

    def score(features: dict) -> float:
        matched_rules = [
            rule
            for rule in model.weights
            if all(
                (features[name] > threshold) == above for name, above, threshold in rule
            )
        ]
        return 1 / (
            1 + math.exp(-model.intercept - sum(map(model.weights.get, matched_rules)))
        )

    expected_scores = [
        (key, score(features._asdict())) for key, features in expected_stats.items()
    ]
    assert_rows_equal(
        queries.quality_classifier(spark, sample).select("doc_id", "score"),
        expected_scores,
    )


def test_held_out_accuracy(spark, sample):
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(sample, "labels")
    }
    scored = queries.quality_classifier(spark, sample).collect()
    assert len(scored) == len(read_table_rows(sample, "documents"))
    for row in scored:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in scored
        if row.held_out and row.doc_id in labels
    ]
    assert np.mean(is_correct) >= 0.95


def test_held_out_labels_do_not_leak_into_training(spark, labelled, tmp_path):
    documents = table(spark, DOCUMENTS_SCHEMA, labelled)
    models = []
    for flip in (0, 1):
        label_rows = [
            (n, label ^ (flip and zlib.crc32(str(n).encode()) % 5 == 0))
            for n, _, label in labelled
        ]
        table(spark, LABELS_SCHEMA, label_rows).write.parquet(
            str(tmp_path / str(flip) / "labels.parquet")
        )
        models.append(
            queries.quality_model(spark, documents, str(tmp_path / str(flip)))
        )
    assert models[0] == models[1] and models[0].weights


def test_rules_capture_feature_interaction_and_compile_to_native_column(spark):
    x, y, noise = np.random.default_rng(0).random((3, 3000))
    labels = ((x > 0.4) & (y < 0.7)).astype(float)
    model = fit_rule_ensemble(
        {"x": x[:2000], "y": y[:2000], "noise": noise[:2000]}, labels[:2000]
    )
    assert 0 < len(model.weights) < 15 and " and " in str(model)
    held_out = table(
        spark,
        "x double, y double, noise double, label double",
        np.c_[x, y, noise, labels][2000:].tolist(),
    )
    errors = held_out.select(avg(F.abs(model.probability(struct("*")) - col("label"))))
    assert errors.first()[0] < 0.03 and "Python" not in get_physical_plan(errors)


def test_lasso_converges_to_optimum():
    rng = np.random.default_rng(1)
    design = rng.random((800, 12)) < 0.4
    labels = (rng.random(800) < 0.15 + 0.5 * design[:, 0] + 0.3 * design[:, 1]).astype(
        float
    )
    intercept, weights = fit_lasso_logistic(design, labels, 0.02)
    gradient = (1 / (1 + np.exp(-intercept - design @ weights)) - labels) @ design / 800
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert (
        gradient[:2] == pytest.approx([-0.02, -0.02], abs=1e-4)
        and np.abs(gradient[2:]).max() < 0.02
    )


def test_edge_case_rows_and_conflicting_columns(spark, labelled):
    long_text = generate_text(random.Random(1), 40_000)
    edge_cases = [
        (900, None),
        (901, ""),
        (None, labelled[1][1]),
        labelled[0],
        (902, long_text),
        (903, "\U0001f600 \x00"),
    ]
    documents = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, labelled + edge_cases)
    )
    label_rows = [(n, label) for n, _, label in labelled] + [
        (None, 1),
        (1, 0),
        (2, None),
        (3, 7),
        (5000, 0),
    ]
    model = fit_quality_model(
        documents,
        with_conflicting_columns(table(spark, LABELS_SCHEMA, label_rows)),
        max_training_rows=150,
    )
    scores = to_tuples(score_quality(documents, model).select("doc_id", "score"))
    assert len(scores) == len(labelled + edge_cases) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[900] == dict(scores)[901] and dict(scores)[902] > 0.5
    filtered = filter_by_quality(documents, model, 0.3)
    assert filtered.dtypes == documents.dtypes
    assert_rows_equal(
        filtered.filter("doc_id < 900").select("doc_id"),
        [(n,) for n, _, label in labelled if label],
    )


def test_empty_tables_and_single_class_labels(spark, labelled):
    empty_documents = table(spark, DOCUMENTS_SCHEMA, [])
    empty_model = fit_quality_model(empty_documents, table(spark, LABELS_SCHEMA, []))
    assert (empty_model.intercept, empty_model.weights) == (0, {}) and score_quality(
        empty_documents, empty_model
    ).count() == 0
    documents = table(spark, DOCUMENTS_SCHEMA, labelled[:2])
    positive_only_model = fit_quality_model(
        documents, table(spark, LABELS_SCHEMA, [(0, 1), (1, 1)])
    )
    assert_rows_equal(
        score_quality(documents, positive_only_model).select("score"),
        [(0.75,), (0.75,)],
    )
