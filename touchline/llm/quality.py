"""A document quality classifier that uses interpretable rules over whole-text statistics.

It is fitted on a bounded sample of labelled documents. Scoring is one scan without a shuffle.
"""

import unicodedata
from collections import Counter
from operator import eq
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, struct, xxhash64

from touchline.llm.rows import map_texts
from touchline.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble

_KINDS = _LETTER, _CAPITAL, _DIGIT, _SPACE, _PAUSE, _SYMBOL = range(6)
_SENTENCE_ENDS = tuple(".!?\"'”»。！？")
_SHORT_WORD_LENGTH = 3


class TextStatistics(NamedTuple):
    """Language-independent features available to the rules. All are 0 for a blank text."""

    words: float = 0.0
    words_per_line: float = 0.0
    mean_word_length: float = 0.0
    letter_share: float = 0.0
    capital_share: float = 0.0
    digit_share: float = 0.0
    symbol_share: float = 0.0
    pauses_per_word: float = 0.0
    short_word_share: float = 0.0
    distinct_word_share: float = 0.0
    top_word_share: float = 0.0
    stutter_share: float = 0.0
    distinct_line_share: float = 0.0
    sentence_line_share: float = 0.0


def text_statistics(text: Column | str) -> Column:
    """Return a struct column of ``TextStatistics`` computed over the whole text."""
    # Code points beyond the Basic Multilingual Plane, mostly emoji, are clipped to the last entry and count as symbols.
    char_classes = np.array(
        [_classify_character(chr(code_point)) for code_point in range(1 << 16)],
        np.uint8,
    )
    fields = ", ".join(f"{name}: double" for name in TextStatistics._fields)
    return map_texts(
        lambda raw: _compute_statistics(raw.decode(errors="replace"), char_classes),
        f"struct<{fields}>",
        text,
    )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 20_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> RuleEnsemble:
    """Fit a binary classifier on at most ``max_training_rows`` documents, sampled by a hash of their id.

    The text is the model's only input. Labels are dropped if they are null, are neither 0 nor 1, conflict with
    another label for the same id, or have no matching document. Duplicate rows count once.
    """
    texts = documents.select(col(id_column).alias("id"), col(text_column).alias("text"))
    training_labels = labels.select(
        col(id_column).alias("id"), col(label_column).cast("double").alias("label")
    )
    is_binary = col("label").isin(0, 1)
    training_labels = (
        training_labels.filter(is_binary)
        .groupBy("id")
        .agg(avg("label").alias("label"))
        .filter(is_binary)
    )
    training_labels = training_labels.join(
        texts.select("id").distinct(), "id", "left_semi"
    )
    sort_keys = [xxhash64("id"), col("id")]
    sampled_texts = texts.join(
        broadcast(training_labels.orderBy(*sort_keys).limit(max_training_rows)), "id"
    )
    with_features = sampled_texts.select(
        "id", "label", text_statistics("text").alias("of")
    ).select("id", "label", "of.*")
    sample = (
        with_features.distinct()
        .orderBy(*sort_keys, *TextStatistics._fields)
        .limit(max_training_rows)
        .toArrow()
    )
    features = {name: sample[name].to_numpy() for name in TextStatistics._fields}
    return fit_rule_ensemble(features, sample["label"].to_numpy())


def score_quality(
    documents: DataFrame,
    model: RuleEnsemble,
    text_column: str = "text",
    score_column: str = "score",
) -> DataFrame:
    """Add a column with the predicted probability of label 1 for each row's whole text.

    Null text is scored as empty, and identical texts get identical scores. An existing ``score_column``
    is replaced; other columns pass through. An empty input produces an empty result.
    """
    with_features = documents.withColumn(score_column, text_statistics(text_column))
    return with_features.withColumn(score_column, model.probability(col(score_column)))


def filter_by_quality(
    documents: DataFrame,
    model: RuleEnsemble,
    threshold: float,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that score at least ``threshold``, unchanged."""
    packed_rows = documents.select(
        struct("*").alias("row"), col(text_column).alias("text")
    )
    return (
        score_quality(packed_rows, model)
        .filter(col("score") >= threshold)
        .select("row.*")
    )


def _classify_character(character: str) -> int:
    if character.isspace():
        return _SPACE
    if character in ".,;:。、，":
        return _PAUSE
    if character.isupper():
        return _CAPITAL
    return {"L": _LETTER, "M": _LETTER, "N": _DIGIT}.get(
        unicodedata.category(character)[0], _SYMBOL
    )


def _compute_statistics(text: str, char_classes: np.ndarray) -> TextStatistics:
    words = text.split()
    if not words:
        return TextStatistics()
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    class_counts = np.bincount(
        char_classes.take(code_points, mode="clip"), minlength=len(_KINDS)
    ).tolist()
    non_space_count = len(text) - class_counts[_SPACE]
    word_counts = Counter(words)
    lines = [line for line in map(str.strip, text.split("\n")) if line]
    short_word_count = sum(
        count
        for word, count in word_counts.items()
        if len(word) <= _SHORT_WORD_LENGTH and word.isalpha()
    )
    return TextStatistics(
        words=len(words),
        words_per_line=len(words) / len(lines),
        mean_word_length=non_space_count / len(words),
        letter_share=(class_counts[_LETTER] + class_counts[_CAPITAL]) / non_space_count,
        capital_share=class_counts[_CAPITAL] / non_space_count,
        digit_share=class_counts[_DIGIT] / non_space_count,
        symbol_share=class_counts[_SYMBOL] / non_space_count,
        pauses_per_word=class_counts[_PAUSE] / len(words),
        short_word_share=short_word_count / len(words),
        distinct_word_share=len(word_counts) / len(words),
        top_word_share=max(word_counts.values()) / len(words),
        stutter_share=sum(map(eq, words, words[1:])) / len(words),
        distinct_line_share=len(set(lines)) / len(lines),
        sentence_line_share=sum(line.endswith(_SENTENCE_ENDS) for line in lines)
        / len(lines),
    )
