"""Language identification for web pages by Bayesian fusion of text, declared language and host.

    P(language | page) is proportional to P(text | language) * P(declared | language) * P(language | host)

Text likelihoods come from byte trigram counts over all labelled documents. The other two factors, the
reliability of declarations and each host's language distribution, are estimated by aggregating the
pages' own text predictions. Priors are smoothed hierarchically: host towards domain, domain towards
suffix (TLD), and suffix towards its default language and the crawl-wide distribution.

Languages absent from the training data map to an extra class, ``und``, with a uniform trigram
distribution. Declarations and suffixes for those languages count as evidence for ``und`` in the usual way.
"""

import string
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    coalesce,
    col,
    exp,
    get,
    greatest,
    lit,
    log,
    lower,
    map_from_arrays,
    nullif,
    regexp_extract,
    size,
    substring_index,
    transform,
    when,
    zip_with,
)

from touchline.llm.main_text import extract_host
from touchline.llm.rows import map_texts
from touchline.operators.groups import join_null_safe, union_by_name
from touchline.runtime import materialize, short_lived_tables

UNDETERMINED = "und"

# Default language for selected country-code TLDs.
SUFFIX_LANGUAGES = {
    suffix: language
    for language, suffixes in {
        "de": "at de",
        "en": "au ie nz uk us",
        "es": "ar cl es mx pe",
        "fr": "fr",
        "it": "it",
        "ja": "jp",
        "nl": "nl",
        "pl": "pl",
        "pt": "br pt",
        "ru": "ru",
        "zh": "cn tw",
    }.items()
    for suffix in suffixes.split()
}

_BUCKET_BITS = 16
_CHUNK_BYTES = 1 << 16
# An odd number close to 2^32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Each byte appears in three trigrams, which naive Bayes would treat as independent observations.
_CHUNK_OVERLAP = 3
# Digits and ASCII punctuation carry no language signal, so they are treated as spaces.
_NON_LETTER_BYTES = (string.digits + string.punctuation + string.whitespace).encode()
_NON_LETTERS_TO_SPACES = bytes.maketrans(
    _NON_LETTER_BYTES, b" " * len(_NON_LETTER_BYTES)
)
# Log likelihood, relative to ``und``, of a text that contains only non-letter bytes.
_NO_LETTERS_SCORE = -20.0
# Prior probabilities that a country-code TLD and a declaration indicate the correct language.
_SUFFIX_TRUST = 0.7
_DECLARATION_TRUST = 0.9


@dataclass(frozen=True)
class TextModel:
    """The log probability of each hashed trigram (rows) in each of the sorted ``languages`` (columns)."""

    languages: list[str]
    log_chances: np.ndarray

    def log_likelihoods(self, text: bytes) -> list[float] | None:
        if not text.strip():
            return None
        sums = [
            self.log_chances[chunk].sum(axis=0, dtype=float)
            for chunk in _iter_trigram_buckets(text)
        ]
        if not sums:
            return [
                0.0 if language == UNDETERMINED else _NO_LETTERS_SCORE
                for language in self.languages
            ]
        return (sum(sums) / _CHUNK_OVERLAP).tolist()


def fit_text_model(
    documents: DataFrame,
    max_languages: int = 200,
    text_column: str = "text",
    language_column: str = "lang",
) -> TextModel:
    """Fit a trigram model on all documents that have both a text and a language label.

    Model size depends only on the number of languages. Raises ``ValueError`` if that exceeds ``max_languages``.
    """
    labelled = documents.select(
        lower(language_column), col(text_column).cast("binary")
    ).toDF("language", "text")
    labelled = labelled.filter(col("language") != "")
    languages = {
        row.language
        for row in labelled.select("language").distinct().take(max_languages + 1)
    }
    if len(languages) > max_languages:
        raise ValueError(f"the documents have more than {max_languages} languages")
    languages = sorted(languages | {UNDETERMINED})
    partial_counts = labelled.dropna().mapInArrow(
        _count_trigrams, "language string, bucket long, uses long"
    )
    totals = (
        partial_counts.groupBy("language", "bucket")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    counts = np.zeros((1 << _BUCKET_BITS, len(languages)))
    counts[
        totals["bucket"].to_numpy(),
        np.searchsorted(languages, totals["language"].to_pylist()),
    ] = totals["uses"]
    # Use the same probability floor for every language so that unseen trigrams add no bias.
    probs = counts / np.maximum(counts.sum(axis=0), 1) + 0.01 / len(counts)
    probs[:, languages.index(UNDETERMINED)] = 1 / len(counts)
    return TextModel(languages, np.log(probs).astype(np.float32))


def declared_language(html: Column | str) -> Column:
    """Extract the primary language subtag from the root element, falling back to a meta element, or null if absent."""
    subtag = r"""\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])"""
    root = rf"(?i)<html(?=\s)[^<>]*?\s(?:xml:)?lang{subtag}"
    meta = (
        rf"(?i)<meta(?=[^<>]*?(?:content-language|og:locale))[^<>]*?\scontent{subtag}"
    )
    return lower(
        coalesce(
            *(
                nullif(regexp_extract(html, pattern, 1), lit(""))
                for pattern in (root, meta)
            )
        )
    )


def identify_languages(
    pages: DataFrame,
    model: TextModel,
    smoothing: float = 5.0,
    suffix_languages: Mapping[str, str] = SUFFIX_LANGUAGES,
    id_column: str = "page_id",
    url_column: str = "url",
    text_column: str = "text",
    declared_column: str = "declared_language",
) -> DataFrame:
    """Return each row's id, ``host``, ``language``, ``confidence``, ``text_language`` and ``declared_language``.

    ``confidence`` is the posterior probability and ``text_language`` is the text-only prediction.
    ``smoothing`` is the pseudo-count given to the prior at each level. Texts that match none of the
    model's languages, or contain no letters, are classified as ``und``. Texts are never truncated.
    A null or blank text, a missing declaration or a missing host contributes no evidence. Ties go to
    the first language in code point order. Duplicate rows are preserved, other columns are ignored,
    and empty input returns an empty result.
    """
    languages = model.languages
    evidence = pages.select(
        col(id_column).alias("id"),
        extract_host(url_column).alias("host"),
        col(declared_column).alias("declared"),
        map_texts(model.log_likelihoods, "array<double>", text_column).alias(
            "from_text"
        ),
    )
    zeros = array_repeat(lit(0.0), len(languages))
    evidence = materialize(
        evidence.withColumn("votes", coalesce(_softmax(col("from_text")), zeros))
    )

    declared_scores, global_prior = _fit_declaration_model(
        evidence, languages, smoothing
    )
    with short_lived_tables(pages.sparkSession) as keep:
        hosts = keep(
            _compute_host_priors(
                evidence, languages, global_prior, smoothing, suffix_languages
            )
        )
    # Leave each page out of its own host prior to avoid double counting its text.
    other_votes = zip_with(
        "host_votes", "votes", lambda total, vote: greatest(total - vote, lit(0.0))
    )
    prior = coalesce(
        _smooth_with_prior(other_votes, col("prior"), smoothing), global_prior
    )
    log_likelihood = zip_with(
        coalesce("from_text", zeros),
        coalesce(declared_scores, zeros),
        lambda a, b: a + b,
    )
    log_joint = zip_with(
        log_likelihood, prior, lambda log_prob, prior_prob: log_prob + log(prior_prob)
    )
    # Null hosts bypass the join: they may be the majority of rows and would all land in one partition.
    scored = union_by_name(
        [evidence.join(hosts, "host"), evidence.filter(col("host").isNull())]
    )
    scored = scored.withColumn("joint", log_joint).withColumn(
        "posterior", _softmax(col("joint"))
    )

    def predict_language(scores: str) -> Column:
        return get(
            lit(languages), array_position(scores, array_max(scores)).cast("int") - 1
        )

    return scored.select(
        col("id").alias(id_column),
        "host",
        predict_language("posterior").alias("language"),
        array_max("posterior").alias("confidence"),
        predict_language("from_text").alias("text_language"),
        col("declared").alias("declared_language"),
    )


def _fit_declaration_model(
    evidence: DataFrame, languages: list[str], smoothing: float
) -> tuple[Column, Column]:
    """Return the log likelihoods of each page's declaration and the crawl-wide language distribution."""
    declared = nullif(col("declared"), lit(""))
    declared = when(~declared.isin(languages), UNDETERMINED).otherwise(declared)
    declared_index = array_position(lit(languages), declared).cast("int")
    votes = np.zeros((len(languages) + 1, len(languages)))
    for index, totals in (
        evidence.groupBy(declared_index)
        .agg(_sum_vectors("votes", len(languages)))
        .collect()
    ):
        votes[index or 0] += totals
    confusion_prior = _DECLARATION_TRUST * np.eye(len(languages)) + (
        1 - _DECLARATION_TRUST
    ) / len(languages)
    confusion = votes[1:] + smoothing * confusion_prior
    log_probs = array(*map(lit, np.log(confusion / confusion.sum(axis=0))))
    return get(log_probs, declared_index - 1), lit(
        (votes.sum(axis=0) + 1) / (votes.sum() + len(languages))
    )


def _compute_host_priors(
    evidence: DataFrame,
    languages: list[str],
    global_prior: Column,
    smoothing: float,
    suffix_languages: Mapping[str, str],
) -> DataFrame:
    """Return each ``host`` with its summed page votes (``host_votes``) and its domain's ``prior``.

    Each host is capped at one vote in its domain, and each domain at one in its suffix, so large sites cannot dominate.
    """

    def aggregate_votes(df: DataFrame, *keys: str) -> DataFrame:
        capped = df.withColumn("votes", _normalize_weights(col("votes"), at_least=1.0))
        return materialize(
            capped.groupBy(*keys).agg(_sum_vectors("votes", len(languages)))
        )

    def join_parent_priors(
        children: DataFrame, parents: DataFrame, join_key: str
    ) -> DataFrame:
        priors = parents.select(
            join_key,
            _smooth_with_prior(col("votes"), col("prior"), smoothing).alias("prior"),
        )
        return join_null_safe(children, priors, [join_key])

    domain = regexp_extract(
        "host", r"[^.]*(?:\.(?:ac|co|com|edu|gov|net|org)(?=\.[a-z]{2}$))?\.?[^.]*$", 0
    )
    hosts = (
        evidence.filter(col("host").isNotNull())
        .groupBy("host")
        .agg(_sum_vectors("votes", len(languages)))
    )
    hosts = materialize(
        hosts.withColumns(
            {"domain": domain, "suffix": substring_index("host", ".", -1)}
        )
    )
    domains = aggregate_votes(hosts, "domain", "suffix")

    prior = global_prior
    classes = {
        suffix: name if name in languages else UNDETERMINED
        for suffix, name in suffix_languages.items()
    }
    if class_ids := {suffix: languages.index(name) for suffix, name in classes.items()}:
        class_id = map_from_arrays(lit(list(class_ids)), lit(list(class_ids.values())))[
            col("suffix")
        ]
        odds = _SUFFIX_TRUST / (1 - _SUFFIX_TRUST)
        prior = _normalize_weights(
            transform(
                global_prior, lambda p, i: p + when(i == class_id, odds).otherwise(0.0)
            )
        )
    suffixes = aggregate_votes(domains, "suffix").withColumn("prior", prior)
    hosts = join_parent_priors(
        hosts, join_parent_priors(domains, suffixes, "suffix"), "domain"
    )
    return hosts.select("host", col("votes").alias("host_votes"), "prior")


def _sum_vectors(vector_column: str, dimension: int) -> Column:
    return array(*(F.sum(col(vector_column)[i]) for i in range(dimension))).alias(
        vector_column
    )


def _normalize_weights(weights: Column, at_least: float = 0.0) -> Column:
    """Divide the weights by their sum or ``at_least``, whichever is larger."""

    def divide(total: Column) -> Column:
        return transform(
            weights, lambda weight: weight / greatest(total, lit(at_least))
        )

    return aggregate(weights, lit(0.0), lambda acc, weight: acc + weight, divide)


def _smooth_with_prior(votes: Column, prior: Column, smoothing: float) -> Column:
    return _normalize_weights(
        zip_with(votes, prior, lambda vote, prior_prob: vote + smoothing * prior_prob)
    )


def _softmax(scores: Column) -> Column:
    return _normalize_weights(
        zip_with(
            scores,
            array_repeat(array_max(scores), size(scores)),
            lambda a, b: exp(a - b),
        )
    )


def _iter_trigram_buckets(text: bytes) -> Iterator[np.ndarray]:
    """Yield chunks of hash buckets for the trigrams of the space-padded text, skipping those without a letter."""
    letters = text.lower().translate(_NON_LETTERS_TO_SPACES).strip()
    windows = np.ndarray(len(letters), "<u4", b" " + letters + b"   ", strides=1)
    for start in range(0, len(windows), _CHUNK_BYTES):
        trigrams = windows[start : start + _CHUNK_BYTES] & 0xFFFFFF
        yield trigrams[
            trigrams != int.from_bytes(b"   ")
        ] * _HASH_MULTIPLIER >> 32 - _BUCKET_BITS


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(1 << _BUCKET_BITS, np.int64))
    for batch in batches:
        for language, text in zip(batch["language"].to_pylist(), batch["text"]):
            for chunk in _iter_trigram_buckets(text.as_py()):
                np.add.at(counts[language], chunk, 1)
    for language, freq in counts.items():
        buckets = np.flatnonzero(freq)
        yield pa.record_batch(
            {
                "language": pa.repeat(language, len(buckets)),
                "bucket": buckets,
                "uses": freq[buckets],
            }
        )
