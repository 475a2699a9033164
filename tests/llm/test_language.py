import random

import numpy as np
import pytest

from tests.llm.corpus import generate_text, table, with_conflicting_columns
from tests.support import assert_rows_equal, read_table_rows
from touchline.llm import queries
from touchline.llm.language import (
    TextModel,
    declared_language,
    fit_text_model,
    identify_languages,
)

LABELLED_SCHEMA = "text string, lang string"
PAGES_SCHEMA = "page_id long, url string, text string, declared_language string"

# Synthetic languages keyed by real language codes.
SYLLABLES = {
    "de": "sch ung keit ü ach".split(),
    "en": "th ing wh ly ed".split(),
    "fr": "eau é oi que ai".split(),
}


def generate_language_text(language: str, seed: int = 0, words: int = 30) -> str:
    return generate_text(random.Random(seed), words, SYLLABLES[language])


@pytest.fixture(scope="module")
def model(spark) -> TextModel:
    rows = [
        (generate_language_text(language, seed), language.upper())
        for language in SYLLABLES
        for seed in range(100, 130)
    ]
    return fit_text_model(
        with_conflicting_columns(
            table(
                spark, LABELLED_SCHEMA, [*rows, (None, "de"), ("x", None), ("", "en")]
            )
        )
    )


def test_query_is_accurate_on_pages_and_held_out_documents(spark, sample):
    page_labels = {
        page["page_id"]: page["url"].split("/")[3]
        for page in read_table_rows(sample, "pages")
    }
    doc_labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample, "documents")
    }
    predictions = (
        queries.language_id(spark, sample)
        .withColumn("held_out", queries.is_held_out())
        .collect()
    )
    assert_rows_equal(
        [row[:2] for row in predictions],
        [(None, key) for key in page_labels] + [(key, None) for key in doc_labels],
    )
    assert (
        np.mean(
            [
                row.language == page_labels[row.page_id]
                for row in predictions
                if row.doc_id is None
            ]
        )
        >= 0.97
    )
    assert (
        np.mean(
            [
                row.language == doc_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.97
    )


def test_each_signal_determines_language_when_others_are_missing(spark, model):
    hosts = {
        "a.site.com": "fr",
        "b.site.com": "fr",
        **{f"www.other{n}.com": "en" for n in range(3)},
    }
    crawl = [
        (None, f"http://{host}/", generate_language_text(lang, n), lang)
        for host, lang in hosts.items()
        for n in range(20)
    ]
    crawl += [
        (None, f"http://{n}.club.co.uk/", generate_language_text("de", n), None)
        for n in range(8)
    ]
    cases = [
        ("http://a.site.com/x", "", None, "fr"),
        ("http://new.club.co.uk/x", None, None, "de"),
        ("http://new.co.uk/x", None, None, "en"),
        ("http://unseen.de/", " ", None, "de"),
        ("http://unseen.ru/", " ", None, "und"),
        (None, None, "xx", "und"),
        (None, None, "fr", "fr"),
        ("nonsense", "", None, "en"),
        ("http://a.site.com/x", generate_language_text("de", words=50_000), "en", "de"),
    ]
    pages = with_conflicting_columns(
        table(
            spark,
            PAGES_SCHEMA,
            crawl + [(n, *case[:3]) for n, case in enumerate(cases)] * 2,
        )
    )
    predictions = identify_languages(pages, model).collect()
    assert len(predictions) == len(crawl) + 2 * len(cases) and all(
        1 / 3 <= row.confidence <= 1 for row in predictions
    )
    actual = [
        (row.page_id, row.language) for row in predictions if row.page_id is not None
    ]
    assert_rows_equal(actual, [(n, case[3]) for n, case in enumerate(cases)] * 2)


def test_discounts_declared_language_shared_by_all_pages(spark, model):
    crawl = [
        (None, f"http://{lang}.org/", generate_language_text(lang, n), "en")
        for lang in SYLLABLES
        for n in range(30)
    ]
    predictions = identify_languages(
        table(spark, PAGES_SCHEMA, [*crawl, (1, "http://fr.org/", "", "en")]), model
    )
    assert predictions.filter("page_id = 1").first().language == "fr"


def test_unknown_languages_and_digits_are_undetermined(spark, model):
    crawl = [
        (None, "http://a.com/", generate_language_text("en", n), "en")
        for n in range(50)
    ]
    texts = [
        "Сегодня в городе тепло и солнечно.",
        "今日はとても良い天気です。",
        "12345 67890 3.14 (555) 0100",
    ]
    pages = [
        (1, url, text, lang)
        for text in texts
        for url, lang in (("http://a.ru/", "ru"), ("http://a.com/", "en"))
    ]
    language_counts = (
        identify_languages(table(spark, PAGES_SCHEMA, crawl + pages), model)
        .groupBy("page_id", "language")
        .count()
    )
    assert_rows_equal(language_counts, [(None, "en", 50), (1, "und", 6)])


def test_posteriors_match_numpy_reference(spark, model):
    rng, classes = random.Random(2), model.languages
    hosts = [
        None,
        "a.one.fr",
        "b.one.fr",
        "a.two.fr",
        "a.one.ru",
        "a.one.com",
        "b.one.com",
        "a.two.com",
    ]
    texts = [
        generate_language_text(rng.choice(list(SYLLABLES)), n)[: rng.randrange(6)]
        for n in range(200)
    ]
    rows = [
        (rng.choice(hosts), text, rng.choice([None, "en", "en", "fr", "ru"]))
        for text in texts
    ]

    def normalise(weights: np.ndarray) -> np.ndarray:
        return weights / weights.sum()

    def cap_total_weight(votes: np.ndarray) -> np.ndarray:
        return votes / max(votes.sum(), 1)

    likelihoods = np.exp(
        [model.log_likelihoods(text.encode()) or [0] * 4 for text in texts]
    )
    votes = np.array(
        [normalise(row) * bool(text) for row, text in zip(likelihoods, texts)]
    )
    global_prior = normalise(votes.sum(axis=0) + 1)
    declared_one_hot = np.array(
        [
            [
                declared is not None and declared.replace("ru", "und") == c
                for c in classes
            ]
            for *_, declared in rows
        ]
    )
    confusion = declared_one_hot.T @ votes + 5 * (0.9 * np.eye(4) + 0.1 / 4)
    host_votes = {
        host: votes[[row[0] == host for row in rows]].sum(axis=0) for host in hosts[1:]
    }
    domain_votes = {
        h[2:]: sum(
            cap_total_weight(host_votes[other])
            for other in host_votes
            if other[2:] == h[2:]
        )
        for h in host_votes
    }
    expected = []
    for page_id, (host, _, declared) in enumerate(rows):
        prior = global_prior
        if host:
            suffix_one_hot = np.array(
                [host[6:].replace("ru", "und") == c for c in classes]
            )
            prior = normalise(global_prior + suffix_one_hot * 0.7 / 0.3)
            suffix_votes = sum(
                cap_total_weight(domain_votes[domain])
                for domain in domain_votes
                if domain[4:] == host[6:]
            )
            for level_votes in (
                suffix_votes,
                domain_votes[host[2:]],
                host_votes[host] - votes[page_id],
            ):
                prior = normalise(level_votes + 5 * prior)
        declared_likelihood = (
            declared_one_hot[page_id] @ confusion / confusion.sum(axis=0)
            if declared
            else 1
        )
        posterior = normalise(likelihoods[page_id] * declared_likelihood * prior)
        expected.append((page_id, classes[posterior.argmax()], float(posterior.max())))
    pages = table(
        spark,
        PAGES_SCHEMA,
        [
            (n, host and f"http://{host}/", *rest)
            for n, (host, *rest) in enumerate(rows)
        ],
    )
    assert_rows_equal(
        identify_languages(pages, model).select("page_id", "language", "confidence"),
        expected,
    )


def test_parses_declared_language_from_html(spark):
    cases = {
        '<HTML class="a" LANG="pt-BR">': "pt",
        "<html xml:lang=de>": "de",
        "<html><meta content='fr, en' http-equiv=Content-Language>": "fr",
        '<html data-lang="it" lang="english"><p lang="es">': None,
        None: None,
    }
    assert_rows_equal(
        table(spark, "html string", zip(cases)).select(
            "html", declared_language("html")
        ),
        cases.items(),
    )


def test_empty_tables_and_ties(spark, model):
    blank_pages = table(spark, PAGES_SCHEMA, [(1, None, None, None)])
    assert identify_languages(table(spark, PAGES_SCHEMA, []), model).collect() == []
    assert_rows_equal(
        identify_languages(blank_pages, model), [(1, None, "de", 1 / 4, None, None)]
    )
    assert (
        identify_languages(
            blank_pages, fit_text_model(table(spark, LABELLED_SCHEMA, []))
        )
        .first()
        .language
        == "und"
    )
