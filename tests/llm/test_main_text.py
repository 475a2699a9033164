import html
import random
import re
from functools import reduce

import pytest
from pyspark.sql.functions import rand, spark_partition_id

from tests.llm.corpus import (
    get_physical_plan,
    generate_text,
    get_shuffle_columns,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, read_table_rows
from touchline.llm import queries
from touchline.llm.article import ArticleFinder
from touchline.llm.main_text import extract_main_text, infer_wrappers
from touchline.llm.page_tokens import parse_page
from touchline.llm.wrappers import finished, from_bytes, generalise, to_bytes

PAGES_SCHEMA = "page_id long, url string, html string"

# Synthetic site templates. Only the first three use semantic tags or descriptive class names.
LAYOUTS = {
    "semantic": """<header><h1>The Site</h1><nav>{menu}</nav></header><main><article><header><h1>{title}</h1>
        <p>{date}</p></header>{lead}<div class="ad-slot">{advert}</div>{body}<footer>{date}</footer></article>
        <section id="comments">{comments}</section></main><aside>{advert}</aside><form><p>Search</p></form>""",
    "classes": """<form><div class="page with-sidebar"><div class="cookieNotice">We use cookies.</div>
        <div class="post"><h1 class="title">{title}</h1><div class="entry">{lead}{body}</div>
        <div class="share"><a href="/s">Share</a></div></div><div class="sidebar">{advert}</div></div></form>""",
    "titled": """<header><h1>The Site</h1></header><div class="wrap"><div class="post-header"><h1>{title}</h1>
        {date}</div></div><div class="text">{lead}{cells}</div><div class="box">{advert}</div>""",
    "opaque": """<div class="q1">{menu}</div>{optional}<div class="q2"><div class="q3"><h1>{title}</h1>{lead}
        <div class="q4"><p>Become a member today and read on for less.</p></div>{body}<ul>{menu}</ul></div>
        <div class="q5">{comments}</div></div><div class="q6">{advert}</div><div class="q7">{terms}</div>""",
    "bare": "<div>{menu}</div>{optional}<div><h1>{title}</h1>{lead}{body}</div><div>{advert}</div><div>{terms}</div>",
    "boxes": "<ul>{menu}</ul><div class=m><h1>{title}</h1>{boxes}</div><div class=n>{advert}</div>",
    "breaks": "<div>{menu}</div><div>{title}<br>{lines}</div><div>{advert}</div>",
    "table": "<table><tr><td>{menu}<td><h1>{title}</h1>{lead}{body}<td>{advert}<tr><td>{terms}</table>",
}


def generate_page(layout: str, seed: int) -> tuple[str, str]:
    rng = random.Random(seed)
    title, lead, *paragraphs = [
        generate_text(rng, n_words)
        for n_words in (5, *rng.choices(range(3, 60), k=rng.randint(2, 9)))
    ]
    block_templates = [
        "<p>{}</p>",
        "<p>{}",
        "<h2>{}</h2>",
        "<ul><li>{}</ul>",
        "<blockquote><p>{}</p></blockquote>",
    ]
    parts = {
        "title": title,
        "lead": f"<p>{lead}</p>",
        "body": "".join(
            rng.choice(block_templates).format(text) for text in paragraphs
        ),
        "boxes": "".join(f"<div>{text}</div>" for text in (lead, *paragraphs)),
        "lines": "<br><br>".join([lead, *paragraphs]),
        "cells": f"<table>{''.join(f'<tr><th>Note<td>{text}' for text in paragraphs)}</table>",
        "menu": "".join(
            f'<li><a href="/{n}">{generate_text(rng, 2)}</a></li>'
            for n in range(rng.randint(3, 9))
        ),
        "comments": "".join(
            f"<div><b>{generate_text(rng, 1)}</b><p>{generate_text(rng, 25)}</p></div>"
            for _ in range(seed % 7)
        ),
        "optional": "<div>Closed for repairs on Sunday.</div>" * (seed % 2),
        "advert": generate_text(rng, 12),
        "date": f"{seed} May",
        "terms": f"<p>{generate_text(random.Random(0), 400)}</p>",
    }
    paragraphs = (
        [f"Note\n{text}" for text in paragraphs]
        if "{cells}" in LAYOUTS[layout]
        else paragraphs
    )
    return LAYOUTS[layout].format(**parts), "\n".join([title, lead, *paragraphs])


def extract_site_articles(site_pages: list[str]) -> list[str]:
    """Infer a single wrapper from all pages and use it to extract each page's article text."""
    wrapper = reduce(
        generalise,
        (from_bytes(to_bytes(parse_page(markup)[0])) for markup in site_pages),
    )
    finder = ArticleFinder(from_bytes(to_bytes(finished(wrapper))))
    return ["\n".join(finder.article(*parse_page(markup))) for markup in site_pages]


def assert_extracts_only_article(
    template: str, pages: int, n_ad_variants: int = 1
) -> None:
    """Assert that extraction keeps the article fields ({0} to {3}) and drops all other fields and static text."""
    site_pages, expected = [], []
    for i in range(pages):
        rng = random.Random(i)
        article = [generate_text(rng, n_words) for n_words in (5, 14, 50, 40)]
        comments = "".join(
            f"<article><b>{generate_text(rng, 1)}</b><p>{generate_text(rng, 60)}</article>"
            for _ in range(i % 9)
        )
        teasers = "".join(
            f"<div class=t><a href=/>{generate_text(rng, 4)}</a><p>{generate_text(rng, 20)}</div>"
            for _ in range(6)
        )
        advert = generate_text(random.Random(-1 - i % n_ad_variants), 12)
        site_pages.append(
            template.format(
                *article,
                comments=comments,
                teasers=teasers,
                advert=advert,
                other=generate_text(rng, 30),
            )
        )
        expected.append("\n".join(article))
    assert extract_site_articles(site_pages) == expected


@pytest.mark.parametrize("pages", [1, 20])
@pytest.mark.parametrize(
    "template",
    [
        '<div class="content has-sidebar"><article><h2>{0}</h2><p>{1}<p>{2}<p>{3}</article>@</div>',
        '<div class="content sidebar-left"><article><h2>{0}</h2><p>{1}<p>{2}<p>{3}</article>@</div>',
        '<h1>{0}</h1><div class="content sidebar-left"><p>{1}<p>{2}<p>{3}</p></div>@',
        '<main><h1>{0}</h1><div class="ad-supported"><p>{1}<p>{2}<p>{3}</p></div></main>@',
        "<form><div><h2>{0}</h2><p>{1}<p>{2}<p>{3}</div>@</form>",
        '<form><div id="nav-push"><div><h2>{0}</h2><p>{1}<p>{2}<p>{3}</div>@</div></form>',
        '<article><h1>{0}</h1><p>{1}</p><section id="market-share"><p>{2}</section><p>{3}</article>@',
        '<div><h1>{0}</h1><section id="intro"><p>{1}<p>{2}</section><section id="ad-markets"><p>{3}</section></div>@',
        '<article><h1>{0}</h1><h2 id="related-work">{1}</h2><p>{2}<p>{3}</p>@</article>',
        "<article><header><h1>{0}</h1><p>7 May</p><p>{1}</p></header><p>{2}<p>{3}</article>@",
        '<article><h1>{0}</h1><p>{1}<pre><code><span class="hljs-comment">{2}</span></code></pre><p>{3}</article>@',
        '<div><h1>{0}</h1><p>{1}<div class=line><span class="token comment">{2}</span></div><p>{3}</div>@',
        '<article><h1>{0}</h1><p>{1}</p><section id="comments-on-the-plan"><p>{2}</section><p>{3}</article>@',
        '<article class="post tag-cookies social"><h2>{0}</h2><p>{1}<p>{2}<p>{3}</article>@',
    ],
)
def test_removes_boilerplate_and_keeps_article_with_misleading_markup(template, pages):
    boilerplate = "<section id=comments>{comments}</section><div class=sidebar>{other}</div><div id=related>{teasers}</div>"
    assert_extracts_only_article(template.replace("@", boilerplate), pages)


def test_removes_unlabelled_comments_longer_than_article():
    assert_extracts_only_article(
        "<div><h1>{0}</h1><p>{1}<p>{2}<p>{3}</div><div class=q>{comments}</div>",
        pages=40,
    )


@pytest.mark.parametrize(
    "wordings, pages", [(2, 20), (25, 500), (100, 500), (400, 2000)]
)
def test_removes_block_with_recurring_text_variants(wordings, pages):
    assert_extracts_only_article(
        "<div><h1>{0}</h1><p>{1}<div class=q>{advert}</div><p>{2}<p>{3}",
        pages,
        wordings,
    )


@pytest.mark.parametrize("siblings", [6, 60, 3000])
def test_removes_constant_block_regardless_of_sibling_count(siblings):
    site_pages, expected = [], []
    for seed in range(6):
        rng = random.Random(seed)
        texts = [generate_text(rng, 6) for _ in range(siblings + 3 * seed)]
        blocks = [
            f'<div class="{"ab"[i % 2] if i % 3 else f"own{i}"}">{text}</div>'
            for i, text in enumerate(texts)
        ]
        blocks_with_ads = [
            block + "<div class=q>Join us.</div>" * (i % 4 == 1)
            for i, block in enumerate(blocks)
        ]
        site_pages.append(f"<div>{''.join(blocks_with_ads)}</div>")
        expected.append("\n".join(texts))
    assert extract_site_articles(site_pages) == expected


@pytest.mark.parametrize("levels", [1, 58, 5000])
def test_extraction_is_independent_of_nesting_depth(levels):
    inner_html = "<h1>{0}</h1><p>{1}<aside><div><p>{other}</div></aside><p>{2}<div class=q><p>{advert}</div><p>{3}"
    assert_extracts_only_article("<div>" * levels + inner_html, pages=3)


def test_removing_unlabelled_ad_requires_multi_page_wrapper():
    site_pages, articles = zip(*(generate_page("opaque", seed) for seed in range(200)))
    assert extract_site_articles(site_pages) == list(articles)
    assert not any(
        extract_site_articles([markup]) == [article]
        for markup, article in zip(site_pages, articles)
    )


def test_mismatches_generalise_to_text_fields_and_repeated_or_optional_elements(spark):
    markup = [
        "<div>Books of</div><div>Ann</div><div class=b>A</div>",
        "<div>Books of</div><div>Bo</div><section>New!</section><div class=b>B</div><div class=b>C</div>",
        "<div>Books of</div><div>Cy</div><div class=b>D</div><div class=b>E</div><div class=b>F</div>",
    ]
    pages = table(
        spark,
        PAGES_SCHEMA,
        [(n, f"http://u@Shop.example:80/{n}", page) for n, page in enumerate(markup)],
    )
    ((host, wrapper),) = (
        infer_wrappers(pages.repartition(40)).table.select("host", "wrapper").collect()
    )
    expected_pattern = "<div>CONSTANT</div><div>#TEXT</div>(<section>#TEXT</section>)?(<div>#TEXT</div>)+"
    assert (host, str(from_bytes(wrapper))) == ("shop.example", expected_pattern)


@pytest.mark.parametrize("max_broadcast_bytes", [0, 1 << 20])
def test_extracts_articles_from_multiple_sites(spark, as_if_large, max_broadcast_bytes):
    cases = [
        (n, f"https://{layout}.example/{n}", *generate_page(layout, n))
        for layout in LAYOUTS
        for n in range(25)
    ]
    pages = table(spark, PAGES_SCHEMA, [row[:3] for row in cases]).repartition(3)
    extracted = extract_main_text(pages, max_broadcast_bytes=max_broadcast_bytes)
    assert ("SortMergeJoin" not in get_physical_plan(extracted)) == bool(
        max_broadcast_bytes
    )
    assert_rows_equal(extracted, [(seed, url, text) for seed, url, _, text in cases])


def test_infers_wrapper_per_layout_for_host_with_many_layouts(spark):
    rows, expected = [], []
    for n in range(240):
        rng, layout = random.Random(n), f"kind{n // 4}"
        title, *body = (generate_text(rng, n_words) for n_words in (5, 40, 40))
        ad_blocks = "".join(
            f'<div class="{layout}-box{i}">Join us.</div>' for i in range(30)
        )
        markup = f"""<div class="{layout}"><header><h1>{title}</h1></header>
            <div class="{layout}-text"><p>{body[0]}</p>{ad_blocks}<p>{body[1]}</p></div></div>"""
        rows.append((n, f"https://large.example/{n}", markup))
        expected.append((n, "\n".join([title, *body])))
    rows += [(n + 240, "https://small.example/", markup) for n, _, markup in rows[:4]]
    expected += [(n + 240, text) for n, text in expected[:4]]
    # This page has a unique layout, so its title and ad blocks can only be inferred from the most similar pages.
    rows[9] = (
        *rows[9][:2],
        f'{rows[9][2]}<div class="one-off"><a href="/">Home</a></div>',
    )
    pages = table(spark, PAGES_SCHEMA, rows)
    wrappers = infer_wrappers(pages.repartition(3))
    assert wrappers.table.count() == 60 + 1
    assert_rows_equal(
        infer_wrappers(pages.orderBy(rand(1)).coalesce(1)).table, wrappers.table
    )
    assert_rows_equal(extract_main_text(pages, wrappers).drop("url"), expected)


def test_splits_skewed_host_and_avoids_shuffling_html_or_hostless_pages(
    spark, as_if_large
):
    urls = [
        [None, "https://hot.example/", f"https://site{n // 30}.example/"][n % 3]
        for n in range(600)
    ]
    cases = [
        (n, url, *generate_page("opaque" if url else "semantic", n))
        for n, url in enumerate(urls)
    ]
    extracted = extract_main_text(
        table(spark, PAGES_SCHEMA, [row[:3] for row in cases]), max_broadcast_bytes=0
    )
    assert ["blocks#" in columns for columns in get_shuffle_columns(extracted)] == [
        True,
        False,
    ]
    assert not any("html#" in columns for columns in get_shuffle_columns(extracted))
    actual = extracted.withColumn("task", spark_partition_id()).collect()
    assert_rows_equal(
        [(row.page_id, row.text) for row in actual],
        [(n, text) for n, _, _, text in cases],
    )
    partitions_by_url = {
        url: {row.task for row in actual if row.url == url}
        for url in (None, "https://hot.example/")
    }
    assert len(partitions_by_url["https://hot.example/"]) == 4 and not set.intersection(
        *partitions_by_url.values()
    )


def test_query_extracts_article_element_text(spark, sample):
    expected = []
    for page in read_table_rows(sample, "pages"):
        fragments = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows_equal(queries.html_extraction(spark, sample), expected)


def test_edge_case_pages_and_conflicting_columns(spark):
    lines = [f"Line {i}" for i in range(20_000)]
    duplicate_html, article = generate_page("semantic", 3)
    # Synthetic, intentionally malformed HTML.
    cases = {
        None: "",
        "": "",
        "<nav>Home</nav><article></article>": "",
        "just\n text, 1 < 2": "just text, 1 < 2",
        "<P title='a>b'>un<b>bro</b>ken &amp;lt; &#x1F600;<script>'</p>'</script><!-- <p>no -->!": "unbroken &lt; 😀!",
        f"<p>&#{'9' * 5000};<span hidden>no<span>no</span>no</span> yes<br>next<a href='": "� yes\nnext",
        "</div></p>" + "<div>" * 3000 + "deep": "deep",
        "<article>" + "".join(f"<div>{line}</div>" for line in lines): "\n".join(lines),
    }
    rows = [
        (n, url, page)
        for n, page in enumerate(cases)
        for url in (None, "no address", f"//site{n}.example")
    ]
    pages = with_conflicting_columns(
        table(
            spark,
            PAGES_SCHEMA,
            rows + [(None, "http://copies.example", duplicate_html)] * 6,
        )
    )
    extracted = extract_main_text(pages.withColumnRenamed("label", "text"))
    assert extracted.select("host").distinct().collect() == [("extra",)]
    assert_rows_equal(
        extracted.select("page_id", "text"),
        [(n, cases[page]) for n, _, page in rows] + [(None, article)] * 6,
    )


def test_empty_table(spark):
    assert extract_main_text(table(spark, PAGES_SCHEMA, [])).collect() == []
