import random
from collections import defaultdict
from os.path import commonprefix

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    get_physical_plan,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, read_table_rows, to_tuples
from touchline.llm import queries
from touchline.llm.line_dedup import remove_repeated_lines, find_repeated_runs
from touchline.llm.suffix_array import build_suffix_array


def reference_duplicate_runs(
    texts: dict[int, str], min_chars: int = 1, min_lines: int = 1
) -> list[tuple]:
    """Find duplicate runs of lines by brute force, comparing each suffix with every earlier suffix."""
    seen_suffixes, runs = defaultdict(list), []
    for doc_id, text in sorted(texts.items()):
        lines, max_end = text.split("\n"), 0
        for start, line in enumerate(lines):
            matches = [
                (len(commonprefix([lines[start:], suffix])), position)
                for position, suffix in seen_suffixes[line]
            ]
            length, source = max(matches, key=lambda match: match[0], default=(0, None))
            n_chars = sum(map(len, lines[start : start + length]))
            has_content = any(map(str.strip, lines[start : start + length]))
            if (
                start + length > max_end
                and has_content
                and length >= min_lines
                and n_chars >= min_chars
            ):
                runs.append((doc_id, start, length, n_chars, *source))
            max_end = max(max_end, start + length)
            seen_suffixes[line].append(((doc_id, start), lines[start:]))
    return runs


def test_ranks_match_lexicographic_suffix_order(spark):
    rng = random.Random(3)
    rows, suffixes = [], {}
    for start in range(0, 400, 10):
        symbols = rng.choices([0, 5, 9], k=rng.randint(1, 7))
        rows += [
            (start + offset, start + len(symbols), symbol)
            for offset, symbol in enumerate(symbols)
        ]
        suffixes |= {
            start + offset: tuple(symbols[offset:]) for offset in range(len(symbols))
        }
    index = build_suffix_array(
        table(spark, "position long, end long, symbol long", rows)
    )
    ranks = to_tuples(
        index.suffixes.join(index.order, "first").select("position", "rank")
    )
    assert sorted(position for position, _ in ranks) == list(suffixes)
    ranked = {(rank, suffixes[position]) for position, rank in ranks}
    assert [suffix for _, suffix in sorted(ranked)] == sorted(set(suffixes.values()))
    assert len(dict(ranked)) == len(ranked)


def test_runs_match_brute_force_on_highly_repetitive_texts(
    spark, as_if_large, unread_tables
):
    rng = random.Random(5)
    texts = {
        n: "\n".join(rng.choices(["a", "bb", "", f"only {n}"], [9, 9, 2, 1], k=n % 19))
        for n in range(90)
    }
    texts |= {90: "\n".join(["a"] * 14), 91: texts[37], 92: "a\nbb\n" * 7}
    documents = table(
        spark, DOCUMENTS_SCHEMA, rng.sample(sorted(texts.items()), len(texts))
    )
    runs = find_repeated_runs(documents, min_chars=3, min_lines=2)
    assert_rows_equal(runs, reference_duplicate_runs(texts, min_chars=3, min_lines=2))
    assert not unread_tables(runs)


def test_query_matches_brute_force(spark, sample):
    texts = {row["doc_id"]: row["text"] for row in read_table_rows(sample, "documents")}
    removed_ranges = defaultdict(list)
    for doc_id, start, length, *_ in reference_duplicate_runs(texts):
        removed_ranges[doc_id].append(range(start, start + length))
    expected = []
    for doc_id, text in texts.items():
        removed_indices = set().union(*removed_ranges[doc_id])
        retained_lines = [
            line for i, line in enumerate(text.split("\n")) if i not in removed_indices
        ]
        expected.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(removed_ranges[doc_id]),
                len(removed_indices),
            )
        )
    result = queries.line_dedup(spark, sample)
    assert_rows_equal(result, expected)
    assert "Python" not in get_physical_plan(result)


def test_deduplicates_short_shared_line_and_preserves_blank_lines(spark):
    shared_line = "Sign up for our weekly letter."
    rows = [
        (n, f"first {n}\n{shared_line}\nsecond {n}\n\nthird {n}\n \t\nlast {n}", 0)
        for n in range(40)
    ]
    documents = table(spark, f"{DOCUMENTS_SCHEMA}, n_chars long", rows)
    expected = [
        (n, text.replace(f"{shared_line}\n", "") if n else text) for n, text, _ in rows
    ]
    assert_rows_equal(
        remove_repeated_lines(documents).select("doc_id", "text"), expected
    )
    assert_rows_equal(
        corpus_pipeline.dedup_lines(spark, documents, "").select("doc_id", "text"),
        expected,
    )


def test_nulls_duplicates_long_texts_and_conflicting_columns(spark):
    passage = generate_text(random.Random(1), 60)
    long_text = "\n".join(f"line {i}" for i in range(30_000))
    rows = [
        (None, f"{passage}\nlast"),
        *[(1, f"Yes.\n{passage}")] * 2,
        (2, f"Yes.\nnew\n{passage}\nend"),
        (3, f"Yes.\n{passage}"),
        (4, None),
        (5, ""),
        (6, f"{long_text}\n{passage}"),
    ]
    documents = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, rows)
    ).withColumnRenamed("label", "removed_lines")
    result = remove_repeated_lines(documents)
    assert result.columns == [*documents.columns, "removed_runs"]
    expected = [
        (None, "last", 1),
        *[(*rows[1], 0)] * 2,
        (2, "new\nend", 2),
        (3, "", 2),
        (4, None, 0),
        (5, "", 0),
    ]
    assert_rows_equal(
        result.select("doc_id", "text", "removed_lines"), [*expected, (6, long_text, 1)]
    )


def test_empty_table(spark):
    assert remove_repeated_lines(table(spark, DOCUMENTS_SCHEMA, [])).count() == 0
