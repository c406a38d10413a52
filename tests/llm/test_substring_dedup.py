"""Test that seed-and-extend deduplication matches a brute-force comparison of all windows."""

import random
from collections import Counter

import pytest

from chronocite.llm.substring_dedup import find_repeats, remove_repeats
from tests.compare import collect_sorted_rows
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)


def assert_matches_reference(result, docs, size):
    actual = [
        (r.doc_id, plain.split_words(r.text), r.n_words, r.n_removed)
        for r in result.collect()
    ]
    assert Counter(map(repr, actual)) == Counter(
        map(repr, plain.remove_duplicate_substrings(docs, size))
    )


@pytest.mark.parametrize("size", [1, 7, 12])
def test_handles_partial_matches_from_two_word_vocabulary(spark, size):
    docs = [
        (doc_id, generate_text(doc_id, 5 + 2 * doc_id, vocabulary=2))
        for doc_id in range(40)
    ]
    assert_matches_reference(remove_repeats(documents(spark, docs), size), docs, size)


def test_handles_shared_passages_duplicates_and_edge_cases(spark, either_size):
    rng = random.Random(0)
    passage = generate_text("passage", 130).split()
    excerpts = (
        " ".join(passage[rng.randrange(45) : rng.randrange(80, 131)]) for _ in range(30)
    )
    texts = [
        f"{generate_text(n, n)} {excerpt}\n{generate_text(-n, 20)}"
        for n, excerpt in enumerate(excerpts)
    ]
    docs = list(
        enumerate(
            [
                *texts,
                texts[4],
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                generate_text("long", 30_000),
            ],
            -5,
        )
    )
    docs += [
        docs[0],
        (docs[0][0], texts[9]),
        (None, texts[2]),
        (99, docs[-1][1][5000:90_000]),
    ]
    result = remove_repeats(with_conflicting_columns(documents(spark, docs)))
    assert_matches_reference(result, docs, 50)
    assert_input_columns_preserved(result, ["n_words", "repeats"])


def test_find_repeats_returns_maximal_spans_with_source(spark):
    long = generate_text("long", 200)
    at_min = generate_text("enough", 50)
    below_min = generate_text("short", 49)
    docs = [
        (1, f"a {long} b {at_min} c {below_min}"),
        (2, f"{below_min} d {at_min} e e {long}"),
    ]
    repeats = find_repeats(documents(spark, docs)).drop("text_hash")
    assert collect_sorted_rows(repeats) == [(2, 50, 100, 1, 202), (2, 102, 302, 1, 1)]


def test_preserves_whitespace_in_remaining_text(spark):
    docs = documents(spark, [(1, "a b c"), (2, " x\t\ty\na  b\nc \nz\n")])
    assert collect_sorted_rows(remove_repeats(docs, 3).select("text")) == [
        (" x\t\ty\nz\n",),
        ("a b c",),
    ]
