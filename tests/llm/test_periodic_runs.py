"""Tests that tiling and merging fragments finds the same periodic runs as a brute-force search."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from chronocite.llm import periodic_runs
from chronocite.llm.documents import with_doc_key
from chronocite.llm.periodic_runs import (
    RunCriteria,
    collapse_runs,
    find_runs,
    z_function,
)
from chronocite.llm.queries import summarize_periodic_runs
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)


def make_nested_repeats(rng, depth):
    if not depth:
        return generate_text(rng.random(), rng.randint(1, 3), vocabulary=3).split()
    unit = [
        word
        for _ in range(rng.randint(1, 2))
        for word in make_nested_repeats(rng, depth - 1)
    ]
    return (unit * 6)[: rng.randint(len(unit), 6 * len(unit))]


def make_fibonacci_word(size):
    previous, current = ["a"], ["a", "b"]
    while len(current) < size:
        previous, current = current, current + previous
    return current


@given(st.lists(st.integers(0, 2), min_size=1, max_size=40))
def test_z_function_matches_brute_force(words):
    expected = [
        max(
            n
            for n in range(len(words) - shift + 1)
            if words[:n] == words[shift : shift + n]
        )
        for shift in range(len(words))
    ]
    assert z_function(words, 99) == expected and z_function(words, 3) == expected[:3]


@pytest.mark.parametrize("tile_words", [1, 50, 2**13])
@pytest.mark.parametrize(
    "rule", [RunCriteria(), RunCriteria(2, 2), RunCriteria(25, 3)], ids=str
)
def test_finds_nested_and_overlapping_runs_for_any_tile_size(
    spark, monkeypatch, rule, tile_words
):
    monkeypatch.setattr(periodic_runs, "TILE_WORDS", tile_words)
    monkeypatch.setattr(periodic_runs, "LONG_TEXT_BYTES", 500)
    rng = random.Random(0)
    texts = [make_nested_repeats(rng, 1 + n % 4) for n in range(80)]
    texts += [generate_text(n, 3 * n, vocabulary=2).split() for n in range(40)]
    texts += [
        make_fibonacci_word(600),
        ["ab"[pos.bit_count() % 2] for pos in range(1024)],
    ]
    expected = [
        (doc_id, *run)
        for doc_id, words in enumerate(texts)
        for run in plain.find_periodic_runs(words, rule.min_words, rule.min_repeats)
    ]
    result = find_runs(documents(spark, enumerate(map(" ".join, texts))), rule)
    assert_rows_equal(result.select("doc_id", "start", "period", "length"), expected)


def test_finds_minimum_length_run_at_every_offset(spark):
    cases = [
        (period, offset, trim)
        for period in (1, 2, 3, 4, 7, 8)
        for offset in range(26)
        for trim in (0, 1)
    ]
    texts = [
        [
            *(f"lead{n}" for n in range(offset)),
            *(f"w{n % period}" for n in range(max(6, 4 * period) - trim)),
        ]
        for period, offset, trim in cases
    ]
    result = find_runs(documents(spark, enumerate(map(" ".join, texts)))).drop(
        "text_hash"
    )
    expected = [
        (n, offset, max(6, 4 * period), period)
        for n, (period, offset, trim) in enumerate(cases)
        if not trim
    ]
    assert_rows_equal(result, expected)


def test_long_repetition_yields_one_run_with_bounded_fragment_count(spark):
    unit = generate_text("unit", 40_000, vocabulary=10**9)
    docs = documents(
        spark, [(1, "again " * 200_000), (2, f"first {f'{unit} ' * 5} last")]
    )
    assert_rows_equal(
        find_runs(docs).drop("text_hash"), [(1, 0, 200_000, 1), (2, 1, 200_000, 40_000)]
    )
    tiles = periodic_runs.split_into_tiles(with_doc_key(docs), RunCriteria())
    assert periodic_runs.find_tile_fragments(tiles).count() < 41_000


def test_collapse_runs_handles_edge_case_rows(spark, either_size):
    repetitive_text = "so\tit goes\n" * 5 + "ha " * 7 + "end"
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, repetitive_text),
        (50, repetitive_text),
        (50, "x y " * 4),
        (None, repetitive_text),
    ]
    expected = []
    for doc_id, text in docs:
        runs = plain.find_periodic_runs(words := plain.split_words(text))
        kept_words = plain.collapsed(words, runs)
        expected.append(
            (
                doc_id,
                " ".join(kept_words),
                runs,
                len(words),
                len(words) - len(kept_words),
            )
        )
    result = collapse_runs(with_conflicting_columns(documents(spark, docs)))
    assert_rows_equal(
        result.select("doc_id", "text", "runs", "n_words", "n_dropped"), expected
    )
    assert expected[-1][1] == "so it goes ha end"
    assert_input_columns_preserved(result, ["runs", "n_words", "n_dropped"])


def test_summary_reports_earliest_run_on_length_tie(spark):
    report = summarize_periodic_runs(
        documents(spark, [(1, "x " + "a b " * 4 + "a " + "c " * 9), (2, None)])
    )
    assert [row[:6] for row in collect_sorted_rows(report)] == [
        (1, 2, 1, 9, 2, 4500),
        (2, 0, *[None] * 4),
    ]


def test_collapse_runs_handles_empty_input(spark):
    assert collapse_runs(documents(spark, [])).collect() == []


def test_rejects_min_repeats_below_two():
    with pytest.raises(ValueError, match="at least 2"):
        RunCriteria(min_repeats=1)


def test_preserves_whitespace_when_single_spaced_is_false(spark):
    unchanged_texts = ["", " \n", "if x:\r\n\tgo  on\u00a0é\n", "end" + " " * 200_000]
    cases = [
        *((text, text, 0) for text in unchanged_texts),
        (None, "", 0),
        ("  Title\n\nha ha\tha  ha ha ha\nbye \n", "  Title\n\nha\nbye \n", 5),
        ("\tbuy now\n" * 5, "\tbuy now\n", 8),
    ]
    rows = [(doc_id, case[0]) for doc_id, case in enumerate(cases)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    result = periodic_runs.collapse_runs(docs, single_spaced=False)
    expected = [(doc_id, *case[1:]) for doc_id, case in enumerate(cases)]
    assert_rows_equal(result.select("doc_id", "text", "n_dropped"), expected)
