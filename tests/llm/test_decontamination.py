"""Tests that spaced seeds find the same overlaps as a brute-force comparison of all windows."""

from itertools import combinations

import pytest

from chronocite.llm import decontamination
from chronocite.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    find_matches,
    find_overlaps,
    flag_contaminated,
)
from chronocite.plans.rows import create_small_df
from tests.builders import watching
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)


def benchmark(spark, items):
    return create_small_df(spark, items, "item_id bigint, text string")


def get_contamination_flags(spark, texts, items):
    docs, items = documents(spark, enumerate(texts)), benchmark(spark, enumerate(items))
    return [
        flag
        for _, flag in collect_sorted_rows(
            flag_contaminated(docs, items)["doc_id", "contaminated"]
        )
    ]


def replace_words(text, positions):
    return " ".join(
        "other" if pos in positions else word for pos, word in enumerate(text.split())
    )


def test_tolerates_at_most_two_substitutions(spark):
    item = generate_text("item", 13)
    edits = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    texts = [
        f"{generate_text(positions, 3)} {replace_words(item, positions)}"
        for positions in edits
    ]
    assert get_contamination_flags(spark, texts, [item]) == [
        len(positions) <= 2 for positions in edits
    ]


@pytest.mark.parametrize("filter_words", [1, 2**22])
def test_rejects_false_positives_for_any_filter_size(spark, monkeypatch, filter_words):
    monkeypatch.setattr(decontamination, "MOST_FILTER_WORDS", filter_words)
    texts = [generate_text(n, n, vocabulary=3) for n in range(90)]
    items = [generate_text(-n, 25, vocabulary=3) for n in range(1, 8)]
    expected = [any(plain.has_overlap(text, item) for item in items) for text in texts]
    assert (
        10 < sum(expected) < 80
        and get_contamination_flags(spark, texts, items) == expected
    )


def test_matching_ignores_case_punctuation_and_whitespace(spark):
    item = "Élan über école: " * 5
    texts = ["«ÉLAN»\u00a0Über—École\n" * 5, "elan uber ecole " * 5]
    assert get_contamination_flags(spark, texts, [item]) == [True, False]


def test_short_items_must_match_over_their_full_length(spark):
    ten_words = generate_text(1, 10)
    seven_words = generate_text(2, 7)
    six_words = generate_text(3, 6)
    texts = [
        replace_words(ten_words, [4]),
        replace_words(ten_words, [0, 9]),
        f"a {seven_words} b",
        replace_words(seven_words, [6]),
        six_words,
    ]
    texts += [replace_words(six_words, [2]), "On Zugzwang.", "zugzwangs"]
    expected = [True, False, True, False, True, False, True, False]
    assert (
        get_contamination_flags(
            spark, texts, [ten_words, seven_words, six_words, "zugzwang"]
        )
        == expected
    )


def test_scripts_without_spaces_are_compared_by_character(spark):
    item = "长江是中国最长的河流。它的源头在哪一个省份？"
    texts = [
        f"请问{item}答案如下",
        f"我想{item.replace('最长', '很短')}",
        "长江是一条河流。",
    ]
    assert get_contamination_flags(spark, texts, [item]) == [True, True, False]


@pytest.mark.parametrize("most_windows", [0, 1, 1000])
def test_matches_brute_force_for_any_seed_refinement_threshold(
    spark, monkeypatch, most_windows
):
    monkeypatch.setattr(decontamination, "MOST_WINDOWS", most_windows)
    docs = [(n, generate_text(n, n, vocabulary=3)) for n in range(90)]
    items = {n: generate_text(-n, n, vocabulary=3) for n in range(5, 28)}
    result = flag_contaminated(documents(spark, docs), benchmark(spark, items.items()))
    expected = [
        (doc_id, *plain.measure_contamination(text, items)) for doc_id, text in docs
    ]
    assert_rows_equal(
        result.select("doc_id", "contaminated", "item_ids", "longest_overlap"), expected
    )


def test_overlap_reports_offsets_in_document_and_item(spark):
    item = generate_text("item", 40)
    docs = documents(
        spark, [(5, f"a b c {item} d"), (6, " ".join(item.split()[10:30]))]
    )
    overlaps = find_overlaps(docs, benchmark(spark, [(8, item), (9, item)])).drop(
        "text_hash"
    )
    assert_rows_equal(
        overlaps, [row for n in (8, 9) for row in ((5, n, 3, 43, 0), (6, n, 0, 20, 10))]
    )


def test_rewritten_middle_splits_overlap_in_two(spark):
    item = generate_text("item", 100)
    docs = documents(spark, [(5, replace_words(item, range(20, 80)))])
    overlaps = find_overlaps(docs, benchmark(spark, [(8, item)])).drop("text_hash")
    assert collect_sorted_rows(overlaps) == [(5, 8, 0, 22, 0), (5, 8, 78, 100, 78)]


def make_templated_inputs(spark, preamble, count):
    texts = [(n, f"{preamble} {generate_text(n, 20, 10**9)}") for n in range(2 * count)]
    return documents(spark, texts[:count]), benchmark(spark, texts[count:])


def test_reports_all_items_with_a_common_preamble(spark, either_size):
    result = flag_contaminated(
        *make_templated_inputs(spark, generate_text("preamble", 15), 30)
    )
    assert (
        collect_sorted_rows(result.select("item_ids", "longest_overlap"))
        == [([*range(30, 60)], 17)] * 30
    )


@pytest.mark.parametrize("words", [9, 15])
def test_common_preamble_does_not_cause_join_explosion(spark, words):
    def count_joined_rows(count):
        with watching(decontamination, "lookup") as joins:
            find_matches(
                *make_templated_inputs(spark, generate_text("preamble", words), count)
            )
        pair_dfs = (
            df.selectExpr("explode(others)") if "others" in df.columns else df
            for df in joins
        )
        return sum(df.count() for df in pair_dfs)

    assert count_joined_rows(200) <= 5.1 * count_joined_rows(40)


def test_detects_widely_copied_passage_among_edge_case_rows(spark, either_size):
    item = generate_text("item", 15)
    leaked = [
        *((n, f"{generate_text(n, n)} {item}") for n in range(20, 45)),
        (None, item),
        (4, item),
    ]
    leaked += [leaked[0], (99, f"{generate_text('long', 60_000)} {item}")]
    clean = [*enumerate(EDGE_CASE_TEXTS), (None, "clean")]
    docs = with_conflicting_columns(documents(spark, leaked + clean))
    items = with_conflicting_columns(
        benchmark(spark, [(None, item), (1, None), (2, ""), (2, "")])
    )
    result = flag_contaminated(docs, items)
    expected = [(*doc, doc in leaked) for doc in leaked + clean]
    assert_rows_equal(result.select("doc_id", "text", "contaminated"), expected)
    assert_input_columns_preserved(result, ["contaminated", "item_ids"])
    clean_df = drop_contaminated(docs, items)
    assert clean_df.columns == docs.columns
    assert_rows_equal(clean_df.select("doc_id", "text"), clean)


def test_empty_benchmark_flags_no_documents(spark):
    assert get_contamination_flags(spark, [generate_text(0, 30)], []) == [False]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="would miss"):
        SpacedSeeds(masks=("111111",))
