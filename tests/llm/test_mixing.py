"""Tests that a data mix meets its source targets using full copies plus Pareto sampling."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from chronocite.llm import mixing
from chronocite.llm.mixing import (
    assign_cyclic_weights,
    plan_mix,
    compute_source_targets,
    apply_mix,
)
from chronocite.plans.rows import create_small_df
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    with_conflicting_columns,
)


def corpus(spark, rows):
    schema = "doc_id bigint, text string, source string, merit double"
    return create_small_df(spark, rows, schema).repartition(3)


def weights(spark, **source_weights):
    return create_small_df(
        spark, source_weights.items(), "source string, weight double"
    )


def make_varied_documents(count):
    rng = random.Random(0)
    sources = rng.choices(["hot", "warm", "rare"], [6, 3, 1], k=count)
    return [
        (
            doc_id,
            "w " * int(rng.lognormvariate(4, 1)),
            source,
            rng.choice([1.0, 2.0, 9.0]),
        )
        for doc_id, source in enumerate(sources)
    ]


@pytest.mark.parametrize("total", [None, 0, 4000, 10**9])
def test_excess_from_capped_sources_is_redistributed_iteratively(spark, total):
    sizes = {f"s{n}": 2**n for n in range(14)} | {"empty": 0, None: 77}
    source_weights = {source: 1 + index % 3 for index, source in enumerate(sizes)}
    caps = {source: 3 * size for source, size in sizes.items()}
    shares = plain.allocate_capped_shares(
        sum(sizes.values()) if total is None else total, source_weights, caps
    )
    result = compute_source_targets(
        create_small_df(spark, sizes.items(), "source string, source_size bigint"),
        create_small_df(spark, source_weights.items(), "source string, weight int"),
        total,
    )
    assert_rows_equal(
        result, [(source, sizes[source], shares[source]) for source in sizes]
    )


def test_plan_is_full_copies_plus_pareto_sample_per_stratum(spark, either_size):
    rows = make_varied_documents(900)
    weights_df = weights(spark, hot=2, warm=5, rare=5)
    plan = plan_mix(corpus(spark, rows), weights_df, preference=F.col("merit"), seed=7)
    by_source = defaultdict(list)
    for doc in plan.selectExpr("*", "xxhash64(7L, doc_key) AS draw").collect():
        by_source[doc.source].append(doc)
    assert {doc.copies for doc in by_source["rare"]} == {3}
    for docs in by_source.values():
        full_copies, remainder = divmod(docs[0].target, docs[0].source_size)
        sizes = {doc.doc_id: doc.size for doc in docs}
        allocated_words = plain.allocate_capped_shares(
            remainder, {i: rows[i][3] * sizes[i] for i in sizes}, sizes
        )
        strata = defaultdict(list)
        for doc in docs:
            prob = allocated_words[doc.doc_id] / doc.size
            assert doc.expected_copies == pytest.approx(full_copies + prob)
            if 0 < prob < 1:
                uniform = doc.draw % 2**64 / 2**64
                rank = uniform / (1 - uniform) / (prob / (1 - prob))
                strata[int(4 * math.log2(doc.size))].append((rank, prob, doc))
            else:
                assert doc.copies == full_copies + prob
        carry = 0
        for _, members in sorted(strata.items(), reverse=True):
            target_words = sum(prob * doc.size for _, prob, doc in members)
            mean_size = target_words / sum(prob for _, prob, _ in members)
            count = max(
                0,
                min(len(members), math.floor((carry + target_words) / mean_size + 0.5)),
            )
            carry += target_words - count * mean_size
            extra_copies = [doc.copies - full_copies for _, _, doc in sorted(members)]
            assert extra_copies == [1] * count + [0] * (len(members) - count)
        assert sum(doc.copies * doc.size for doc in docs) == pytest.approx(
            docs[0].target, rel=0.02
        )


def test_sampling_frequencies_match_inclusion_probabilities(spark):
    rows = [(doc_id, "a b c", "web", float(1 + doc_id % 4)) for doc_id in range(8000)]
    plan = plan_mix(
        corpus(spark, rows), weights(spark, web=1), 12_000, preference=F.col("merit")
    )
    sample_counts = Counter(
        doc.doc_id % 4 for doc in plan.where("copies = 1").collect()
    )
    assert sample_counts.total() == 4000
    assert [sample_counts[group] for group in range(4)] == pytest.approx(
        [400, 800, 1200, 1600], abs=70
    )


def test_plan_depends_on_seed_but_not_on_row_order(spark):
    rows = make_varied_documents(300)
    weights_df = weights(spark, hot=1, warm=1, rare=1)

    def collect_copies(docs, seed):
        return collect_sorted_rows(
            plan_mix(docs, weights_df, seed=seed).select("doc_id", "copies")
        )

    baseline = collect_copies(corpus(spark, rows), 0)
    assert baseline == collect_copies(corpus(spark, rows[::-1]).repartition(7), 0)
    assert baseline != collect_copies(corpus(spark, rows), 1)


def test_plan_and_apply_handle_edge_case_rows(spark):
    preferences = [None, math.nan, -1.0, math.inf, 0.0, 1.0, 2.0, 3.0, 4.0]
    rows = [
        (n, *values)
        for n, values in enumerate(
            zip(EDGE_CASE_TEXTS, [None] * 9, preferences, strict=True)
        )
    ]
    rows += [(None, "the same row", "same", 1.0)] * 200
    rows += [(20, "w " * 300_000, "unwanted", 1.0), (21, "", "blank", 1.0)]
    weight_rows = [
        (None, 1),
        ("same", 1),
        ("same", 1),
        ("blank", 4),
        ("unwanted", None),
        ("gone", 9),
    ]
    docs = with_conflicting_columns(corpus(spark, rows))
    weights_df = create_small_df(spark, weight_rows, "source string, weight int")
    plan = plan_mix(docs, weights_df, total_words=1350, preference=F.col("merit"))
    plan_rows = plan.collect()
    assert Counter((doc.doc_id, doc.size) for doc in plan_rows) == Counter(
        (doc_id, len(plain.split_words(text))) for doc_id, text, _, _ in rows
    )
    targets = {doc.source: doc.target for doc in plan_rows}
    assert targets == {None: 450, "same": 900, "blank": 0, "unwanted": 0}
    assert Counter(doc.copies for doc in plan_rows if doc.source == "same") == {
        1: 100,
        2: 100,
    }

    mixed = apply_mix(docs, plan)
    expected = [
        (doc.doc_id, doc.source) for doc in plan_rows for _ in range(doc.copies)
    ]
    assert_rows_equal(mixed.select("doc_id", "source"), expected)
    assert_input_columns_preserved(mixed, ["copy"])


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    sources = ["", "B", "a", "é", "￿", "\U0001f600", None]
    docs = corpus(spark, [(0, "", source, None) for source in sources * 2])
    assert dict(assign_cyclic_weights(docs, [5, 2, 1]).collect()) == dict(
        zip(sources, [5, 2, 1, 5, 2, 1, 5], strict=True)
    )


def test_summary_reports_total_words_unique_words_and_target_deviation(spark):
    rows = [(n, "a b", "web" if n < 10 else "code", None) for n in range(14)]
    rows += [(20, "w " * 10, "book", None), (21, None, None, None)]
    plan = plan_mix(
        corpus(spark, rows), weights(spark, web=5, code=10, book=4), total_words=38
    )
    expected = [
        ("web", 10, 20, 10, 10, 10, 1, 0),
        ("code", 4, 8, 20, 20, 8, 3, 0),
        ("book", 1, 10, 8, 10, 10, 1, 0.25),
        (None, 1, 0, 0, 0, 0, 0, None),
    ]
    assert_rows_equal(mixing.summarize_mix(plan), expected)


def test_type_token_ratio(spark):
    docs = corpus(spark, [(0, "a b a a", "", None), (1, None, "", None)])
    assert collect_sorted_rows(docs.select("doc_id", mixing.type_token_ratio())) == [
        (0, 0.5),
        (1, 0.0),
    ]


def test_empty_documents_or_weights_produce_empty_mix(spark):
    for rows, source_weights in (([], {"web": 1}), (make_varied_documents(5), {})):
        docs = corpus(spark, rows)
        assert (
            apply_mix(docs, plan_mix(docs, weights(spark, **source_weights))).collect()
            == []
        )
