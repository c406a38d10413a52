"""Test the factorization machine against its definition and on word, text and metadata features."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from chronocite.llm import factorization
from chronocite.llm.quality_classifier import (
    METADATA_BUCKETS,
    WORD_BITS,
    fit_classifier,
)
from chronocite.llm.training import is_held_out, sample_labelled_docs
from chronocite.llm.words import Words
from chronocite.plans.rows import create_small_df
from tests.compare import collect_sorted_rows
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, label int"
SPARSE_ROW = factorization.SparseRows(
    np.array([4]), np.array([0, 2, 3, 5]), np.array([1, -0.5, 2, 0.3])
)
PARAMETERS = np.random.default_rng(0).normal(0, 0.5, (4, 6))


def compute_holdout_accuracy(docs, metadata_cols=()):
    model = fit_classifier(
        docs, docs.where(~is_held_out()).select("doc_id", "label"), metadata_cols
    )
    scored_df = model.score(docs.where(is_held_out()))
    return scored_df.selectExpr("avg(int(int(score > 0.5) = label))").first()[0]


def test_predict_matches_explicit_pairwise_sum():
    terms = PARAMETERS[:, SPARSE_ROW.indices] * SPARSE_ROW.values
    logit = terms[0].sum() + sum(a @ b for a, b in combinations(terms[1:].T, 2))
    assert factorization.predict(PARAMETERS, SPARSE_ROW) == pytest.approx(
        [1 / (1 + np.exp(-logit))]
    )


def test_gradient_matches_finite_differences():
    def loss(parameters):
        return -np.log(factorization.predict(parameters, SPARSE_ROW)[0])

    deltas = 1e-6 * np.eye(PARAMETERS.size).reshape(-1, *PARAMETERS.shape)
    numerical_gradient = [
        (loss(PARAMETERS + delta) - loss(PARAMETERS - delta)) / 2e-6 for delta in deltas
    ]
    gradient = factorization.compute_gradient(PARAMETERS, SPARSE_ROW, np.array([1]))
    assert gradient.ravel() == pytest.approx(numerical_gradient, abs=1e-6)


def compute_pairwise_score(model, text):
    signals = np.log1p(np.sqrt([*plain.quality_signals(text).values()]))
    z_scores = ((signals - model.centers) / model.spreads).clip(-4, 4)
    features = dict(enumerate([*z_scores / len(signals) ** 0.5, 1]))
    word_counts = Counter(plain.split_words(text))
    bucket_counts = Counter()
    for word, count in word_counts.items():
        bucket_counts[
            int(Words.of([word.encode()]).hashes[0]) >> (64 - WORD_BITS)
        ] += count
    word_offset = len(features) + METADATA_BUCKETS
    features |= {
        word_offset + bucket: (count / word_counts.total()) ** 0.5
        for bucket, count in bucket_counts.items()
    }
    terms = [
        model.parameters[:, index].astype(float) * x for index, x in features.items()
    ]
    logit = sum(term[0] for term in terms) + sum(
        a[1:] @ b[1:] for a, b in combinations(terms, 2)
    )
    return 1 / (1 + np.exp(-logit))


def test_document_scores_match_pairwise_reference(spark):
    texts = [
        *(generate_text(n, 3 * n, 60) for n in range(30)),
        *EDGE_CASE_TEXTS,
        generate_text("long", 120_000, 100),
    ]
    docs = documents(spark, enumerate(texts))
    model = fit_classifier(
        docs, docs.selectExpr("doc_id", "int(doc_id % 2) AS label"), rounds=1
    )
    scores = [
        score
        for _, score in collect_sorted_rows(model.score(docs).select("doc_id", "score"))
    ]
    assert scores == pytest.approx(
        [compute_pairwise_score(model, text) for text in texts], abs=1e-5
    )


def test_learns_interaction_between_word_and_metadata(spark):
    rows = [
        (
            n,
            f"{generate_text(n, 6, 30)} {('sale', 'poem')[n % 2]}",
            "AB"[n // 2 % 2],
            (n + n // 2) % 2,
        )
        for n in range(4000)
    ]
    docs = create_small_df(
        spark, rows, "doc_id bigint, text string, section string, label int"
    )
    assert compute_holdout_accuracy(docs, ["section"]) > 0.97


def test_learns_from_text_statistics_when_all_words_are_unique(spark):
    rows = [
        (n, generate_text(n, 30, 10**9).replace(" ", ("$$ ", "ee ")[n % 2]), n % 2)
        for n in range(200)
    ]
    assert (
        compute_holdout_accuracy(
            create_small_df(spark, rows, "doc_id bigint, text string, label int")
        )
        == 1
    )


def test_edge_case_scores_depend_only_on_content(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (4, "One"), (None, "One")]
    docs = with_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "double(NULL) AS rating"
    )
    labels = create_small_df(
        spark, [(0, 0), (4, 1), (5, None), (None, 1), (7, 0), (7, 1)], LABELS_SCHEMA
    )
    scored_df = fit_classifier(docs, labels, ["rating", "score"], rounds=1).score(docs)
    scores = collect_sorted_rows(scored_df.selectExpr("coalesce(text, '')", "score"))
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert len(set(scores)) == len(dict(scores))
    assert_input_columns_preserved(scored_df, ["score"])


def test_score_is_one_half_without_labels(spark):
    docs = documents(spark, [(1, "some words")])
    model = fit_classifier(docs, create_small_df(spark, [], LABELS_SCHEMA))
    assert collect_sorted_rows(model.score(docs).select("score")) == [(0.5,)]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = documents(spark, [(n % 50, "text") for n in range(100)])
    labels = create_small_df(spark, [(n, 1) for n in range(1000)], LABELS_SCHEMA)
    sample = collect_sorted_rows(sample_labelled_docs(docs, labels, 20))
    assert len(set(sample)) == len(sample) == 20
    assert sample == collect_sorted_rows(
        sample_labelled_docs(docs.repartition(7), labels.repartition(2), 20)
    )
