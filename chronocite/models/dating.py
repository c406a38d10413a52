"""Estimate the publication year of an undated paper from its neighbors in the citation graph.

A naive Bayes model is trained on citations between dated papers. For each publication year, it
learns the year distributions of cited and citing papers. The estimate is the posterior median,
which minimizes the expected absolute error.
"""

import numpy as np
from pyspark.sql import DataFrame

from chronocite.plans.joins import lookup_ends
from chronocite.plans.lineage import Saved, save
from chronocite.plans.rows import aggregate
from chronocite.years import Years


def estimate_years(citations: DataFrame, known_years: Saved, years: Years) -> DataFrame:
    """Return ``(paper_id, estimated_year)`` for undated papers citing or cited by a dated paper.

    ``known_years`` holds ``(paper_id, year)`` and is the model's only source of dates.
    """
    edges = lookup_ends(
        citations.select("src", "dst").where("src <> dst"), known_years, how="left"
    )
    # `clue` is a categorical feature encoding a neighbor's year and the citation direction.
    # The lower half of its range is for cited papers and the upper half for citing papers.
    cited_sql = f"dst_year - {years.first}"
    citing_sql = f"src_year - {years.first} + {len(years)}"
    endpoints = edges.distinct().selectExpr(
        f"stack(2, src, src_year, {cited_sql}, dst, dst_year, {citing_sql}) AS (paper_id, year, clue)"
    )
    features = save(endpoints.where("clue IS NOT NULL")).table
    log_prior, log_likelihood = _fit_naive_bayes(features, known_years.table, years)

    score_exprs = [
        f"{prior}D + sum(array({', '.join(f'{value}D' for value in feature_log_probs)})[clue])"
        for prior, feature_log_probs in zip(log_prior, log_likelihood, strict=True)
    ]
    scored = aggregate(
        features.where("year IS NULL"),
        ["paper_id"],
        scores=f"array({', '.join(score_exprs)})",
    )
    weights_sql = "transform(scores, score -> exp(score - array_max(scores)))"
    cumsum_sql = "transform(weights, (_, i) -> reduce(slice(weights, 1, i + 1), 0D, (a, b) -> a + b))"
    median_index_sql = (
        "size(filter(running, mass -> mass < element_at(running, -1) / 2))"
    )
    return (
        scored.selectExpr("paper_id", f"{weights_sql} AS weights")
        .selectExpr("paper_id", f"{cumsum_sql} AS running")
        .selectExpr("paper_id", f"{years.first} + {median_index_sql} AS estimated_year")
    )


def _fit_naive_bayes(
    features: DataFrame, known_years: DataFrame, years: Years
) -> tuple[np.ndarray, np.ndarray]:
    """Return Laplace-smoothed log priors per year and log likelihoods per year and feature.

    Only the aggregated counts are collected to the driver: up to 300 rows for a twelve-year span.
    """
    year_counts = np.ones(len(years))
    feature_counts = np.ones((len(years), 2 * len(years)))
    examples = features.where("year IS NOT NULL").unionByName(
        known_years, allowMissingColumns=True
    )
    for year, feature, count in examples.groupBy("year", "clue").count().collect():
        if feature is None:
            year_counts[year - years.first] += count
        else:
            feature_counts[year - years.first, feature] += count
    return np.log(year_counts / year_counts.sum()), np.log(
        feature_counts / feature_counts.sum(axis=1, keepdims=True)
    )
