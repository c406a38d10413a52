"""Predict the probability of a link between two papers that have a common neighbor.

Features cover both the number of common neighbors and their publication dates. Authors often copy
references from the papers they cite, so a neighbor dated between the two is strong evidence.
"""

import math
from collections.abc import Sequence

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame

from chronocite.models.linear import assemble_features, linear_predictor_sql
from chronocite.operators.edges import to_arcs
from chronocite.operators.neighbors import wedges
from chronocite.plans.joins import lookup, lookup_ends
from chronocite.plans.lineage import save
from chronocite.plans.rows import aggregate

_SRC_IS_OLDER = "src_day <= dst_day"
# When a common neighbor was published, indexed by how many of the pair's two papers precede it.
_TIME_PERIODS = ("before", "between", "after")
# Subtract a pair's own link from its papers' degree counts to prevent label leakage.
_FEATURE_GROUPS = (
    {
        "shared": "ln(common)",
        "rarity": "ln(weight_before + weight_between + weight_after)",
        "overlap": "common / (older.degree + newer.degree - 2 * label - common)",
        "lower_degree": "ln(least(older.degree, newer.degree) - label)",
        "older_degree": "ln(older.degree - label)",
        "newer_degree": "ln(newer.degree - label)",
    },
    {
        **{f"shared_{period}": f"ln(1 + common_{period})" for period in _TIME_PERIODS},
        **{f"rarity_{period}": f"weight_{period}" for period in _TIME_PERIODS},
        "any_between": "double(common_between > 0)",
    },
    {
        "older_backward": "ln(1 + older.backward)",
        "older_forward": "ln(1 + older.degree - older.backward - label)",
        "newer_backward": "ln(1 + newer.backward - label)",
        "newer_forward": "ln(1 + newer.degree - newer.backward)",
        "cites_nothing": "double(newer.backward = label)",
    },
    {"days_apart": "ln(1 + newer.day - older.day)", "recency": "newer.day / 365D"},
)
_FEATURES = {name: sql for group in _FEATURE_GROUPS for name, sql in group.items()}
_IS_VALIDATION_PAIR = "pmod(xxhash64(src, dst), 4) = 0"
_TOLERANCE = 1e-6
# Not an early-stopping limit: a fit that reaches it without converging raises an error.
_MAX_ITERATIONS = 1000


def score_pairs(links: DataFrame, dates: DataFrame, holdout_sql: str) -> DataFrame:
    """Return ``(src, dst, score)`` for pairs that have a common neighbor and match ``holdout_sql``.

    Links that match the SQL predicate are excluded from the graph. A logistic regression is trained
    on all other pairs with a common neighbor, with features selected on a validation split of those
    pairs. ``dates`` holds one ``(paper_id, pub_date)`` row for each linked paper.
    """
    pairs = save(
        _build_pair_features(links.where(f"NOT ({holdout_sql})"), dates),
        linked_share=f"avg(if({holdout_sql}, NULL, label))",
        training_share=f"avg(if(({holdout_sql}) OR {_IS_VALIDATION_PAIR}, NULL, label))",
    )
    labeled_df = pairs.table.where(f"NOT ({holdout_sql})")
    score_sql = f"{pairs.metrics['linked_share'] or 0.0}D"
    if 0 < (pairs.metrics["training_share"] or 0) < 1:
        score_sql = f"round(1 / (1 + exp(-({_fit_log_odds_sql(labeled_df, _select_features(labeled_df))}))), 6)"
    return pairs.table.where(holdout_sql).selectExpr(
        "src", "dst", f"{score_sql} AS score"
    )


def _select_features(labeled_df: DataFrame) -> list[str]:
    """Run forward selection, keeping each feature group that lowers the validation log loss."""
    training_df = labeled_df.where(f"NOT {_IS_VALIDATION_PAIR}")
    validation_df = labeled_df.where(_IS_VALIDATION_PAIR)
    selected, best_loss = [], math.inf
    for group in _FEATURE_GROUPS:
        margin_sql = (
            f"(2 * label - 1) * ({_fit_log_odds_sql(training_df, [*selected, *group])})"
        )
        loss = (
            validation_df.selectExpr(
                f"avg(log1p(exp(least(-{margin_sql}, 700))))"
            ).first()[0]
            or 0.0
        )
        if loss < best_loss:
            selected, best_loss = [*selected, *group], loss
    return selected


def _fit_log_odds_sql(pairs: DataFrame, feature_cols: Sequence[str]) -> str:
    """Fit a logistic regression and return a SQL expression for the log odds of a link."""
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=1e-3, tol=_TOLERANCE, maxIter=_MAX_ITERATIONS
    )
    model = estimator.fit(assemble_features(pairs, feature_cols))
    if model.summary.numIterations >= _MAX_ITERATIONS:
        raise ArithmeticError("the link model does not converge")
    return linear_predictor_sql(model, feature_cols)


def _build_pair_features(links: DataFrame, dates: DataFrame) -> DataFrame:
    pub_days = save(dates.selectExpr("paper_id", "unix_date(pub_date) AS day"))
    later_endpoint_sql = f"if({_SRC_IS_OLDER}, dst, src) AS later"
    dated_links = save(
        lookup_ends(links, pub_days).selectExpr("src", "dst", later_endpoint_sql)
    )
    degrees = aggregate(
        to_arcs(dated_links.table, ["later"]),
        ["paper_id"],
        degree="count(1)",
        backward="count_if(later = paper_id)",
    )
    papers = save(degrees.join(pub_days.table, "paper_id"))

    in_period = {
        period: f"int(src_later = via) + int(dst_later = via) = {num_preceding}"
        for num_preceding, period in enumerate(_TIME_PERIODS)
    }
    pairs = aggregate(
        lookup(
            wedges(dated_links), papers.select("paper_id AS via", "degree"), ["via"]
        ),
        ["src", "dst"],
        common="count(1)",
        **{
            f"common_{period}": f"count_if({in_period[period]})"
            for period in _TIME_PERIODS
        },
        **{
            f"weight_{period}": f"sum(if({in_period[period]}, 1 / degree, 0))"
            for period in _TIME_PERIODS
        },
    )
    labeled_df = pairs.join(dated_links.table, ["src", "dst"], "left")
    src_struct, dst_struct = (
        f"struct({endpoint}_degree AS degree, {endpoint}_backward AS backward, {endpoint}_day AS day)"
        for endpoint in ("src", "dst")
    )
    enriched_df = lookup_ends(save(labeled_df).table, papers).selectExpr(
        "*",
        "double(later IS NOT NULL) AS label",
        f"if({_SRC_IS_OLDER}, {src_struct}, {dst_struct}) AS older",
        f"if({_SRC_IS_OLDER}, {dst_struct}, {src_struct}) AS newer",
    )
    feature_exprs = (f"{sql} AS {name}" for name, sql in _FEATURES.items())
    return enriched_df.selectExpr("src", "dst", "label", *feature_exprs)
