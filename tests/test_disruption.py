"""The disruption index counts paper pairs exactly without shuffling one row per pair."""

import random

from chronocite.operators import impact
from tests.builders import make_links_df, get_shuffle_columns
from tests.compare import assert_rows_equal


def test_citing_pairs_are_shuffled_as_compressed_lists(spark, either_size, monkeypatch):
    monkeypatch.setattr(impact, "HUBS", 2)
    rng = random.Random(0)
    refs_by_paper = {
        p: {int(40 * rng.random() ** 2) for _ in range(3)} - {p} for p in range(3, 40)
    }
    expected = []
    for paper, focal_refs in refs_by_paper.items():
        later_refs = [
            refs for other, refs in refs_by_paper.items() if other // 2 > paper // 2
        ]
        citation_flags = [
            (paper in refs, bool(focal_refs & refs)) for refs in later_refs
        ]
        expected.append(
            (
                paper,
                *map(
                    citation_flags.count, [(True, False), (True, True), (False, True)]
                ),
            )
        )
    references_df = make_links_df(
        spark,
        [(src, dst) for src, focal_refs in refs_by_paper.items() for dst in focal_refs],
    )
    date_exprs = (
        f"date_add('2000-01-01', int({endpoint} DIV 2)) AS {endpoint}_date"
        for endpoint in ("src", "dst")
    )
    actual_df = impact.disruption(references_df.selectExpr("*", *date_exprs))
    assert ["cell", "pairs"] in get_shuffle_columns(actual_df)
    assert_rows_equal(actual_df.drop("disruption"), expected)
