"""Array-based rewiring of a large graph gives the same result as row-based rewiring."""

import random

from chronocite.operators import rewiring
from chronocite.plans import limits, lineage
from tests.builders import make_dated_graph, settings, watching
from tests.compare import assert_rows_equal, collect_sorted_rows


def test_rewiring_large_graph_does_not_rewrite_citations_each_round(spark, monkeypatch):
    monkeypatch.setattr(rewiring, "LOT_ROWS", 50)
    rng = random.Random(0)
    papers = [-(2**63), *range(200), 2**63 - 1]
    citations = [(src, dst) for src in papers for dst in (0, *rng.sample(papers, 5))]
    years = {paper: 1992 + paper % 2 for paper in papers} | {7: 1994}
    references_df = make_dated_graph(spark, citations, years).references()
    expected = collect_sorted_rows(rewiring.rewire(references_df, seed=-5, rounds=3))
    with settings(spark, {limits.TASK_ROWS: 400}), watching(
        lineage, "save_to"
    ) as saved_tables:
        assert_rows_equal(rewiring.rewire(references_df, seed=-5, rounds=3), expected)
    assert sum(table.rows == len(expected) for table in saved_tables) == 1
