"""PageRank on a large graph propagates scores in arrays and matches plain power iteration."""

from collections import Counter

import pytest

from chronocite.operators import centrality
from chronocite.plans.adjacency import Adjacency
from tests.builders import make_dated_graph, make_random_links, make_star, watching


@pytest.mark.parametrize(
    "more", [[], [*make_random_links(range(30), 40), (7, 0), (29, 1)]]
)
def test_pagerank_iterations_avoid_reference_joins_on_large_graph(
    spark, as_if_large, more
):
    references = {*make_star(0, range(1, 40)), *more}
    papers = range(42)
    out_degrees, scores = Counter(src for src, _ in references), [1 / 42] * 42
    for _ in range(4):
        dangling_mass = sum(scores[paper] for paper in papers if not out_degrees[paper])
        contributions = [
            sum(scores[a] / out_degrees[a] for a, b in references if b == p)
            for p in papers
        ]
        scores = [
            0.15 / 42 + 0.85 * (contribution + dangling_mass / 42)
            for contribution in contributions
        ]
    graph = make_dated_graph(spark, references, dict.fromkeys(papers, 1992))
    with watching(Adjacency, "send") as joins:
        actual = dict(centrality.pagerank(graph, iterations=4).collect())
    assert actual == pytest.approx(dict(enumerate(scores)), rel=1e-12)
    assert not joins
