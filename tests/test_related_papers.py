"""The related-papers query stays exact and efficient when a paper is linked to many hubs."""

from chronocite.operators import neighbors
from chronocite.plans.lineage import save
from tests import brute_force
from tests.builders import make_links_df, make_star, watching
from tests.compare import assert_rows_equal


def test_shared_hubs_are_probed_from_paper_with_fewer_hubs(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "LONG_LIST", 6)
    monkeypatch.setattr(neighbors, "FIRST_READ", 5)
    hubs = range(10, 50)
    links = [
        link for hub in hubs for link in make_star(hub, range(100 * hub, 100 * hub + 8))
    ]
    links += [
        *make_star(0, hubs),
        *make_star(1, hubs[:20]),
        *make_star(9000, hubs[15:35]),
        *make_star(2, hubs[:3]),
    ]
    with watching(neighbors, "grid_join") as joins:
        result_df = neighbors.related_papers(save(make_links_df(spark, links)), 2)
    assert_rows_equal(
        result_df, brute_force.related_papers(brute_force.neighbors(links), 2)
    )
    _, probes_df, *_ = joins
    assert probes_df.count() < 3 * len(links)
