"""Large distance store updates shuffle compressed arrays and write each pair only once."""

from chronocite.plans import limits
from chronocite.plans.lineage import save
from chronocite.stores import keyed
from chronocite.stores.distances import DistanceStore
from tests import brute_force
from tests.builders import make_chain, make_dated_graph, settings, watching
from tests.compare import assert_rows_equal


def test_large_update_does_not_materialize_intermediate_copy_of_pairs(spark, tmp_path):
    papers = [-(2**63), *range(38), 2**63 - 1]
    initial_links = make_chain(papers)
    added_links = make_chain([papers[0], 50, 51, papers[-1]])
    graph = make_dated_graph(
        spark,
        [*initial_links, *added_links],
        dict.fromkeys(papers, 1992) | {50: 1993, 51: 1993},
    )
    old_distances, new_distances = (
        brute_force.distances(brute_force.neighbors(links))
        for links in (initial_links, [*initial_links, *added_links])
    )
    before_after_rows = [
        (a, b, old_distances.get((a, b)), hops)
        for (a, b), hops in new_distances.items()
        if a < b
    ]
    store = DistanceStore(spark, str(tmp_path))
    with settings(spark, {limits.TASK_ROWS: 200}), watching(
        keyed, "save"
    ) as saved_tables:
        store.update(graph.through(1992))
        assert_rows_equal(
            store.update(graph), [row for row in before_after_rows if row[2] != row[3]]
        )
    assert [saved.rows for saved in saved_tables] == [
        len(initial_links),
        len(added_links),
    ]
    assert_rows_equal(
        store.distances(), [(a, b, hops) for a, b, _, hops in before_after_rows]
    )
    single_source_df = store.distances_from(save(spark.range(30, 31).toDF("paper_id")))
    assert_rows_equal(
        single_source_df,
        [(a, b, hops) for (a, b), hops in new_distances.items() if a == 30],
    )
