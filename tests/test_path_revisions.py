"""Stored paths match a full rebuild after links are removed, restored or moved to another year."""

import itertools
import random

from chronocite.plans.rows import create_small_df
from chronocite.stores.paths import PathStore
from tests import brute_force
from tests.builders import (
    make_chain,
    failing,
    get_file_mtimes,
    make_links_df,
    make_random_links,
    make_star,
)
from tests.compare import assert_rows_equal


def make_dated_links_df(spark, years):
    rows = [(year, *link) for link, year in years.items()]
    return create_small_df(spark, rows, "year int, src bigint, dst bigint")


def recompute_paths(years):
    candidates = [(1, year, list(link)) for link, year in years.items()]
    for via, neighbors in brute_force.neighbors(years).items():
        for src, dst in itertools.combinations(sorted(neighbors), 2):
            candidates.append(
                (2, max(map(years.get, make_chain([src, via, dst]))), [src, via, dst])
            )
    best_by_pair = {
        (candidate[2][0], candidate[2][-1]): candidate
        for candidate in sorted(candidates, reverse=True)
    }
    return [(*pair, *candidate) for pair, candidate in best_by_pair.items()]


def test_paths_match_rebuild_after_removing_and_restoring_links(spark, tmp_path):
    rng = random.Random(0)
    links = sorted(
        {*make_random_links(range(200), 900), *make_star(0, range(1, 200, 3))}
    )
    years = {link: rng.randint(1992, 1997) for link in links}
    store = PathStore(spark, str(tmp_path))
    store.add_links(make_dated_links_df(spark, years))

    removed = rng.sample(links, 300)
    edge_cases = [removed[0], (None, 3), (5, 5), (900, 901)]
    store.remove_links(
        make_links_df(spark, [*(link[::-1] for link in removed), *edge_cases])
    )
    remaining = {link: years[link] for link in years.keys() - removed}
    assert_rows_equal(store.paths(), recompute_paths(remaining))

    restored = {link: rng.randint(1992, 1997) for link in removed[:150]}
    store.add_links(make_dated_links_df(spark, restored))
    assert_rows_equal(store.paths(), recompute_paths(remaining | restored))


def test_revise_writes_only_invalidated_pairs_and_recovers_from_crash(spark, tmp_path):
    years = dict.fromkeys([*make_chain([1, 2, 3, 4, 1]), *make_chain([7, 8, 9])], 1992)
    store = PathStore(spark, str(tmp_path))
    store.add_links(make_dated_links_df(spark, years))
    papers_df = create_small_df(spark, [(2,), (2,), (None,)], "paper_id bigint")
    revised_years = {(1, 2): 1995}
    with failing(PathStore, "add_links"):
        store.revise(papers_df, make_dated_links_df(spark, revised_years))
    written_df = store.store.written_by("links-1", "paths").select("src", "dst", "path")
    assert_rows_equal(
        written_df, [(1, 2, None), (2, 3, None), (2, 4, None), (1, 3, [1, 4, 3])]
    )

    store = PathStore(spark, str(tmp_path))
    store.revise(papers_df, make_dated_links_df(spark, revised_years))
    mtimes_before = get_file_mtimes(tmp_path)
    store.revise(papers_df, make_dated_links_df(spark, revised_years))
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert_rows_equal(
        store.paths(),
        recompute_paths({k: y for k, y in years.items() if 2 not in k} | revised_years),
    )
