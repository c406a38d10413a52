"""Rewiring preserves degrees, keeps the graph simple, and has little overlap with the original."""

import random
from collections import Counter

import pandas as pd
from chronocite.operators import rewiring
from chronocite.queries import jobs
from chronocite.queries.shared_sql import (
    EXPORTED_INPUT_CTES,
    build_snapshot_ctes,
    build_statement,
)
from tests.builders import make_dated_graph, read_lines, write_lines
from tests.compare import collect_sorted_rows, run_sql


def assert_valid_rewiring(rows):
    assert Counter((*row[2:4], row[1]) for row in rows) == Counter(
        row[2:] for row in rows
    )
    assert len({(row[0], row[4]) for row in rows if row[0] != row[4]}) == len(rows)


def test_rewire_randomizes_citations_when_all_papers_cite_same_hubs(spark, monkeypatch):
    monkeypatch.setattr(rewiring, "LOT_ROWS", 500)
    local_citations = [(src, src + step) for src in range(10, 700) for step in (1, 2)]
    citations = [
        *local_citations,
        *((src, hub) for src in range(10, 700) for hub in range(10)),
    ]
    rows = collect_sorted_rows(
        rewiring.rewire(make_dated_graph(spark, citations).references())
    )
    assert_valid_rewiring(rows)
    non_hub_pdf = pd.DataFrame([row for row in rows if row[1] >= 10])[[0, 1, 4]]
    assert len(set(local_citations) & {(row[0], row[4]) for row in rows}) < 0.02 * len(
        local_citations
    )
    assert non_hub_pdf.rank().corr()[4].abs()[[0, 1]].max() < 0.1


def test_rewire_depends_on_seed_but_not_row_order_or_duplicates(spark, either_size):
    rng = random.Random(0)
    citations = [(rng.randrange(25), rng.randrange(25)) for _ in range(150)]
    years = {paper: 1992 + paper % 2 for paper in range(25)}

    def run_rewire(rows, seed):
        references_df = make_dated_graph(spark, rows, years).references()
        return collect_sorted_rows(rewiring.rewire(references_df, seed, rounds=2))

    baseline = run_rewire(citations, seed=1)
    assert_valid_rewiring(baseline)
    assert (
        baseline
        == run_rewire(citations[::-1] * 2, seed=1)
        != run_rewire(citations, seed=2)
    )


def test_shuffled_control_record_is_valid_rewiring_of_sample(spark, sample):
    ctes = build_snapshot_ctes(2003, 2003, EXPORTED_INPUT_CTES)
    references = run_sql(
        sample, build_statement(ctes, "SELECT * FROM refs ORDER BY ALL")
    )
    rewired_df = jobs.shuffled_control_record(spark, sample)
    assert [dtype for _, dtype in rewired_df.dtypes] == [
        "bigint",
        "bigint",
        "int",
        "int",
        "bigint",
    ]
    assert_valid_rewiring(rows := collect_sorted_rows(rewired_df))
    assert [row[:4] for row in rows] == references
