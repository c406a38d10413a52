"""Tests for the file-based jobs, run through the CLI where a command exists."""

import gzip
from pathlib import Path

import pytest

from chronocite import Years
from chronocite.cli import main
from chronocite.jobs.growth import write_study
from chronocite.jobs.resumable import ResumableHopPlot
from chronocite.jobs.workflow import stage_and_plot
from chronocite.plans.lineage import shared_folder
from chronocite.sources import files
from tests.builders import (
    TOY_CITATIONS,
    TOY_YEARS,
    make_chain,
    make_dated_graph,
    failing,
    get_file_mtimes,
    read_lines,
    write_lines,
)
from tests.compare import assert_rows_equal

# Synthetic malformed input lines.
MALFORMED_LINES = ["  111,112\t", "", "zwölf 13"]
SEPARATOR_LINE = "-" * 39


@pytest.fixture
def inputs(tmp_path):
    citations = [
        "# citing cited",
        *(f"{a}\t{b:07d}" for a, b in TOY_CITATIONS),
        *MALFORMED_LINES,
    ]
    dates = [f"{paper:07d} {year}-03-30" for paper, year in TOY_YEARS.items()]
    return write_lines(tmp_path / "cites", citations), write_lines(
        tmp_path / "dates", dates
    )


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


@pytest.fixture
def run(spark):
    return lambda *args: main(list(map(str, args)), spark)


def test_job_cleans_up_scratch_tables(spark, inputs, out):
    mtimes_before = get_file_mtimes(Path(shared_folder(spark)))
    write_study(spark, *inputs, str(out), Years(1992, 1993))
    assert get_file_mtimes(Path(shared_folder(spark))) == mtimes_before


def test_hop_plot_resumes_after_pause_and_crash(spark, out):
    graph = make_dated_graph(spark, make_chain(range(8)))
    assert ResumableHopPlot(spark, str(out)).run(graph, pause_after=3) is None
    paused_mtimes = get_file_mtimes(out)
    with failing(files, "write_marker"):
        ResumableHopPlot(spark, str(out)).run(graph)
    assert ResumableHopPlot(spark, str(out)).pairs_by_hop() == [14, 12, 10]

    hop_plot_df = ResumableHopPlot(spark, str(out)).run(graph)
    expected_counts = [
        (1, 14, 14),
        (2, 12, 26),
        (3, 10, 36),
        (4, 8, 44),
        (5, 6, 50),
        (6, 4, 54),
    ]
    assert_rows_equal(hop_plot_df, [(*row, row[2] / 56) for row in expected_counts])
    final_mtimes = get_file_mtimes(out)
    assert paused_mtimes.items() <= final_mtimes.items()

    ResumableHopPlot(spark, str(out)).run(graph)
    assert get_file_mtimes(out) == final_mtimes
    with pytest.raises(FileExistsError, match="another job"):
        ResumableHopPlot(spark, str(out)).run(graph.through(1999))
