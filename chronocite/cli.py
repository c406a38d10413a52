"""The command line: one subcommand for each job. Paths may be on any Hadoop file system."""

import argparse
import re
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from chronocite.functions.coverage import (
    EFFECTIVE_DIAMETER_QUANTILE,
    MAX_HOPS,
    YEARLY_STOP_RULE,
    StopRule,
)
from chronocite.jobs import (
    control,
    growth,
    hop_plots,
    loading,
    routes,
    staging,
    workflow,
)
from chronocite.jobs.resumable import ResumableHopPlot
from chronocite.plans.lineage import scratch_scope
from chronocite.plans.rows import create_small_df
from chronocite.queries.catalog import get_queries
from chronocite.queries.inputs import whole_graph
from chronocite.session import build_session
from chronocite.sources import text
from chronocite.sources.outputs import OutputFolder, list_partition_years
from chronocite.years import ALL_YEARS, EARLY_YEARS, DATASET_START_YEAR, Years

_FORMATS = {
    f.name: f
    for f in (
        text.CITATION_FORMAT,
        text.DATE_FORMAT,
        text.NEIGHBOR_FORMAT,
        text.PATH_FORMAT,
    )
}
_YEARLY_INPUT_HELP = (
    "a folder of subfolders snapshot_year=<year>, or YEAR=PATH[,YEAR=PATH...]"
)
_PATH_ARG_HELP = {
    "citations": "text files of lines '<citing id> <cited id>'",
    "dates": "text files of lines '<id> <YYYY-MM-DD>'",
    "input": f"text files; for staged kinds, {_YEARLY_INPUT_HELP}",
    "staging": "a folder with the subfolders 'neighbors' and 'paths', as text or Parquet",
    "neighbors": "a flat folder of one year's lines '(<id>,List(<id>, <id>))'",
    "paths": "a flat folder of one year's lines '(<id>~<id>,<id> <id> <id>)'",
    "histogram": "a file or flat folder of lines '(<hops>,<pairs>)'",
    "histograms": f"lines '(<hops>,<pairs>)' or Parquet: {_YEARLY_INPUT_HELP}",
    "tables": "the folder of a collection's Parquet tables",
    "index": "a folder written by route-index",
    "requests": "a Parquet table with the columns src and dst",
    "output": "the folder to write to",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run the job that ``argv`` names. Gives the exit status."""
    arguments = _build_parser().parse_args(argv)
    spark = spark or build_session(f"chronocite {arguments.command}")
    try:
        with scratch_scope(spark):
            arguments.run(spark, arguments)
    except (FileExistsError, FileNotFoundError, ValueError) as error:
        print(f"chronocite: {error}", file=sys.stderr)
        return 1
    return 0


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load text files into a typed Parquet table."""
    line_format = _FORMATS[args.kind]
    if line_format in (text.NEIGHBOR_FORMAT, text.PATH_FORMAT):
        source = _parse_yearly_input(args.input)
        loading.load_yearly_files(
            spark, line_format, source, args.output, **_get_common_options(args)
        )
    else:
        loading.load_files(
            spark, line_format, args.input, args.output, **_get_common_options(args)
        )


def _growth_report(spark: SparkSession, args: Namespace) -> None:
    """Write each year's cumulative nodes and edges as a text report."""
    growth.write_growth_report(
        spark, *_get_text_job_args(args), **_get_common_options(args)
    )


def _study(spark: SparkSession, args: Namespace) -> None:
    """Write each year's nodes, edges and effective diameter as CSV."""
    diameters = args.diameters_through, args.estimate_later
    growth.write_study(
        spark, *_get_text_job_args(args), *diameters, **_get_common_options(args)
    )


def _stage(spark: SparkSession, args: Namespace) -> None:
    """Stage each year's neighbor lists and paths of up to two hops."""
    staging.stage_snapshots(
        spark, *_get_text_job_args(args), **_get_common_options(args)
    )


def _stage_year(spark: SparkSession, args: Namespace) -> None:
    """Stage one year's neighbor lists and paths as text, in two flat folders."""
    folders = args.neighbors, args.paths
    staging.stage_year(
        spark,
        args.citations,
        args.dates,
        args.year,
        *folders,
        **_get_common_options(args),
    )


def _hop_plot(spark: SparkSession, args: Namespace) -> None:
    """Write the hop histogram of one year's snapshot."""
    job = args.citations, args.dates, args.output, args.year
    hop_plots.write_hop_plot(
        spark, *job, args.share, args.total, **_get_common_options(args)
    )


def _staged_hop_plots(spark: SparkSession, args: Namespace) -> None:
    """Write the hop histograms of staged years, measured against given pair totals."""
    years = args.years or list(dict(args.totals))
    hop_plots.write_staged_hop_plots(
        spark,
        args.staging,
        _build_totals_df(spark, args),
        args.output,
        years,
        _rule(args),
        **_get_common_options(args),
    )


def _staged_diameter(spark: SparkSession, args: Namespace) -> None:
    """Write the hop histogram of two flat staged folders, and print its effective diameter."""
    job = args.neighbors, args.paths, args.total, args.output, _rule(args)
    _print_diameter(
        hop_plots.write_staged_histogram(spark, *job, **_get_common_options(args)), args
    )


def _diameter(spark: SparkSession, args: Namespace) -> None:
    """Print the effective diameter of one written histogram."""
    found = hop_plots.read_diameter(
        spark, args.histogram, args.total, args.share, **_get_common_options(args)
    )
    _print_diameter(found, args)


def _diameters(spark: SparkSession, args: Namespace) -> None:
    """Write the effective diameters of written histograms as CSV."""
    source = _parse_yearly_input(args.histograms)
    if (
        isinstance(source, str)
        and len(args.totals) == 1
        and not list_partition_years(spark, source)
    ):
        source = {year: source for year, _ in args.totals}
    totals = _build_totals_df(spark, args)
    hop_plots.write_diameters(
        spark, source, totals, args.output, args.share, **_get_common_options(args)
    )


def _workflow(spark: SparkSession, args: Namespace) -> None:
    """Stage the years and write their hop plots; when run again, do only what is unfinished."""
    workflow.stage_and_plot(
        spark, *_get_text_job_args(args), **_get_common_options(args)
    )


def _resumable_hop_plot(spark: SparkSession, args: Namespace) -> None:
    """Write one snapshot's hop plot; when run again, go on from the last finished hop."""
    record = Years(args.year, args.year).record_from(args.record_start)
    graph = whole_graph(spark, args.tables, record)
    ResumableHopPlot(spark, args.output, _rule(args)).run(graph, args.pause_after)


def _control_record(spark: SparkSession, args: Namespace) -> None:
    """Write a random record with the same yearly citation counts per paper."""
    control.write_control_record(
        spark, *_get_text_job_args(args), args.seed, **_get_common_options(args)
    )


def _route_index(spark: SparkSession, args: Namespace) -> None:
    """Prepare one snapshot for requests of shortest paths."""
    record = Years(args.year, args.year).record_from(args.record_start)
    graph = whole_graph(spark, args.tables, record)
    routes.write_route_index(spark, graph, args.output, overwrite=args.overwrite)


def _routes(spark: SparkSession, args: Namespace) -> None:
    """Write the distance and a shortest path of each requested pair."""
    requests = spark.read.parquet(args.requests)
    routes.write_routes(
        spark, args.index, requests, args.output, **_get_common_options(args)
    )


def _query(spark: SparkSession, args: Namespace) -> None:
    """Write the result of a ready-made query as Parquet."""
    folder = OutputFolder(spark, args.output, args.overwrite)
    folder.write_table(args.name, get_queries()[args.name](spark, args.tables))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="chronocite", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    def add(run: Callable, *paths: str, flags: Sequence[str] = ("strict", "overwrite")):
        name = run.__name__.strip("_").replace("_", "-")
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        for path in paths:
            command.add_argument(path, help=_PATH_ARG_HELP[path])
        if "dates" in paths or "record_start" in flags:
            meaning = "the year from which papers count in every snapshot; default: %(default)s"
            command.add_argument(
                "--record-start",
                type=int,
                default=DATASET_START_YEAR,
                metavar="YEAR",
                help=meaning,
            )
        if "strict" in flags:
            command.add_argument(
                "--strict", action="store_true", help="fail on a malformed line"
            )
        if "overwrite" in flags:
            command.add_argument(
                "--overwrite", action="store_true", help="replace earlier output"
            )
        return command

    from_text = ("citations", "dates", "output")
    add(_load, "input", "output").add_argument(
        "--kind", choices=_FORMATS, required=True
    )
    _add_years_arg(add(_growth_report, *from_text), ALL_YEARS)
    _add_years_arg(add(_stage, *from_text), EARLY_YEARS)
    _add_years_arg(add(_workflow, *from_text, flags=["strict"]), EARLY_YEARS)

    command = _add_years_arg(add(_study, *from_text), ALL_YEARS)
    command.add_argument(
        "--diameters-through", type=int, default=EARLY_YEARS.last, metavar="YEAR"
    )
    meaning = "estimate the diameters of the years after --diameters-through"
    command.add_argument("--estimate-later", action="store_true", help=meaning)

    _add_year_arg(add(_stage_year, "citations", "dates", "neighbors", "paths"))

    command = _add_coverage_args(_add_year_arg(add(_hop_plot, *from_text)))
    command.add_argument(
        "--total", type=int, help="connected pairs; by default they are counted"
    )

    command = _add_years_arg(add(_staged_hop_plots, "staging", "output"), None)
    _add_totals_arg(_add_coverage_args(command, hop_limit=True))
    _add_total_arg(
        _add_coverage_args(
            add(_staged_diameter, "neighbors", "paths", "output"), hop_limit=True
        )
    )
    _add_total_arg(_add_coverage_args(add(_diameter, "histogram", flags=["strict"])))
    _add_totals_arg(_add_coverage_args(add(_diameters, "histograms", "output")))

    command = _add_year_arg(
        add(_resumable_hop_plot, "tables", "output", flags=["record_start"])
    )
    _add_coverage_args(command, hop_limit=True).add_argument(
        "--pause-after", type=int, metavar="HOP"
    )

    command = _add_years_arg(add(_control_record, *from_text), ALL_YEARS)
    command.add_argument("--seed", type=int, default=0, help="default: %(default)s")

    _add_year_arg(
        add(_route_index, "tables", "output", flags=["record_start", "overwrite"])
    )
    add(_routes, "index", "requests", "output", flags=["overwrite"])

    command = add(_query, "tables", "output", flags=["overwrite"])
    command.add_argument(
        "--name", choices=get_queries(), required=True, metavar="QUERY"
    )
    return parser


def _add_years_arg(command: ArgumentParser, default: Years | None) -> ArgumentParser:
    usual = f"{default.first}-{default.last}" if default else "those with a total"
    command.add_argument(
        "--years",
        type=Years.parse,
        default=default,
        metavar="FIRST-LAST",
        help=f"default: {usual}",
    )
    return command


def _add_year_arg(command: ArgumentParser) -> ArgumentParser:
    command.add_argument(
        "--year", type=int, required=True, help="the year of the snapshot"
    )
    return command


def _add_coverage_args(
    command: ArgumentParser, hop_limit: bool = False
) -> ArgumentParser:
    meaning = "the share of pairs to cover; default: %(default)s"
    command.add_argument(
        "--share", type=_share, default=EFFECTIVE_DIAMETER_QUANTILE, help=meaning
    )
    if hop_limit:
        command.add_argument(
            "--max-hops", type=int, default=MAX_HOPS, help="default: %(default)s"
        )
    return command


def _add_total_arg(command: ArgumentParser) -> None:
    command.add_argument(
        "--total", type=int, required=True, help="the connected ordered pairs"
    )


def _add_totals_arg(command: ArgumentParser) -> None:
    command.add_argument(
        "--totals", type=_total, nargs="+", required=True, metavar="YEAR=PAIRS"
    )


def _share(argument: str) -> float:
    if not 0 < float(argument) <= 1:
        raise argparse.ArgumentTypeError("must be above 0 and at most 1")
    return float(argument)


def _total(argument: str) -> tuple[int, int]:
    year, _, pairs = argument.partition("=")
    return int(year), int(pairs)


def _parse_yearly_input(argument: str) -> text.YearlyInput:
    if not re.match(r"\d+=", argument):
        return argument
    named = (part.split("=", 1) for part in re.split(r",(?=\d+=)", argument))
    return {int(year): path for year, path in named}


def _print_diameter(diameter: float | None, args: Namespace) -> None:
    if diameter is None:
        raise ValueError(f"the pairs never come to {args.share:.0%} of {args.total}")
    print(f"{diameter:.9f}")


def _get_text_job_args(args: Namespace) -> tuple[str, str, str, Years]:
    return args.citations, args.dates, args.output, args.years


def _get_common_options(args: Namespace) -> dict[str, object]:
    """Those of the options that jobs share which the command has."""
    shared = ("record_start", "strict", "overwrite")
    return {name: value for name, value in vars(args).items() if name in shared}


def _rule(args: Namespace) -> StopRule:
    return StopRule(args.share, YEARLY_STOP_RULE.min_hops, args.max_hops)


def _build_totals_df(spark: SparkSession, args: Namespace) -> DataFrame:
    return create_small_df(spark, dict(args.totals).items(), hop_plots.TOTALS_SCHEMA)
