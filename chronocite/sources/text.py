"""Read text files into typed DataFrames, quarantining malformed lines."""

import reprlib
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from chronocite.functions import lines as formats
from chronocite.plans.lineage import save
from chronocite.plans.rows import union_all, repartition_if_underparallelized
from chronocite.sources import files
from chronocite.sources.outputs import (
    YEAR,
    list_partition_years,
    get_year_partition_path,
)

# A directory partitioned by ``snapshot_year=<year>``, or a mapping from year to path.
YearlyInput = str | Mapping[int, str]


class MalformedLineError(ValueError):
    """Raised in strict mode when a line is neither a valid record nor a comment."""


@dataclass(frozen=True)
class LineFormat:
    """A line-based text format: its name, parser and typed output columns."""

    name: str
    parse: Callable[[DataFrame], DataFrame]
    columns: tuple[str, ...]


CITATION_FORMAT = LineFormat("citations", formats.parse_citation_lines, ("src", "dst"))
DATE_FORMAT = LineFormat(
    "dates", formats.parse_date_lines, ("paper_id", "pub_year", "pub_date")
)
NEIGHBOR_FORMAT = LineFormat(
    "neighbors", formats.parse_neighbor_lines, ("paper_id", "neighbors")
)
PATH_FORMAT = LineFormat(
    "paths", formats.parse_path_lines, ("src", "dst", "hops", "path")
)
HISTOGRAM_FORMAT = LineFormat(
    "histograms", formats.parse_histogram_lines, ("hops", "pairs")
)


@dataclass(frozen=True)
class ParsedText:
    """The result of parsing an input: typed ``rows`` and raw ``rejected`` lines."""

    name: str
    rows: DataFrame
    rejected: DataFrame


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, directory or glob, optionally compressed, into a ``line`` column."""
    lines = _scan_text(spark, path)
    if _is_parquet(lines):
        raise ValueError(f"{path} holds Parquet, not text")
    return lines


def read_yearly(
    spark: SparkSession,
    source: YearlyInput,
    line_format: LineFormat,
    years: Iterable[int] | None = None,
    strict: bool = False,
) -> ParsedText:
    """Read the given ``years`` (default: all), tagging each row with its ``snapshot_year``.

    Each year may be text or Parquet. A missing year raises an error, as does any entry in a
    partitioned directory that is not a year partition, since it would be silently skipped.
    """
    paths = _list_year_partitions(spark, source) if isinstance(source, str) else source
    years = sorted(paths if years is None else years)
    if missing := [str(year) for year in years if year not in paths]:
        raise FileNotFoundError(
            f"{source} has no {line_format.name} for {', '.join(missing)}"
        )
    text_dfs = [spark.sql(f"SELECT 0 AS {YEAR}, '' AS line WHERE false")]
    parquet_dfs = []
    for year in years:
        if _is_parquet(lines := _scan_text(spark, paths[year])):
            parquet_df = spark.read.parquet(paths[year])
            parquet_dfs.append(parquet_df.selectExpr(str(year), *line_format.columns))
        else:
            text_dfs.append(lines.selectExpr(str(year), "line"))
    parsed = parse_text(union_all(text_dfs), line_format, strict)
    return replace(parsed, rows=union_all([parsed.rows, *parquet_dfs]))


def parse_text(
    lines: DataFrame, line_format: LineFormat, strict: bool = False
) -> ParsedText:
    """Parse ``lines`` in a single pass into valid rows and rejected lines, skipping comments.

    Columns other than ``line`` are passed through to both outputs. With ``strict``, a malformed
    line raises :class:`MalformedLineError` before any rows are returned.
    """
    extra_cols = [column for column in lines.columns if column != "line"]
    bad_line_expr = f"if({formats.IS_MALFORMED}, line, NULL) AS line"
    fields = line_format.parse(repartition_if_underparallelized(lines))
    parsed = save(
        fields.selectExpr(*extra_cols, *line_format.columns, "kind", bad_line_expr),
        malformed="count(line)",
    )
    rejected_df = parsed.table.where(formats.IS_MALFORMED).select(*extra_cols, "line")
    if strict and parsed.metrics["malformed"]:
        raise MalformedLineError(
            f"{parsed.metrics['malformed']} malformed line(s) in the {line_format.name} input, "
            f"such as {reprlib.repr(rejected_df.first().line)}"
        )
    valid_df = parsed.table.where(formats.IS_VALID).select(
        *extra_cols, *line_format.columns
    )
    return ParsedText(line_format.name, valid_df, rejected_df)


def restore_text_files(lines: DataFrame, output_dir: str) -> str:
    """Write archived lines back to text files, partitioned by ``snapshot_year`` if present."""
    partition_cols = [column for column in lines.columns if column == "snapshot_year"]
    lines.select(*partition_cols, "line").write.partitionBy(*partition_cols).text(
        output_dir, lineSep="\n"
    )
    return output_dir


def _scan_text(spark: SparkSession, path: str) -> DataFrame:
    try:
        lines = spark.read.text(path, lineSep="\n")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"{path} does not exist") from error
        raise
    if len(lines.columns) > 1:
        raise ValueError(
            f"{path} is split by {lines.columns[1]}; name one of its subfolders"
        )
    if not lines.inputFiles() and not _is_committed_empty(spark, path):
        raise FileNotFoundError(f"{path} holds no files")
    return lines.toDF("line")


def _is_parquet(df: DataFrame) -> bool:
    return any(name.endswith(".parquet") for name in df.inputFiles())


def _is_committed_empty(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains a ``_SUCCESS`` marker but no data files."""
    return [name for name in files.children(spark, path) if name[0] != "."] == [
        "_SUCCESS"
    ]


def _list_year_partitions(spark: SparkSession, root: str) -> dict[int, str]:
    if not files.exists(spark, root):
        raise FileNotFoundError(f"{root} does not exist")
    years = list_partition_years(spark, root)
    if not years and not _is_committed_empty(spark, root):
        raise FileNotFoundError(
            f"{root} has no subfolder {YEAR}=<year>; give it as YEAR=PATH"
        )
    for name in files.children(spark, root):
        if not name.startswith(("_", ".", f"{YEAR}=")):
            raise ValueError(f"{root}/{name} belongs to no year")
    return {year: get_year_partition_path(root, year) for year in years}
