"""Parsers and formatters for the line-based text formats.

Each parser takes a batch or streaming DataFrame with a ``line`` column and adds typed columns plus
a ``kind`` column: ``good``, ``comment``, ``blank`` or ``bad``. The parsed values are only
meaningful for ``good`` lines.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Line patterns. Lists use possessive quantifiers so that any length matches without recursion.
_ID_PATTERN = r"\d{1,18}"
_CITATION_PATTERN = rf"^\s*+({_ID_PATTERN})\s++({_ID_PATTERN})(?!\S)"  # 4711 203
_PAPER_DATE_PATTERN = (
    rf"^\s*+({_ID_PATTERN})\s++(\d{{4}}(?:-\S*+)?)(?!\S)"  # 0004711 1995-06-13
)
_NEIGHBOR_LIST_PATTERN = rf"^\(({_ID_PATTERN},List\({_ID_PATTERN}(?:, {_ID_PATTERN})*+)\)\)\z"  # (71,List(9, 203, 44))
_PATH_PATTERN = rf"^\(({_ID_PATTERN}~{_ID_PATTERN},{_ID_PATTERN}(?: {_ID_PATTERN})++)\)\z"  # (9~203,9 71 203)
_HISTOGRAM_PATTERN = r"^\((\d{1,4}),(\d{1,18})\)\z"  # (3,4160)

# Earlier dates are ambiguous between the Julian and proleptic Gregorian calendars.
_FIRST_GREGORIAN_YEAR = 1583

IS_VALID = "kind = 'good'"
IS_MALFORMED = "kind IN ('blank', 'bad')"


def parse_citation_lines(lines: DataFrame) -> DataFrame:
    """Parse the first two fields into numeric ``src`` and ``dst`` columns."""
    parsed_df = _extract_fields(
        lines, src=_number(_CITATION_PATTERN, 1), dst=_number(_CITATION_PATTERN, 2)
    )
    return _classify_lines(parsed_df, "src IS NOT NULL", comments=True)


def parse_date_lines(lines: DataFrame) -> DataFrame:
    """Parse ``paper_id``, ``pub_year`` and ``pub_date`` (null without a complete, valid date)."""
    fields_df = _extract_fields(
        lines,
        paper_id=_number(_PAPER_DATE_PATTERN, 1),
        _date=_regex_group_sql(_PAPER_DATE_PATTERN, 2),
    )
    year_sql = "int(left(_date, 4))"
    is_full_date = (
        f"length(_date) = 10 AND {year_sql} >= {_FIRST_GREGORIAN_YEAR} "
        "AND _date RLIKE '[0-9]{4}-[0-9]{2}-[0-9]{2}'"
    )
    parsed_df = fields_df.selectExpr(
        "*",
        f"{year_sql} AS pub_year",
        f"if({is_full_date}, try_cast(_date AS date), NULL) AS pub_date",
    )
    return _classify_lines(
        parsed_df.drop("_date"), "paper_id IS NOT NULL", comments=True
    )


def parse_neighbor_lines(lines: DataFrame) -> DataFrame:
    """Parse ``paper_id`` and its ``neighbors`` array, preserving the input order."""
    ids_sql = _bigint_array_sql(
        f"replace(replace({_regex_group_sql(_NEIGHBOR_LIST_PATTERN, 1)}, 'List(', ' '), ',', '')"
    )
    parsed_df = _extract_fields(lines, _ids=ids_sql).selectExpr(
        *lines.columns,
        "_ids[0] AS paper_id",
        "slice(_ids, 2, array_size(_ids)) AS neighbors",
    )
    return _classify_lines(parsed_df, "paper_id IS NOT NULL", comments=False)


def parse_path_lines(lines: DataFrame) -> DataFrame:
    """Parse ``src``, ``dst``, ``path`` and ``hops``. A valid path runs from ``src`` to ``dst``."""
    ids_sql = _bigint_array_sql(
        f"replace(replace({_regex_group_sql(_PATH_PATTERN, 1)}, '~', ' '), ',', ' ')"
    )
    parsed_df = _extract_fields(lines, _ids=ids_sql).selectExpr(
        *lines.columns,
        "_ids[0] AS src",
        "_ids[1] AS dst",
        "slice(_ids, 3, array_size(_ids)) AS path",
        "array_size(_ids) - 3 AS hops",
    )
    return _classify_lines(
        parsed_df, "src = path[0] AND dst = element_at(path, -1)", comments=False
    )


def parse_histogram_lines(lines: DataFrame) -> DataFrame:
    """Parse ``hops`` and the number of ``pairs`` at that distance."""
    parsed_df = _extract_fields(
        lines,
        hops=f"int({_regex_group_sql(_HISTOGRAM_PATTERN, 1)})",
        pairs=_number(_HISTOGRAM_PATTERN, 2),
    )
    return _classify_lines(parsed_df, "hops > 0", comments=False)


def format_neighbor_line() -> Column:
    """Format ``paper_id`` and ``neighbors`` as a line readable by :func:`parse_neighbor_lines`."""
    neighbors_str = F.array_join(F.col("neighbors").cast("array<string>"), ", ")
    return F.concat(
        F.lit("("), "paper_id", F.lit(",List("), neighbors_str, F.lit("))")
    ).alias("line")


def format_path_line() -> Column:
    """Format ``src``, ``dst`` and ``path`` as a line readable by :func:`parse_path_lines`."""
    endpoints_str = F.concat_ws("~", "src", "dst")
    path_str = F.array_join(F.col("path").cast("array<string>"), " ")
    return F.concat(F.lit("("), endpoints_str, F.lit(","), path_str, F.lit(")")).alias(
        "line"
    )


def format_histogram_line() -> Column:
    """Format ``hops`` and ``pairs`` as a line readable by :func:`parse_histogram_lines`."""
    return F.format_string("(%d,%d)", "hops", "pairs").alias("line")


def _regex_group_sql(pattern: str, group_index: int) -> str:
    return f"nullif(regexp_extract(line, r'{pattern}', {group_index}), '')"


def _number(pattern: str, group_index: int) -> str:
    return f"bigint({_regex_group_sql(pattern, group_index)})"


def _bigint_array_sql(space_delimited_sql: str) -> str:
    return f"cast(split({space_delimited_sql}, ' ') AS array<bigint>)"


def _extract_fields(lines: DataFrame, **field_exprs: str) -> DataFrame:
    """Add columns via a generator so that pushed-down filters do not re-evaluate each regex."""
    stack_sql = (
        f"stack(1, {', '.join(field_exprs.values())}) AS ({', '.join(field_exprs)})"
    )
    return lines.selectExpr("*", stack_sql)


def _classify_lines(
    parsed_df: DataFrame, valid_condition: str, comments: bool
) -> DataFrame:
    kind_sql = rf"""
        CASE WHEN {valid_condition} THEN 'good'
             WHEN {comments} AND startswith(line, '#') THEN 'comment'
             WHEN line RLIKE r'^\s*+\z' THEN 'blank'
             ELSE 'bad'
        END"""
    return parsed_df.selectExpr("*", f"{kind_sql} AS kind")
