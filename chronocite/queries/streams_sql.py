"""DuckDB reference SQL for the results of the streaming jobs after all input is processed."""

from chronocite.queries.growth_sql import DATE_CHANGES, DENSIFICATION_SERIES
from chronocite.queries.neighbors_sql import NEAR_PAIRS, WEDGES
from chronocite.queries.shared_sql import (
    COMPONENT_CTES,
    RAW_LINE_CTES,
    build_snapshot_ctes,
    build_statement,
)

STREAM_CITATION_FILE_INGEST = build_statement(
    RAW_LINE_CTES,
    """
    SELECT file_name, line_no, f[1]::BIGINT AS src, f[2]::BIGINT AS dst
    FROM citation_fields WHERE good""",
)

STREAM_DENSIFICATION = DENSIFICATION_SERIES

STREAM_TWO_HOP_PATHS = build_statement(
    build_snapshot_ctes(1997, 1997),
    WEDGES,
    NEAR_PAIRS,
    "SELECT src, dst, hops FROM near_pairs",
)

STREAM_CONNECTED_COMPONENTS = build_statement(
    """
    cites AS (SELECT src, dst FROM citations UNION SELECT src, dst FROM citation_feed),
    arcs AS (
        SELECT 0 AS t, unnest([src, dst]) AS a, unnest([dst, src]) AS b FROM cites WHERE src <> dst)
    """,
    COMPONENT_CTES,
    "SELECT component AS component_id, n AS papers, n * (n - 1) AS pairs FROM sizes",
)

STREAM_FIRST_SEEN_LINKS = """
SELECT least(src, dst) AS src, greatest(src, dst) AS dst, count(DISTINCT report_id) AS reports,
       min(reported_at) AS first_reported_at
FROM citation_feed WHERE src <> dst GROUP BY 1, 2"""

STREAM_DAILY_REPORTS = """
SELECT reported_at::DATE AS report_day, count(DISTINCT report_id) AS reports,
       count(DISTINCT report_id) FILTER (received_at > reported_at + INTERVAL 24 HOURS)
           AS late_reports
FROM citation_feed WHERE src IS NOT NULL AND dst IS NOT NULL AND reported_at IS NOT NULL
GROUP BY 1"""

STREAM_REPORTS_WITH_DATES = """
SELECT DISTINCT report_id, change_id, src, dst, pub_date
FROM citation_feed JOIN paper_date_feed ON paper_id = src
WHERE dst IS NOT NULL AND NOT withdrawn AND pub_date IS NOT NULL
  AND changed_at BETWEEN reported_at - INTERVAL 168 HOURS AND reported_at + INTERVAL 168 HOURS"""

STREAM_PAPERS_PER_YEAR = build_statement(
    DATE_CHANGES,
    """
    SELECT year(pub_date)::INT AS pub_year, count(*) AS papers
    FROM dates_after WHERE pub_date IS NOT NULL GROUP BY 1""",
)
