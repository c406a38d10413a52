"""DuckDB reference SQL for the final contents of the stores."""

from chronocite.queries.growth_sql import DATE_CHANGES
from chronocite.queries.neighbors_sql import NEAR_PAIRS, WEDGES
from chronocite.queries.shared_sql import (
    DISTANCE_CTES,
    GRAPH_CTES,
    LOADED_INPUT_CTES,
    RAW_GROWTH_CTES,
    build_snapshot_ctes,
    build_statement,
    years,
)

EDGE_INCREMENT_STORE = build_statement(
    years(1992, 2003),
    LOADED_INPUT_CTES,
    RAW_GROWTH_CTES,
    "SELECT edge_year, src, dst, weight FROM weighed",
)

FEED_MINUS_KNOWN_CITATIONS = """
SELECT src, dst FROM citation_feed f
ANTI JOIN citations c ON c.src IS NOT DISTINCT FROM f.src AND c.dst IS NOT DISTINCT FROM f.dst"""

CITATION_STORE_MERGE = """
SELECT src, dst, count(*) FILTER (report_id IS NULL) + count(DISTINCT report_id) AS mentions,
       max(reported_at) AS last_reported_at, count(report_id) = count(*) AS is_new
FROM (SELECT * FROM citations UNION ALL BY NAME SELECT * FROM citation_feed)
WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY src, dst"""

PAPER_DATES_UPSERT = build_statement(DATE_CHANGES, "SELECT * FROM dates_after")

PATH_STORE_YEARLY_MERGE = build_statement(
    build_snapshot_ctes(1992, 1997), WEDGES, NEAR_PAIRS, "SELECT * FROM near_pairs"
)

_CORRECTED_INPUT_CTES = f"""{DATE_CHANGES},
cites AS (SELECT src, dst FROM citations),
dates AS (SELECT paper_id AS id, year(pub_date)::INT AS y FROM dates_after WHERE y >= 1992)"""

PATH_STORE_CORRECTIONS = build_statement(
    build_snapshot_ctes(1992, 1997, _CORRECTED_INPUT_CTES),
    WEDGES,
    NEAR_PAIRS,
    "SELECT * FROM near_pairs",
)

DISTANCE_STORE_YEARLY_UPDATE = build_statement(
    build_snapshot_ctes(1996, 1997),
    DISTANCE_CTES,
    """
    SELECT src, dst, min(hops) FILTER (t = 1996) AS old_hops,
           min(hops) FILTER (t = 1997) AS new_hops
    FROM distances WHERE src < dst GROUP BY src, dst HAVING old_hops IS DISTINCT FROM new_hops""",
)

# Here t is a stage rather than a year: 0 before the withdrawals and 1 after them.
DISTANCE_STORE_WITHDRAWALS = build_statement(
    LOADED_INPUT_CTES,
    GRAPH_CTES,
    """
    gone AS (
        SELECT paper_id FROM paper_date_feed GROUP BY 1
        HAVING last(withdrawn ORDER BY changed_at, change_id)),
    arcs AS (
        SELECT t, unnest([a, b]) AS a, unnest([b, a]) AS b FROM links, range(2) AS stages(t)
        WHERE y <= 1997
          AND (t = 0 OR links.a NOT IN (FROM gone) AND links.b NOT IN (FROM gone)))""",
    DISTANCE_CTES,
    """
    SELECT src, dst, min(hops) FILTER (t = 0) AS old_hops, min(hops) FILTER (t = 1) AS new_hops,
           CASE WHEN src IN (FROM gone) OR dst IN (FROM gone) THEN 'withdrawn'
                WHEN new_hops IS NULL THEN 'disconnected' ELSE 'longer' END AS outcome
    FROM distances WHERE src < dst GROUP BY src, dst HAVING old_hops IS DISTINCT FROM new_hops""",
)
