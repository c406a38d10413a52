"""DuckDB reference SQL for the neighbor queries."""

from chronocite.queries.shared_sql import (
    COMPONENT_CTES,
    DEGREES_CTE,
    build_snapshot_ctes,
    build_statement,
)

WEDGES = """
wedges AS (
    SELECT x.t, x.b AS src, x.a AS via, z.b AS dst
    FROM arcs x JOIN arcs z ON z.t = x.t AND z.a = x.a WHERE x.b < z.b)"""

# Selects the earliest shortest path for each pair within two hops. Requires the WEDGES CTE.
NEAR_PAIRS = """
near_pairs AS (
    SELECT * FROM (
        SELECT a AS src, b AS dst, 1 AS hops, t AS first_year, [a, b] AS path FROM arcs WHERE a < b
        UNION ALL SELECT src, dst, 2, t, [src, via, dst] FROM wedges)
    QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY hops, first_year, path) = 1)"""

SNAPSHOT_NEIGHBOR_LISTS = build_statement(
    build_snapshot_ctes(1997, 1997),
    """
    SELECT a AS paper_id, count(*) AS degree, list(b ORDER BY b) AS neighbors
    FROM arcs GROUP BY a""",
)

WHOLE_GRAPH_NEIGHBOR_BLOCKS = build_statement(
    """
    arcs AS (SELECT src AS a, dst AS b FROM citations UNION SELECT dst, src FROM citations),
    placed AS (
        SELECT a, b, (row_number() OVER (PARTITION BY a ORDER BY b) - 1) // 1000 AS block
        FROM arcs WHERE a <> b)""",
    """
    SELECT a AS paper_id, block::INT AS block_no, list(b ORDER BY b) AS neighbors
    FROM placed GROUP BY a, block""",
)

TWO_HOP_WEDGES = build_statement(
    build_snapshot_ctes(1997, 1997), WEDGES, "SELECT src, via, dst FROM wedges"
)

_TOP_FIVE_RELATED = (
    """
    candidates AS (
        SELECT x.a, z.b, count(*) AS common FROM arcs x JOIN arcs z ON z.a = x.b
        WHERE x.a <> z.b GROUP BY 1, 2)""",
    """
    SELECT a AS paper_id,
           (row_number() OVER (PARTITION BY a ORDER BY common DESC, b))::INT AS place,
           b AS related_id, common AS common_neighbors
    FROM candidates ANTI JOIN arcs USING (a, b) QUALIFY place <= 5""",
)

RELATED_PAPERS = build_statement(build_snapshot_ctes(1997, 1997), *_TOP_FIVE_RELATED)

RELATED_PAPERS_FINAL = build_statement(
    build_snapshot_ctes(2003, 2003), *_TOP_FIVE_RELATED
)

WEDGE_CLOSURE_BY_YEAR = build_statement(
    build_snapshot_ctes(1992, 2003),
    DEGREES_CTE,
    """
    closed AS (
        SELECT greatest(p.y, q.y, r.y) AS y
        FROM links p JOIN links q ON q.a = p.b JOIN links r ON r.a = p.a AND r.b = q.b)""",
    """
    SELECT *, 3 * triangles / nullif(wedges, 0) AS closure FROM (
        SELECT t AS snapshot_year,
               (SELECT coalesce(sum(degree * (degree - 1) // 2), 0)
                FROM degrees WHERE degrees.t = years.t)::BIGINT AS wedges,
               (SELECT count(*) FROM closed WHERE y <= t) AS triangles
        FROM years)""",
)

FEED_SHORTCUTS = build_statement(
    build_snapshot_ctes(2003, 2003),
    COMPONENT_CTES,
    """
    asked AS (
        SELECT DISTINCT src, dst FROM citation_feed
        JOIN papers p ON p.id = src JOIN papers q ON q.id = dst WHERE src <> dst),
    first_steps AS MATERIALIZED (SELECT src, dst, b AS via FROM asked JOIN arcs ON a = src),
    evidence AS (
        SELECT src, dst, 1 AS kind FROM first_steps WHERE via = dst
        UNION ALL SELECT src, dst, 2 FROM first_steps JOIN arcs ON a = via AND b = dst
        UNION ALL SELECT src, dst, if(p.component = q.component, 3, 4)
        FROM asked LEFT JOIN members p ON p.id = src LEFT JOIN members q ON q.id = dst)""",
    """
    SELECT src, dst, ['linked', 'two_hops', 'farther', 'unconnected'][min(kind)] AS gap
    FROM evidence GROUP BY src, dst""",
)
