"""DuckDB reference SQL for the staged path queries."""

from chronocite.queries.shared_sql import STAGED_INPUT_CTES, build_statement

BIDIRECTIONAL_PATHS = """
mirrored AS (
    SELECT t, src, dst, hops, path FROM staged WHERE src <> dst
    UNION ALL SELECT t, dst, src, hops, list_reverse(path) FROM staged WHERE src <> dst)"""

SHORTEST_PATH_PER_PAIR = build_statement(
    STAGED_INPUT_CTES,
    BIDIRECTIONAL_PATHS,
    """
    SELECT t AS snapshot_year, src, dst, min(hops) AS hops, count(*) AS candidates,
           first(path ORDER BY hops, path) AS path
    FROM mirrored WHERE src < dst GROUP BY t, src, dst""",
)

EXTEND_PATHS_ONE_HOP = build_statement(
    STAGED_INPUT_CTES,
    BIDIRECTIONAL_PATHS,
    """
    candidates AS (
        SELECT * FROM mirrored
        UNION ALL
        SELECT m.t, src, b, hops + 1, list_append(path, b)
        FROM mirrored m JOIN listed l ON l.t = m.t AND a = dst WHERE NOT list_contains(path, b))""",
    """
    SELECT t AS snapshot_year, src, dst, min(hops) AS hops, first(path ORDER BY hops, path) AS path
    FROM candidates GROUP BY t, src, dst""",
)

PATHS_SORTED_BY_LENGTH = build_statement(
    STAGED_INPUT_CTES,
    """
    SELECT file_name, line_no, t AS snapshot_year,
           row_number() OVER (PARTITION BY t ORDER BY hops, file_name, line_no) AS seq_no,
           hops, path
    FROM staged""",
)

STAGED_HOP_HISTOGRAM = build_statement(
    STAGED_INPUT_CTES,
    BIDIRECTIONAL_PATHS,
    """
    SELECT t AS snapshot_year, hops, count(*) AS pairs
    FROM (SELECT t, min(hops) AS hops FROM mirrored GROUP BY t, src, dst) GROUP BY t, hops""",
)
