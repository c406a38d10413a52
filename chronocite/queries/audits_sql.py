"""DuckDB reference SQL for the audit queries."""

from chronocite.queries.shared_sql import (
    DISTANCE_CTES,
    RAW_LINE_CTES,
    STAGED_INPUT_CTES,
    build_statement,
)

INPUT_FILE_AUDIT = build_statement(
    RAW_LINE_CTES,
    """
    kinds AS (
        SELECT *, CASE WHEN line[1] = '#' THEN 'comment' WHEN len(f) = 0 THEN 'blank'
                       WHEN good THEN 'good' ELSE 'bad' END AS kind
        FROM (SELECT 'citations' AS source, * FROM citation_fields
              UNION ALL SELECT 'dates', * FROM date_fields))""",
    """
    SELECT source, file_name,
           count(*) FILTER (kind = 'comment') AS comment_lines,
           count(*) FILTER (kind = 'blank') AS blank_lines,
           count(*) FILTER (kind = 'good') AS good_lines,
           count(*) FILTER (kind = 'bad') AS bad_lines,
           min(line_no) FILTER (kind IN ('blank', 'bad')) AS first_failure
    FROM kinds GROUP BY source, file_name""",
)

CITATION_QUALITY_AUDIT = build_statement(
    """
    firsts AS (SELECT paper_id AS id, min(pub_date) AS day FROM paper_dates GROUP BY 1),
    whole AS (
        SELECT src, dst, p.day AS src_day, q.day AS dst_day
        FROM citations LEFT JOIN firsts p ON p.id = src LEFT JOIN firsts q ON q.id = dst
        WHERE src IS NOT NULL AND dst IS NOT NULL)""",
    """
    SELECT 'total' AS finding, count(*) AS row_count FROM citations
    UNION ALL SELECT 'null_id', count(*) FROM citations WHERE src IS NULL OR dst IS NULL
    UNION ALL SELECT 'repeated', count(*) - count(DISTINCT (src, dst)) FROM whole
    UNION ALL SELECT 'self', count(*) FROM whole WHERE src = dst
    UNION ALL SELECT 'mutual', count(*)
        FROM whole x SEMI JOIN whole z ON z.src = x.dst AND z.dst = x.src WHERE src <> dst
    UNION ALL SELECT 'undated', count(*) FROM whole WHERE src_day IS NULL OR dst_day IS NULL
    UNION ALL SELECT 'forward', count(*) FROM whole WHERE src_day < dst_day""",
)

PAPER_DATE_CONFLICTS = """
SELECT paper_id, count(*) AS date_rows, count(DISTINCT pub_date) AS distinct_dates,
       min(pub_date) AS first_date, max(pub_date) AS last_date,
       count(DISTINCT year(pub_date)) > 1 AS years_differ
FROM paper_dates GROUP BY paper_id HAVING count(*) > 1"""

UNDATED_PAPERS = build_statement(
    """
    ids AS (SELECT src AS id FROM citations UNION SELECT dst FROM citations),
    usable AS (SELECT paper_id AS id FROM paper_dates WHERE year(pub_date) BETWEEN 1992 AND 2003)
    """,
    """
    SELECT id AS paper_id,
           CASE WHEN id NOT IN (SELECT paper_id FROM paper_dates) THEN 'no_row'
                WHEN id IN (SELECT paper_id FROM paper_dates WHERE pub_date IS NOT NULL)
                THEN 'outside_years' ELSE 'null_date' END AS reason,
           (SELECT count(*) FROM citations WHERE src = id) AS citing_rows,
           (SELECT count(*) FROM citations WHERE dst = id) AS cited_rows
    FROM ids ANTI JOIN usable USING (id) WHERE id IS NOT NULL""",
)

STAGED_FILES_AUDIT = build_statement(
    STAGED_INPUT_CTES,
    """
    all_lines AS (
        SELECT snapshot_year, good FROM list_lines
        UNION ALL SELECT snapshot_year, good FROM path_lines),
    either AS (SELECT t, a, b FROM listed UNION SELECT t, b, a FROM listed),
    one_way AS (SELECT t, a, b FROM listed EXCEPT SELECT t, b, a FROM listed),
    steps AS (
        SELECT t, file_name, line_no, unnest(path[:-2]) AS a, unnest(path[2:]) AS b FROM staged),
    broken AS (SELECT DISTINCT t, file_name, line_no FROM steps ANTI JOIN either USING (t, a, b)),
    missing AS (
        SELECT t, a, b FROM either WHERE a < b
        EXCEPT SELECT t, least(src, dst), greatest(src, dst) FROM staged WHERE hops = 1)""",
    """
    SELECT snapshot_year, malformed_lines,
           (SELECT count(*) FROM one_way WHERE t = snapshot_year) AS one_way_entries,
           (SELECT count(*) FROM staged WHERE t = snapshot_year AND src = dst) AS self_paths,
           (SELECT count(*) FROM broken WHERE t = snapshot_year) AS broken_paths,
           (SELECT count(*) FROM missing WHERE t = snapshot_year) AS missing_links
    FROM (
        SELECT snapshot_year, count(*) FILTER (NOT good) AS malformed_lines
        FROM all_lines GROUP BY 1)""",
)

PAIR_ESTIMATE_AUDIT = build_statement(
    STAGED_INPUT_CTES,
    "arcs AS (SELECT t, a, b FROM listed UNION SELECT t, b, a FROM listed)",
    DISTANCE_CTES,
    "given AS (SELECT snapshot_year AS t, sum(total_pairs) AS n FROM pair_estimates GROUP BY 1)",
    """
    SELECT t AS snapshot_year, count(*) AS connected_pairs, n / count(*) AS given_ratio,
           coalesce(n > 0 AND 10 * count(*) >= 9 * n, false) AS coverable
    FROM distances LEFT JOIN given USING (t) GROUP BY t, n""",
)
