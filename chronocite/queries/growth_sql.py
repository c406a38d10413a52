"""DuckDB reference SQL for the growth queries."""

from chronocite.queries.shared_sql import (
    LOADED_INPUT_CTES,
    RAW_GROWTH_CTES,
    build_snapshot_ctes,
    build_statement,
    years,
)

PAPERS_PER_YEAR = """
SELECT year(pub_date)::INT AS pub_year, count(*) AS date_rows, count(DISTINCT paper_id) AS papers
FROM paper_dates WHERE pub_date IS NOT NULL GROUP BY 1"""

PAPERS_IN_YEAR_SET = """
SELECT paper_id, year(pub_date)::INT AS pub_year
FROM paper_dates WHERE year(pub_date) IN (1999, 2000, 2001, 2002)"""

SNAPSHOT_EDGES = build_statement(
    LOADED_INPUT_CTES,
    """
    SELECT src, dst FROM (SELECT src, dst FROM cites UNION ALL SELECT dst, src FROM cites)
    JOIN dates p ON p.id = src AND p.y <= 2000 JOIN dates q ON q.id = dst AND q.y <= 2000""",
)

DENSIFICATION_SERIES = build_statement(
    years(1992, 2003),
    LOADED_INPUT_CTES,
    RAW_GROWTH_CTES,
    "SELECT t AS snapshot_year, nodes, edges FROM growth",
)

DENSIFICATION_SIMPLE_GRAPH = build_statement(
    build_snapshot_ctes(1992, 2003),
    """
    SELECT *, 2 * links / nullif(papers, 0) AS mean_degree FROM (
        SELECT t AS snapshot_year,
               (SELECT count(*) FROM papers WHERE y <= t) AS papers,
               (SELECT count(*) FROM links WHERE y <= t) AS links,
               (SELECT count(*) FROM links WHERE y = t) AS new_links
        FROM years)""",
)

DENSIFICATION_BY_MONTH = build_statement(
    """
    entries AS (
        SELECT paper_id AS id, min(pub_date) AS since FROM paper_dates
        WHERE year(pub_date) BETWEEN 1992 AND 2003 GROUP BY 1),
    linked AS (
        SELECT DISTINCT least(src, dst), greatest(src, dst), greatest(p.since, q.since) AS since
        FROM citations JOIN entries p ON p.id = src JOIN entries q ON q.id = dst WHERE src <> dst),
    months AS (SELECT make_date(1992 + i // 12, 1 + i % 12, 1) AS month_start FROM range(144) r(i))
    """,
    """
    SELECT month_start,
           (SELECT count(*) FROM entries WHERE since <= last_day(month_start)) AS papers,
           (SELECT count(*) FROM linked WHERE since <= last_day(month_start)) AS links
    FROM months""",
)

DENSIFICATION_POWER_LAW = build_statement(
    years(1992, 2003),
    LOADED_INPUT_CTES,
    RAW_GROWTH_CTES,
    "points AS (SELECT ln(nodes) AS x, ln(edges) AS y FROM growth WHERE edges > 0)",
    """
    SELECT count(*)::INT AS years_used,
           if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS exponent,
           if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS intercept,
           if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(y, x) ^ 2, NULL) AS r_squared
    FROM points""",
)

# One publication date per paper, before and after applying the change feed.
DATE_CHANGES = """
dates_before AS (SELECT paper_id, min(pub_date) AS pub_date FROM paper_dates GROUP BY 1),
winners AS (
    SELECT * FROM paper_date_feed
    QUALIFY row_number() OVER (PARTITION BY paper_id ORDER BY changed_at DESC, change_id DESC) = 1),
dates_after AS (
    SELECT paper_id, pub_date, change_id FROM winners WHERE NOT withdrawn
    UNION ALL SELECT *, NULL FROM dates_before ANTI JOIN winners USING (paper_id))"""

DENSIFICATION_REFRESH = build_statement(
    years(1992, 2003),
    DATE_CHANGES,
    """
    papers AS (
        SELECT state, paper_id AS id, year(pub_date) AS y FROM (
            SELECT 'before' AS state, paper_id, pub_date FROM dates_before
            UNION ALL SELECT 'after', paper_id, pub_date FROM dates_after)
        WHERE year(pub_date) >= 1992),
    cites AS (
        SELECT unnest(['before', 'after']) AS state, src, dst FROM citations
        UNION ALL SELECT 'after', src, dst FROM citation_feed),
    links AS (
        SELECT DISTINCT c.state, least(src, dst), greatest(src, dst), greatest(p.y, q.y) AS y
        FROM cites c JOIN papers p ON p.id = src AND p.state = c.state
        JOIN papers q ON q.id = dst AND q.state = c.state WHERE src <> dst)""",
    """
    SELECT t AS snapshot_year,
           (SELECT count(*) FROM papers WHERE state = 'before' AND y <= t) AS papers_before,
           (SELECT count(*) FROM links WHERE state = 'before' AND y <= t) AS links_before,
           (SELECT count(*) FROM papers WHERE state = 'after' AND y <= t) AS papers_after,
           (SELECT count(*) FROM links WHERE state = 'after' AND y <= t) AS links_after
    FROM years""",
)

CITATION_FLOW_BETWEEN_YEARS = build_statement(
    build_snapshot_ctes(2003, 2003),
    """
    SELECT src_y AS citing_year, dst_y AS cited_year, count(*) AS citation_count,
           count(*) / sum(count(*)) OVER (PARTITION BY src_y) AS share
    FROM refs GROUP BY src_y, dst_y""",
)
