"""DuckDB reference SQL for the degree queries."""

from chronocite.queries.shared_sql import (
    DEGREES_CTE,
    build_snapshot_ctes,
    build_statement,
)

DEGREE_DISTRIBUTION_BY_YEAR = build_statement(
    build_snapshot_ctes(1992, 2003),
    DEGREES_CTE,
    """
    SELECT *, (sum(papers) OVER (PARTITION BY snapshot_year ORDER BY degree DESC))::BIGINT
               AS papers_at_least
    FROM (
        SELECT t AS snapshot_year, coalesce(degree, 0) AS degree, count(*) AS papers
        FROM years JOIN papers ON y <= t LEFT JOIN degrees USING (t, id) GROUP BY 1, 2)""",
)

DEGREE_TAIL_EXPONENT = build_statement(
    build_snapshot_ctes(1992, 2003),
    DEGREES_CTE,
    """
    SELECT t AS snapshot_year, count(degree) AS tail_papers,
           1 + count(degree) / sum(ln(degree / 4.5)) AS exponent,
           (exponent - 1) / sqrt(tail_papers) AS std_error
    FROM years LEFT JOIN (SELECT * FROM degrees WHERE degree >= 5) USING (t) GROUP BY t""",
)

ATTACHMENT_EXPONENT = build_statement(
    build_snapshot_ctes(1992, 2003),
    DEGREES_CTE,
    """
    points AS (
        SELECT later.t, earlier.degree AS k, avg(later.degree - earlier.degree) AS rise
        FROM degrees earlier JOIN degrees later ON later.id = earlier.id AND later.t = earlier.t + 1
        GROUP BY 1, 2 HAVING rise > 0)""",
    """
    SELECT t AS snapshot_year, count(k)::INT AS degrees_used,
           if(count(k) > 1, regr_slope(ln(rise), ln(k)), NULL) AS exponent,
           if(count(k) > 1, regr_intercept(ln(rise), ln(k)), NULL) AS intercept
    FROM years LEFT JOIN points USING (t) WHERE t > 1992 GROUP BY t""",
)

MOST_CITED_BY_YEAR = build_statement(
    build_snapshot_ctes(1992, 2003),
    """
    SELECT t AS snapshot_year,
           (row_number() OVER (PARTITION BY t ORDER BY count(*) DESC, dst))::INT AS place,
           dst AS paper_id, count(*) AS citers
    FROM years JOIN refs ON greatest(src_y, dst_y) <= t GROUP BY t, dst QUALIFY place <= 10""",
)

DEGREE_ASSORTATIVITY_BY_YEAR = build_statement(
    build_snapshot_ctes(1992, 2003),
    DEGREES_CTE,
    """
    SELECT e.t AS snapshot_year, count(*) // 2 AS links,
           if(count(DISTINCT p.degree) > 1, corr(p.degree, q.degree), NULL) AS assortativity
    FROM arcs e JOIN degrees p ON p.t = e.t AND p.id = a JOIN degrees q ON q.t = e.t AND q.id = b
    GROUP BY e.t""",
)
