"""DuckDB reference SQL for the impact queries."""

from chronocite.queries.shared_sql import build_statement, years

_REFERENCES = """
days AS (
    SELECT paper_id AS id, min(pub_date) AS day FROM paper_dates
    WHERE year(pub_date) BETWEEN 1992 AND 2003 GROUP BY 1),
refs AS (
    SELECT DISTINCT src, dst, p.day AS src_day, q.day AS dst_day,
           greatest(p.day - q.day, 0)::INT AS age
    FROM citations JOIN days p ON p.id = src JOIN days q ON q.id = dst WHERE src <> dst)"""

CITATION_HALF_LIFE = build_statement(
    years(1992, 2003),
    _REFERENCES,
    """
    SELECT t AS pub_year,
           (SELECT count(*) FROM refs WHERE year(dst_day) = t) AS citations_received,
           (SELECT quantile_disc(age, 0.5) FROM refs WHERE year(dst_day) = t) AS half_life_days,
           (SELECT count(*) FROM refs WHERE year(src_day) = t) AS references_made,
           (SELECT quantile_disc(age, 0.5) FROM refs WHERE year(src_day) = t)
               AS reference_half_life_days
    FROM years""",
)

PAPER_DISRUPTION = build_statement(
    _REFERENCES,
    """
    mentions AS (
        SELECT dst AS id, src AS later, true AS direct FROM refs WHERE src_day > dst_day
        UNION
        SELECT p.src, q.src, false FROM refs p JOIN refs q USING (dst) WHERE q.src_day > p.src_day),
    followers AS (
        SELECT id, bool_or(direct) AS paper, bool_or(NOT direct) AS sources
        FROM mentions GROUP BY id, later)""",
    """
    SELECT src AS paper_id,
           count(*) FILTER (paper AND NOT sources) AS cites_paper_only,
           count(*) FILTER (paper AND sources) AS cites_both,
           count(*) FILTER (NOT paper) AS cites_references_only,
           (cites_paper_only - cites_both) / nullif(count(id), 0) AS disruption
    FROM (SELECT DISTINCT src FROM refs) LEFT JOIN followers ON id = src GROUP BY src""",
)
