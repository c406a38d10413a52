"""DuckDB reference SQL for the graph structure queries."""

from chronocite.queries.shared_sql import (
    COMPONENT_CTES,
    DEGREES_CTE,
    build_snapshot_ctes,
    build_statement,
)

CONNECTED_COMPONENTS = build_statement(
    build_snapshot_ctes(2003, 2003),
    COMPONENT_CTES,
    """
    SELECT id AS paper_id, coalesce(component, id) AS component_id, coalesce(n, 1) AS component_size
    FROM papers LEFT JOIN members USING (id) LEFT JOIN sizes USING (t, component)""",
)

CONNECTED_PAIR_TOTALS = build_statement(
    build_snapshot_ctes(1992, 2003),
    COMPONENT_CTES,
    """
    SELECT t AS snapshot_year, count(n) AS components, coalesce(max(n), 0) AS largest_component,
           (held - coalesce(sum(n), 0))::BIGINT AS isolated_papers,
           coalesce(sum(n * (n - 1)), 0)::BIGINT AS total_pairs
    FROM (SELECT t, (SELECT count(*) FROM papers WHERE y <= t) AS held FROM years)
    LEFT JOIN sizes USING (t) GROUP BY t, held""",
)

COMPONENT_MERGES_BY_YEAR = build_statement(
    build_snapshot_ctes(1992, 2003),
    COMPONENT_CTES,
    "sized AS (SELECT * FROM members JOIN sizes USING (t, component))",
    """
    SELECT later.t AS snapshot_year, later.component AS component_id, later.n AS papers,
           count(DISTINCT earlier.component) AS merged, max(earlier.n) AS largest_before
    FROM sized earlier JOIN sized later ON later.id = earlier.id AND later.t = earlier.t + 1
    GROUP BY 1, 2, 3 HAVING merged > 1""",
)

CORE_NUMBERS = build_statement(
    build_snapshot_ctes(2003, 2003),
    DEGREES_CTE,
    """
    peeled(id, remaining, core) USING KEY (id) AS (
        SELECT id, degree, NULL::BIGINT FROM degrees
        UNION ALL (
        WITH alive AS (SELECT * FROM recurring.peeled WHERE core IS NULL),
        level AS (
            SELECT greatest(min(remaining), (SELECT max(core) FROM peeled)) AS k FROM alive),
        leaving AS (SELECT id, k FROM alive JOIN level ON remaining <= k)
        SELECT id, 0, k FROM leaving
        UNION ALL
        SELECT alive.id, remaining - count(*), NULL
        FROM leaving JOIN arcs ON a = leaving.id JOIN alive ON alive.id = b
        WHERE remaining > k GROUP BY alive.id, remaining))""",
    """
    SELECT id AS paper_id, coalesce(degree, 0) AS degree, coalesce(core, 0)::INT AS core_number
    FROM papers LEFT JOIN degrees USING (id) LEFT JOIN peeled USING (id)""",
)

CITATION_INFLUENCE = build_statement(
    build_snapshot_ctes(2003, 2003),
    """
    citing AS (
        SELECT id, count(dst) AS cited, count(*) OVER () AS n
        FROM papers LEFT JOIN refs ON src = id GROUP BY id),
    scores(step, id, cited, n, score) AS (
        SELECT 0, id, cited, n, 1 / n FROM citing
        UNION ALL
        SELECT step + 1, id, cited, n,
               0.15 / n + 0.85 * (coalesce(inflow, 0) + sum(if(cited = 0, score, 0)) OVER () / n)
        FROM scores LEFT JOIN (
            SELECT dst AS id, sum(score / cited) AS inflow
            FROM scores JOIN refs ON src = scores.id GROUP BY dst) USING (id)
        WHERE step < 20)""",
    "SELECT id AS paper_id, score FROM scores WHERE step = 20",
)

COMMUNITY_GROWTH = build_statement(
    build_snapshot_ctes(1992, 2003),
    """
    listed AS (
        SELECT DISTINCT subject_id, id, t
        FROM paper_subjects JOIN papers ON id = paper_id JOIN years ON y <= t
        WHERE subject_id IS NOT NULL),
    inside AS (
        SELECT p.subject_id, p.t, count(*) AS n FROM links
        JOIN listed p ON p.id = a
        JOIN listed q ON q.id = b AND q.subject_id = p.subject_id AND q.t = p.t GROUP BY ALL),
    series AS (
        SELECT subject_id, t AS snapshot_year, count(*) AS papers,
               coalesce(max(n), 0) AS internal_links
        FROM listed LEFT JOIN inside USING (subject_id, t) GROUP BY subject_id, t),
    fits AS (
        SELECT subject_id, regr_slope(ln(internal_links), ln(papers)) AS exponent
        FROM series WHERE internal_links > 0 GROUP BY 1 HAVING min(papers) < max(papers))""",
    "SELECT * FROM series LEFT JOIN fits USING (subject_id)",
)

CITATION_CYCLES = build_statement(
    build_snapshot_ctes(2003, 2003),
    """
    reaches(src, dst) AS (
        SELECT src, dst FROM refs
        UNION SELECT r.src, refs.dst FROM reaches r JOIN refs ON refs.src = r.dst)""",
    """
    SELECT there.src AS paper_id, min(there.dst) AS group_id, count(*) AS group_size
    FROM reaches there JOIN reaches back ON back.src = there.dst AND back.dst = there.src
    GROUP BY 1""",
)

CITATION_MAIN_PATHS = build_statement(
    """
    days AS (
        SELECT paper_id AS id, min(pub_date) AS day FROM paper_dates
        WHERE year(pub_date) BETWEEN 1992 AND 2003 GROUP BY 1),
    steps AS (
        SELECT DISTINCT src, dst FROM citations JOIN days p ON p.id = src JOIN days q ON q.id = dst
        WHERE q.day < p.day),
    arcs AS (
        SELECT true AS down, src AS a, dst AS b FROM steps
        UNION ALL SELECT false, dst, src FROM steps),
    walks(down, id, length, n) AS (
        SELECT down, id, 0, 1::DOUBLE
        FROM (SELECT down, a AS id FROM arcs EXCEPT SELECT down, b FROM arcs)
        UNION ALL
        SELECT w.down, b, length + 1, sum(n)
        FROM walks w JOIN arcs ON arcs.down = w.down AND a = id GROUP BY ALL),
    chains AS (SELECT down, id, max(length) AS longest, sum(n) AS n FROM walks GROUP BY ALL)""",
    """
    SELECT src, dst, p.longest + 1 + q.longest AS longest_chain,
           p.n * q.n / sum(if(p.longest = 0, q.n, 0)) OVER () AS chain_share
    FROM steps JOIN chains p ON p.down AND p.id = src JOIN chains q ON NOT q.down AND q.id = dst""",
)
