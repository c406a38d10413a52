"""DuckDB reference SQL for the distance queries."""

from chronocite.queries.shared_sql import (
    COMPONENT_CTES,
    DEGREES_CTE,
    DISTANCE_CTES,
    GRAPH_CTES,
    LOADED_INPUT_CTES,
    HOP_PLOT_CTES,
    build_snapshot_ctes,
    build_statement,
    years,
)

HOP_PLOT_COMPLETE = build_statement(
    build_snapshot_ctes(1992, 1997),
    DISTANCE_CTES,
    HOP_PLOT_CTES,
    "SELECT t AS snapshot_year, hops, pairs, cum_pairs, cum_pairs / total AS coverage FROM plot",
)

GIANT_HOP_PLOT = build_statement(
    build_snapshot_ctes(1998, 1998),
    DISTANCE_CTES,
    HOP_PLOT_CTES,
    """
    SELECT hops, pairs, cum_pairs, cum_pairs / total AS coverage FROM plot
    WHERE cum_pairs - pairs < 0.9 * total""",
)

EFFECTIVE_DIAMETER_SERIES = build_statement(
    build_snapshot_ctes(1992, 1997),
    DISTANCE_CTES,
    HOP_PLOT_CTES,
    """
    SELECT t AS snapshot_year, coalesce(total, 0) AS total_pairs,
           if(hops <= 19, hops, NULL) AS stop_hop,
           if(hops <= 19, diameter, NULL) AS effective_diameter
    FROM years LEFT JOIN crossing USING (t)""",
)

LONGEST_DISTANCE_SERIES = build_statement(
    build_snapshot_ctes(1992, 1997),
    DISTANCE_CTES,
    """
    SELECT t AS snapshot_year, diameter, count(*) FILTER (hops = diameter) AS pairs_at_diameter,
           avg(hops) AS mean_distance
    FROM (SELECT *, max(hops) OVER (PARTITION BY t) AS diameter FROM distances) GROUP BY 1, 2""",
)

EFFECTIVE_DIAMETER_WITHOUT_PAST = build_statement(
    years(1992, 1995),
    LOADED_INPUT_CTES,
    GRAPH_CTES,
    """
    kept AS (
        SELECT t, src, dst FROM years JOIN refs ON least(src_y, dst_y) >= t
        WHERE greatest(src_y, dst_y) <= 1997),
    arcs AS (SELECT t, src AS a, dst AS b FROM kept UNION SELECT t, dst, src FROM kept)""",
    DISTANCE_CTES,
    HOP_PLOT_CTES,
    """
    SELECT t AS start_year, coalesce(total, 0) AS total_pairs,
           if(hops <= 19, diameter, NULL) AS effective_diameter
    FROM years LEFT JOIN crossing USING (t)""",
)

DIRECTED_HOP_PLOT = build_statement(
    LOADED_INPUT_CTES,
    GRAPH_CTES,
    "arcs AS (SELECT 1997 AS t, src AS a, dst AS b FROM refs WHERE greatest(src_y, dst_y) <= 1997)",
    DISTANCE_CTES,
    HOP_PLOT_CTES,
    "SELECT hops, pairs, cum_pairs FROM plot",
)

DISTANCE_SHRINKAGE = build_statement(
    build_snapshot_ctes(1993, 1997),
    DISTANCE_CTES,
    """
    SELECT later.t AS snapshot_year, count(*) AS pairs,
           count(*) FILTER (later.hops < cohort.hops) AS closer_pairs,
           avg(later.hops) AS mean_distance
    FROM distances cohort JOIN distances later USING (src, dst)
    WHERE cohort.t = 1993 AND src < dst GROUP BY 1""",
)

SHRINKAGE_BY_DISTANCE = build_statement(
    build_snapshot_ctes(1995, 1998),
    DISTANCE_CTES,
    """
    SELECT later.t AS snapshot_year, later.hops, count(*) AS pairs,
           count(*) FILTER (later.hops < cohort.hops) AS closer_pairs
    FROM distances cohort JOIN distances later USING (src, dst)
    WHERE cohort.t = 1995 AND src < dst GROUP BY 1, 2""",
)

_COMPONENT_METRICS = """
plots AS (
    SELECT d.t, component, hops, count(*) AS pairs,
           sum(count(*)) OVER (PARTITION BY d.t, component ORDER BY hops) AS within
    FROM distances d JOIN members m ON m.t = d.t AND id = src GROUP BY d.t, component, hops),
measured AS (
    SELECT t AS snapshot_year, component AS component_id, n AS papers,
           arg_min(pairs, hops) // 2 AS links, max(hops) AS diameter,
           arg_min(hops - 1 + (0.9 * n * (n - 1) - (within - pairs)) / pairs, hops)
               FILTER (within >= 0.9 * n * (n - 1)) AS effective_diameter
    FROM plots JOIN sizes USING (t, component) GROUP BY t, component, n)"""

COMPONENT_DIAMETERS = build_statement(
    build_snapshot_ctes(1997, 1997),
    DISTANCE_CTES,
    COMPONENT_CTES,
    _COMPONENT_METRICS,
    "SELECT * EXCLUDE (snapshot_year) FROM measured",
)

LARGEST_COMPONENT_SERIES = build_statement(
    build_snapshot_ctes(1992, 1997),
    DISTANCE_CTES,
    COMPONENT_CTES,
    _COMPONENT_METRICS,
    """
    SELECT * FROM measured
    QUALIFY row_number() OVER (PARTITION BY snapshot_year ORDER BY papers DESC, component_id) = 1
    """,
)

ALL_PAIRS_SHORTEST_PATHS = build_statement(
    build_snapshot_ctes(1997, 1997),
    """
    routes(src, dst, path) USING KEY (src, dst) AS (
        SELECT DISTINCT a, a, [a] FROM arcs
        UNION ALL
        SELECT r.src, b, list_append(arg_min(r.path, a), b)
        FROM routes r JOIN arcs ON a = r.dst
        ANTI JOIN recurring.routes s ON s.src = r.src AND s.dst = b GROUP BY r.src, b)""",
    "SELECT src, dst, (len(path) - 1)::INT AS hops, path FROM routes WHERE src < dst",
)

PAPER_CLOSENESS = build_statement(
    build_snapshot_ctes(1997, 1997),
    DISTANCE_CTES,
    """
    SELECT src AS paper_id, count(*) AS reached, max(hops) AS eccentricity,
           sum(hops)::BIGINT AS distance_sum, count(*) / sum(hops) AS closeness
    FROM distances GROUP BY src""",
)

PAPER_BETWEENNESS = build_statement(
    build_snapshot_ctes(1997, 1997),
    """
    routes(src, dst, hops, n) USING KEY (src, dst) AS (
        SELECT DISTINCT a, a, 0, 1::DOUBLE FROM arcs
        UNION ALL
        SELECT r.src, b, r.hops + 1, sum(r.n)
        FROM routes r JOIN arcs ON a = r.dst
        ANTI JOIN recurring.routes s ON s.src = r.src AND s.dst = b GROUP BY r.src, b, r.hops),
    shares(src, dst, hops, n, share) AS (
        SELECT *, 0::DOUBLE FROM routes WHERE hops = (SELECT max(hops) FROM routes)
        UNION ALL
        SELECT src, dst, hops, n, n * coalesce(credit, 0)
        FROM routes LEFT JOIN (
            SELECT src, b AS dst, sum((1 + share) / n) AS credit
            FROM shares JOIN arcs ON a = shares.dst GROUP BY src, b) USING (src, dst)
        WHERE hops > 0 AND hops = (SELECT max(hops) - 1 FROM shares))""",
    "SELECT dst AS paper_id, sum(share) / 2 AS betweenness FROM shares GROUP BY dst",
)

DISTANCES_FROM_BEST_LINKED_PAPER = build_statement(
    build_snapshot_ctes(2003, 2003),
    DEGREES_CTE,
    """
    tree(paper_id, hops, parent_id) USING KEY (paper_id) AS (
        (SELECT id, 0, NULL::BIGINT FROM degrees ORDER BY degree DESC, id LIMIT 1)
        UNION ALL
        SELECT b, r.hops + 1, min(a) FROM tree r JOIN arcs ON a = r.paper_id
        ANTI JOIN recurring.tree s ON s.paper_id = b GROUP BY b, r.hops)""",
    "SELECT * FROM tree",
)

SAMPLED_SOURCE_HOP_PLOT = build_statement(
    build_snapshot_ctes(2003, 2003),
    DEGREES_CTE,
    """
    reach(src, dst, hops) USING KEY (src, dst) AS (
        (SELECT id, id, 0 FROM degrees ORDER BY md5(id::VARCHAR) LIMIT 32)
        UNION ALL
        SELECT DISTINCT r.src, b, r.hops + 1 FROM reach r JOIN arcs ON a = r.dst
        ANTI JOIN recurring.reach s ON s.src = r.src AND s.dst = b)""",
    "SELECT src AS source_id, hops, count(*) AS papers FROM reach WHERE hops > 0 GROUP BY 1, 2",
)
