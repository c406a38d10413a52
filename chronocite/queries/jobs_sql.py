"""DuckDB reference SQL for the results of the file jobs."""

from chronocite.queries.neighbors_sql import NEAR_PAIRS, WEDGES
from chronocite.queries.paths_sql import BIDIRECTIONAL_PATHS
from chronocite.queries.shared_sql import (
    DISTANCE_CTES,
    EXPORTED_INPUT_CTES,
    GRAPH_CTES,
    HOP_PLOT_CTES,
    RAW_GROWTH_CTES,
    RAW_LINE_CTES,
    STAGED_INPUT_CTES,
    build_snapshot_ctes,
    build_statement,
    years,
)

LOAD_CITATION_FILES = build_statement(EXPORTED_INPUT_CTES, "SELECT src, dst FROM cites")

LOAD_PAPER_DATE_FILES = build_statement(
    RAW_LINE_CTES,
    """
    SELECT f[1]::BIGINT AS paper_id, f[2][1:4]::INT AS pub_year,
           if(regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND pub_year >= 1583,
              try_cast(f[2] AS DATE), NULL) AS pub_date
    FROM date_fields WHERE good""",
)

LOAD_STAGED_NEIGHBOR_FILES = build_statement(
    STAGED_INPUT_CTES,
    "SELECT snapshot_year, ids[1] AS paper_id, ids[2:] AS neighbors FROM list_lines WHERE good",
)

LOAD_STAGED_PATH_FILES = build_statement(
    STAGED_INPUT_CTES, "SELECT t AS snapshot_year, src, dst, hops, path FROM staged"
)

DENSIFICATION_REPORT = build_statement(
    years(1992, 2003),
    EXPORTED_INPUT_CTES,
    RAW_GROWTH_CTES,
    """
    SELECT (row_number() OVER (ORDER BY t, part))::INT AS line_no, line FROM (
        SELECT 0 AS t, 0 AS part, repeat('-', 39) AS line
        UNION ALL SELECT t, 1, 't(' || t || ') Nodes: ' || nodes FROM growth
        UNION ALL SELECT t, 2, 't(' || t || ') Edges: ' || edges FROM growth
        UNION ALL SELECT t, 3, repeat('-', 39) || ' ' FROM growth)""",
)

GROWTH_AND_DIAMETER_STUDY = build_statement(
    years(1992, 2003),
    EXPORTED_INPUT_CTES,
    RAW_GROWTH_CTES,
    GRAPH_CTES,
    """
    arcs AS (
        SELECT t, unnest([a, b]) AS a, unnest([b, a]) AS b
        FROM years JOIN links ON y <= t WHERE t <= 1997)""",
    DISTANCE_CTES,
    HOP_PLOT_CTES,
    """
    SELECT t AS snapshot_year, nodes, edges, if(hops <= 19, diameter, NULL) AS effective_diameter
    FROM growth LEFT JOIN crossing USING (t)""",
)

STAGE_SNAPSHOT_FILES = build_statement(
    build_snapshot_ctes(1992, 1997, EXPORTED_INPUT_CTES),
    WEDGES,
    NEAR_PAIRS,
    "SELECT t AS snapshot_year, src, dst, hops, path FROM years JOIN near_pairs ON first_year <= t",
)

STAGE_CHOSEN_YEAR = build_statement(
    build_snapshot_ctes(1997, 1997, EXPORTED_INPUT_CTES),
    WEDGES,
    NEAR_PAIRS,
    """
    lists AS (SELECT a AS paper_id, list(b ORDER BY b) AS neighbors FROM arcs GROUP BY a),
    ends AS (SELECT unnest([src, dst]) AS paper_id, hops FROM near_pairs)""",
    """
    SELECT paper_id, neighbors, count(*) FILTER (hops = 1) AS one_hop_paths,
           count(*) FILTER (hops = 2) AS two_hop_paths
    FROM lists JOIN ends USING (paper_id) GROUP BY ALL""",
)

HOP_PLOT_FROM_TEXT = build_statement(
    build_snapshot_ctes(1992, 1992, EXPORTED_INPUT_CTES),
    DISTANCE_CTES,
    HOP_PLOT_CTES,
    "SELECT hops, pairs FROM plot WHERE hops <= (SELECT greatest(2, hops) FROM crossing)",
)

_STAGED_PLOT = """
    routes(t, src, dst, hops) USING KEY (t, src, dst) AS (
        SELECT t, src, dst, min(hops) FROM mirrored GROUP BY ALL
        UNION ALL
        SELECT r.t, r.src, b, min(r.hops) + 1
        FROM routes r JOIN listed l ON l.t = r.t AND a = r.dst
        LEFT JOIN recurring.routes s ON s.t = r.t AND s.src = r.src AND s.dst = b
        WHERE b <> r.src AND (s.hops IS NULL OR r.hops + 1 < s.hops) GROUP BY r.t, r.src, b),
    plot AS (
        SELECT t, hops, count(*) AS pairs, sum(count(*)) OVER (PARTITION BY t ORDER BY hops) AS cum
        FROM routes WHERE hops <= 19 GROUP BY t, hops),
    totals AS (SELECT snapshot_year AS t, sum(total_pairs) AS total FROM pair_estimates GROUP BY 1),
    stops AS (
        SELECT t, greatest(3, min(hops)) AS stop_hop FROM plot JOIN totals USING (t)
        WHERE total > 0 AND 10 * cum >= 9 * total GROUP BY t)"""

HOP_PLOT_FROM_STAGED_FILES = build_statement(
    STAGED_INPUT_CTES,
    BIDIRECTIONAL_PATHS,
    _STAGED_PLOT,
    """
    SELECT t AS snapshot_year, hops, pairs, stop_hop IS NOT NULL AS reached
    FROM plot LEFT JOIN stops USING (t) WHERE hops <= coalesce(stop_hop, 19)""",
)

STAGED_FOLDERS_TO_DIAMETER = build_statement(
    STAGED_INPUT_CTES,
    BIDIRECTIONAL_PATHS,
    _STAGED_PLOT,
    """
    runs AS (
        SELECT snapshot_year AS t FROM staged_path_lines
        INTERSECT SELECT snapshot_year FROM staged_neighbor_lines),
    covered AS (
        SELECT t, list('(' || hops || ',' || pairs || ')' ORDER BY hops) AS histogram,
               first(hops - 1 + (0.9::DOUBLE * total - (cum - pairs)) / pairs ORDER BY hops)
                   FILTER (10 * cum >= 9 * total) AS effective_diameter
        FROM plot JOIN stops USING (t) JOIN totals USING (t) WHERE hops <= stop_hop GROUP BY t)""",
    """
    SELECT t AS snapshot_year, total::BIGINT AS total_pairs, histogram, effective_diameter
    FROM runs LEFT JOIN totals USING (t) LEFT JOIN covered USING (t)""",
)

_TRUNCATED_PLOT = """
stopped AS (
    SELECT t AS snapshot_year, plot.hops, pairs, cum_pairs, cum_pairs / total AS coverage
    FROM plot JOIN crossing USING (t, total)
    WHERE plot.hops <= least(19, greatest(3, crossing.hops)))"""

STAGE_THEN_HOP_PLOT = build_statement(
    build_snapshot_ctes(1992, 1997, EXPORTED_INPUT_CTES),
    DISTANCE_CTES,
    HOP_PLOT_CTES,
    _TRUNCATED_PLOT,
    "SELECT * FROM stopped",
)

HOP_PLOT_RESUMED = build_statement(
    build_snapshot_ctes(1997, 1997),
    DISTANCE_CTES,
    HOP_PLOT_CTES,
    _TRUNCATED_PLOT,
    "SELECT hops, pairs, cum_pairs, coverage FROM stopped",
)
