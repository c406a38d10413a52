"""Shared common table expressions (CTEs) for the DuckDB reference queries.

The reference SQL favors clarity, computing each year and pair explicitly, and shares no logic with
the Spark code. The tests compare the results of the two implementations.
"""


def build_statement(*parts: str) -> str:
    """Build a ``WITH RECURSIVE`` statement from CTEs followed by the final query."""
    *ctes, query = (part.strip() for part in parts)
    return "WITH RECURSIVE " + ",\n".join(ctes) + "\n" + query


def years(first_year: int, last_year: int) -> str:
    """Return the ``years(t)`` CTE for an inclusive range of years."""
    return f"years AS (SELECT unnest(range({first_year}, {last_year + 1}))::INT AS t)"


# Defines cites(src, dst) and dates(id, y) from the loaded tables.
LOADED_INPUT_CTES = """
cites AS (SELECT src, dst FROM citations),
dates AS (
    SELECT paper_id AS id, year(pub_date)::INT AS y FROM paper_dates
    WHERE year(pub_date) BETWEEN 1992 AND 2003)"""

RAW_LINE_CTES = r"""
citation_fields AS (
    SELECT *, regexp_extract_all(line, '[^ \t\n\v\f\r]+') AS f,
           coalesce(regexp_full_match(f[1], '[0-9]{1,18}')
                AND regexp_full_match(f[2], '[0-9]{1,18}'), false) AS good
    FROM citation_lines),
date_fields AS (
    SELECT *, regexp_extract_all(line, '[^ \t\n\v\f\r]+') AS f,
           coalesce(regexp_full_match(f[1], '[0-9]{1,18}')
                AND regexp_full_match(f[2], '[0-9]{4}(-.*)?'), false) AS good
    FROM paper_date_lines)"""

# Defines cites(src, dst) and dates(id, y) from the text exports.
EXPORTED_INPUT_CTES = f"""{RAW_LINE_CTES},
cites AS (
    SELECT try_cast(f[1] AS BIGINT) AS src, try_cast(f[2] AS BIGINT) AS dst
    FROM citation_fields WHERE good),
dates AS (
    SELECT try_cast(f[1] AS BIGINT) AS id, try_cast(f[2][1:4] AS INT) AS y
    FROM date_fields WHERE good AND y BETWEEN 1992 AND 2003)"""

STAGED_INPUT_CTES = r"""
list_lines AS (
    SELECT *, try_cast(regexp_extract_all(line, '[0-9]+') AS BIGINT[]) AS ids,
           regexp_full_match(line, '\([0-9]{1,18},List\([0-9]{1,18}(, [0-9]{1,18})*\)\)') AS good
    FROM staged_neighbor_lines),
path_lines AS (
    SELECT *, try_cast(regexp_extract_all(line, '[0-9]+') AS BIGINT[]) AS ids,
           regexp_full_match(line, '\([0-9]{1,18}~[0-9]{1,18},[0-9]{1,18}( [0-9]{1,18})+\)')
               AND ids[1] = ids[3] AND ids[2] = ids[-1] AS good
    FROM staged_path_lines),
listed AS (
    SELECT DISTINCT snapshot_year AS t, ids[1] AS a, unnest(ids[2:]) AS b
    FROM list_lines WHERE good),
staged AS (
    SELECT file_name, line_no, snapshot_year AS t, ids[1] AS src, ids[2] AS dst,
           (len(ids) - 3)::INT AS hops, ids[3:] AS path
    FROM path_lines WHERE good)"""

# Requires cites and dates. Defines each paper's year, deduplicated references and undirected links.
GRAPH_CTES = """
papers AS (SELECT id, min(y) AS y FROM dates GROUP BY id),
refs AS (
    SELECT DISTINCT src, dst, p.y AS src_y, q.y AS dst_y
    FROM cites JOIN papers p ON p.id = src JOIN papers q ON q.id = dst WHERE src <> dst),
links AS (
    SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b, greatest(src_y, dst_y) AS y
    FROM refs)"""

ARCS_CTE = """
arcs AS (
    SELECT t, a, b FROM years JOIN links ON y <= t
    UNION ALL SELECT t, b, a FROM years JOIN links ON y <= t)"""

DEGREES_CTE = (
    "degrees AS (SELECT t, a AS id, count(*) AS degree FROM arcs GROUP BY ALL)"
)

RAW_GROWTH_CTES = """
first_years AS (SELECT id, min(y) AS y FROM dates GROUP BY id),
entered AS (
    SELECT src, dst, greatest(p.y, q.y) AS edge_year
    FROM cites JOIN first_years p ON p.id = src JOIN first_years q ON q.id = dst),
weighed AS (
    SELECT *, (SELECT count(*) FROM dates WHERE id = src AND y <= edge_year)
            * (SELECT count(*) FROM dates WHERE id = dst AND y <= edge_year) AS weight
    FROM entered),
growth AS (
    SELECT t, (SELECT count(*) FROM dates WHERE y <= t) AS nodes,
           (SELECT coalesce(sum(weight), 0) FROM weighed WHERE edge_year <= t)::BIGINT AS edges
    FROM years)"""

# Requires arcs. Computes the shortest-path distance of every connected ordered pair.
DISTANCE_CTES = """
reach(t, src, dst, hops) USING KEY (t, src, dst) AS (
    SELECT DISTINCT t, a, a, 0 FROM arcs
    UNION ALL
    SELECT DISTINCT r.t, r.src, e.b, r.hops + 1
    FROM reach r JOIN arcs e ON e.t = r.t AND e.a = r.dst
    ANTI JOIN recurring.reach s ON s.t = r.t AND s.src = r.src AND s.dst = e.b),
distances AS (SELECT * FROM reach WHERE hops > 0)"""

# Requires distances. Computes each year's cumulative hop histogram and its 90th percentile.
HOP_PLOT_CTES = """
plot AS (
    SELECT t, hops, count(*) AS pairs,
           (sum(count(*)) OVER (PARTITION BY t ORDER BY hops))::BIGINT AS cum_pairs,
           (sum(count(*)) OVER (PARTITION BY t))::BIGINT AS total
    FROM distances GROUP BY t, hops),
crossing AS (
    SELECT t, total, hops, hops - 1 + (0.9 * total - (cum_pairs - pairs)) / pairs AS diameter
    FROM plot WHERE cum_pairs >= 0.9 * total AND cum_pairs - pairs < 0.9 * total)"""

# Requires arcs. Labels each linked paper with the smallest id in its connected component.
COMPONENT_CTES = """
members(t, id, component) USING KEY (t, id) AS (
    SELECT DISTINCT t, a, a FROM arcs
    UNION ALL
    SELECT e.t, e.b, min(m.component)
    FROM members m JOIN arcs e ON e.t = m.t AND e.a = m.id
    JOIN recurring.members held ON held.t = e.t AND held.id = e.b
    WHERE m.component < held.component GROUP BY e.t, e.b),
sizes AS (SELECT t, component, count(*) AS n FROM members GROUP BY ALL)"""


def build_snapshot_ctes(
    first_year: int, last_year: int, input_ctes: str = LOADED_INPUT_CTES
) -> str:
    """Build the graph and arc CTEs for the snapshots from ``first_year`` to ``last_year``."""
    return ",".join([years(first_year, last_year), input_ctes, GRAPH_CTES, ARCS_CTE])
