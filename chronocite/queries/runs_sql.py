"""DuckDB reference SQL for the queries on recorded runs."""

from chronocite.queries.shared_sql import build_statement

_HISTOGRAMS = r"""
entries AS (
    SELECT run_id, try_cast(regexp_extract_all(line, '[0-9]+') AS BIGINT[]) AS numbers
    FROM (SELECT run_id, unnest(output_lines) AS line FROM hop_runs)
    WHERE regexp_full_match(line, '\([0-9]{1,4},[0-9]{1,18}\)')),
histograms AS (
    SELECT run_id, numbers[1] AS hops, max(numbers[2]) AS pairs,
           count(DISTINCT numbers[2]) AS versions
    FROM entries WHERE numbers[1] > 0 GROUP BY 1, 2)"""

_DIAMETERS = """
crossing AS (
    SELECT run_id, hops::INT AS stop_hop, within / total_pairs AS coverage,
           hops - 1 + (9::HUGEINT * total_pairs - 10 * (within - pairs)) / pairs / 10 AS diameter
    FROM (SELECT *, sum(pairs) OVER (PARTITION BY run_id ORDER BY hops) AS within FROM histograms)
    JOIN hop_runs USING (run_id) WHERE total_pairs > 0 AND 10 * within >= 9::HUGEINT * total_pairs
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY hops) = 1)"""

EFFECTIVE_DIAMETERS_FROM_RUNS = build_statement(
    _HISTOGRAMS,
    _DIAMETERS,
    """
    SELECT run_id, collection_id, snapshot_year, stop_hop, coverage, diameter AS effective_diameter
    FROM hop_runs LEFT JOIN crossing USING (run_id)""",
)

HOP_RUN_AUDIT = build_statement(
    _HISTOGRAMS,
    """
    runs AS (
        SELECT run_id, total_pairs::HUGEINT AS total, count(hops) AS listed, max(hops) AS longest,
               max(versions) AS versions, max(pairs % 2) AS odd, sum(pairs) AS found
        FROM hop_runs LEFT JOIN histograms USING (run_id) GROUP BY 1, 2)""",
    """
    SELECT run_id, 'no_total' AS finding FROM runs WHERE total IS NULL OR total <= 0
    UNION ALL SELECT run_id, 'no_output' FROM runs WHERE listed = 0
    UNION ALL SELECT run_id, 'conflict' FROM runs WHERE versions > 1
    UNION ALL SELECT run_id, 'missing_hop' FROM runs WHERE listed < longest
    UNION ALL SELECT run_id, 'odd_count' FROM runs WHERE odd = 1
    UNION ALL SELECT run_id, 'over_total' FROM runs WHERE total > 0 AND found > total
    UNION ALL SELECT run_id, 'stopped_short' FROM runs WHERE total > 0 AND 10 * found < 9 * total
    """,
)

DIAMETER_TREND_BY_COLLECTION = build_statement(
    _HISTOGRAMS,
    _DIAMETERS,
    """
    SELECT collection_id, count(diameter) AS runs_used,
           if(count(DISTINCT snapshot_year) FILTER (diameter IS NOT NULL) > 1,
              regr_slope(diameter, snapshot_year), NULL) AS slope,
           avg(diameter) + slope * (1992 - regr_avgx(diameter, snapshot_year)) AS fitted_1992
    FROM hop_runs LEFT JOIN crossing USING (run_id) GROUP BY collection_id""",
)
