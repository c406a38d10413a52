"""DuckDB reference SQL for the corpus queries whose results can be fully expressed in SQL."""

ARCHIVE_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS stored_in,
        unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits
    FROM pages
), symbols AS (
    SELECT page_id, place, ('0b' || substr(bits, 5 * place + 1, 5))::INTEGER AS symbol
    FROM payloads, range(32) AS places(place)
), digests AS (
    SELECT page_id,
        string_agg(substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567', symbol + 1, 1), '' ORDER BY place)
            AS payload_digest
    FROM symbols GROUP BY page_id
)
SELECT page_id, strlen(payload) AS payload_bytes, payload_digest,
    CASE WHEN page_id = stored_in THEN 'response' ELSE 'revisit' END AS record_type,
    nullif(stored_in, page_id) AS refers_to
FROM payloads JOIN digests USING (page_id)
"""

COMMON_LINES_REMOVED = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), numbered AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split
), keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS key
    FROM numbered
), judged AS (
    SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged GROUP BY doc_id
"""

REPEATED_PASSAGES_REMOVED = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(text, '[^ \t-\r]+') AS list FROM documents
), words AS (
    SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place FROM split
), windows AS (
    SELECT *, count(*) OVER ahead AS size, md5(string_agg(word, ' ') OVER ahead) AS wording
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), compared AS (
    SELECT *, size = 50 AND doc_id > min(doc_id) OVER (PARTITION BY wording) AS repeated
    FROM windows
), judged AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING)
        AS removed
    FROM compared
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

_NEAREST_ENTRIES = """
assigned_{step} AS (
    SELECT vec_id, part, arg_min(entry, (distance, entry)) AS entry, min(distance) AS distance
    FROM (
        SELECT vec_id, part, entry, sum((value - center) * (value - center))::BIGINT AS distance
        FROM components JOIN books_{step} USING (part, place) GROUP BY ALL
    ) GROUP BY ALL
)"""

_MOVED_ENTRIES = """
books_{following} AS (
    SELECT part, entry, place, coalesce(mean, center) AS center
    FROM books_{step} LEFT JOIN (
        SELECT part, entry, place, floor(sum(value) / count(*))::BIGINT AS mean
        FROM components JOIN assigned_{step} USING (vec_id, part) GROUP BY ALL
    ) USING (part, entry, place)
)"""

COMPRESSED_EMBEDDINGS = f"""
WITH usable AS (
    SELECT *, row_number() OVER (ORDER BY vec_id) - 1 AS rank FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), components AS (
    SELECT vec_id, rank, number // width AS part, number % width AS place, value
    FROM (
        SELECT vec_id, rank, len(embedding) // 16 AS width,
            generate_subscripts(embedding, 1) - 1 AS number,
            floor(256 * unnest(embedding)::DOUBLE)::BIGINT AS value
        FROM usable
    )
), books_0 AS (
    SELECT part, rank AS entry, place, value AS center FROM components WHERE rank < 64
),
{_NEAREST_ENTRIES.format(step=0)}, {_MOVED_ENTRIES.format(step=0, following=1)},
{_NEAREST_ENTRIES.format(step=1)}, {_MOVED_ENTRIES.format(step=1, following=2)},
{_NEAREST_ENTRIES.format(step=2)},
coded AS (
    SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code,
        sum(distance)::BIGINT AS error
    FROM assigned_2 GROUP BY vec_id
)
SELECT vec_id, code, error, (sum(error) OVER (PARTITION BY label))::BIGINT AS label_error,
    (SELECT sha256(string_agg(center, ',' ORDER BY part, entry, place)) FROM books_2)
        AS codebooks_sha256
FROM coded JOIN usable USING (vec_id)
"""
