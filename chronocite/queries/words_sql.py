"""DuckDB reference SQL for the word count query."""

WORD_COUNT = r"""
SELECT word, count(*) AS occurrences
FROM (SELECT unnest(regexp_extract_all(text, '[^ \n\r]+')) AS word FROM documents) GROUP BY word"""
