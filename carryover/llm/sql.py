"""DuckDB reference queries that tests use to check the output of the corpus jobs."""

BOILERPLATE_FREE_TEXTS = """
    WITH lines AS (
        SELECT doc_id, source, place, line, trim(line, ' ' || chr(9) || chr(13)) AS trimmed
        FROM (SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
              FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents))),
    boilerplate AS (
        SELECT trimmed FROM lines WHERE trimmed != ''
        GROUP BY trimmed HAVING count(DISTINCT source) >= 10),
    cleaned AS (
        SELECT doc_id, count(boilerplate.trimmed) AS removed,
               coalesce(string_agg(line, chr(10) ORDER BY place)
                        FILTER (boilerplate.trimmed IS NULL), '') AS text
        FROM lines LEFT JOIN boilerplate ON lines.trimmed = boilerplate.trimmed
        GROUP BY doc_id)
    SELECT doc_id, source, cleaned.text, coalesce(removed, 0)::INTEGER AS lines_removed
    FROM documents LEFT JOIN cleaned USING (doc_id)"""
