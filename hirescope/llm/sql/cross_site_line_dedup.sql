WITH lines AS (
    SELECT doc_id, source, generate_subscripts(parts, 1) AS place, unnest(parts) AS line
    FROM (SELECT *, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), trimmed AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare FROM lines
), judged AS (
    SELECT *, bare <> '' AND count(DISTINCT [source]) OVER (PARTITION BY bare) >= 5 AS is_shared
    FROM trimmed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (is_shared) AS n_removed_lines,
    coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_shared), '') AS text
FROM judged
GROUP BY doc_id
