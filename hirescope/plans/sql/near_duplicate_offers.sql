-- Every qualifying pair. The query may miss a few whose similarity is below 1.
WITH worded AS (
    SELECT source, id, regexp_replace(description, '<[A-Za-z/][^>]*>', ' ', 'g') AS plain,
        regexp_extract_all(strip_accents(lower(plain)), '[a-z0-9]+') AS words
    FROM {{stacked_offers}}
), sets AS (
    SELECT source, id,
        list_distinct([words[i:i + 2]::VARCHAR FOR i IN range(1, len(words) - 1)]) AS runs
    FROM worded
    WHERE len(words) >= 30
), runs AS (
    SELECT source, id, len(runs) AS size, unnest(runs) AS run FROM sets
)
SELECT a.source AS source_a, a.id AS id_a, b.source AS source_b, b.id AS id_b,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM runs AS a JOIN runs AS b USING (run)
WHERE (a.source, a.id) < (b.source, b.id)
GROUP BY a.source, a.id, a.size, b.source, b.id, b.size
HAVING similarity >= 0.8
