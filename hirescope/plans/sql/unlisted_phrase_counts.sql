-- The exact number of hard-to-fill offers with each three-word phrase that is in no skill label.
WITH worded AS (
    SELECT id, regexp_extract_all(strip_accents(lower(description)), '[a-z0-9]+') AS words
    FROM offres
    WHERE offres_manque_candidats
), counted AS (
    SELECT phrase, count(DISTINCT id) AS n_offres
    FROM (
        SELECT id, unnest([
            array_to_string(words[i:i + 2], ' ') FOR i IN range(1, len(words) - 1)
        ]) AS phrase
        FROM worded
    )
    GROUP BY phrase
)
SELECT * FROM counted
ANTI JOIN {{skill_labels}} AS listed ON contains(listed.phrase, ' ' || counted.phrase || ' ')
