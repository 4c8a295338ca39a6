WITH described AS (
    SELECT id, date_publication, offres_manque_candidats, code_departement,
        trim(regexp_replace(strip_accents(lower(nom_acheteur)), '[^a-z0-9]+', ' ', 'g'))
            AS employer,
        trim(regexp_replace(strip_accents(lower(titre)), '[^a-z0-9]+', ' ', 'g')) AS title
    FROM offres
), gaps AS (
    SELECT *, date_publication - lag(date_publication) OVER (
        PARTITION BY employer, title, code_departement ORDER BY date_publication, id
    ) AS gap
    FROM described
    WHERE employer <> '' AND title <> '' AND code_departement <> '' AND date_publication IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > 60) OVER (
        PARTITION BY employer, title, code_departement ORDER BY date_publication, id
    ) AS series
    FROM gaps
)
SELECT first(id ORDER BY date_publication, id) AS first_id,
    last(id ORDER BY date_publication, id) AS last_id,
    min(date_publication) AS first_published, max(date_publication) AS last_published,
    count(*) AS n_offres, count(*) FILTER (offres_manque_candidats) AS n_forte
FROM numbered
GROUP BY employer, title, code_departement, series
HAVING n_offres > 1
