WITH links AS (
    SELECT *, count(DISTINCT offre_id) OVER (PARTITION BY code_rome) AS n_in_occupation,
        count(*) OVER (PARTITION BY code_competence) / count(DISTINCT offre_id) OVER () AS usual
    FROM {{skill_links}}
    WHERE code_rome <> ''
)
SELECT code_rome,
    row_number() OVER (PARTITION BY code_rome ORDER BY count(*) DESC, code_competence)::INT
        AS place,
    code_competence, count(*) AS n_offres, n_offres / n_in_occupation AS share,
    share / usual AS lift
FROM links
GROUP BY code_rome, code_competence, n_in_occupation, usual
QUALIFY place <= 10
