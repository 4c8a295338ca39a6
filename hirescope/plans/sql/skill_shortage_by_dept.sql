WITH links AS (
    SELECT *, count(DISTINCT offre_id) OVER (PARTITION BY code_departement) AS n_in_departement,
        count(*) OVER (PARTITION BY code_competence) / count(DISTINCT offre_id) OVER () AS usual
    FROM {{skill_links}}
    WHERE is_hard AND code_departement <> ''
)
SELECT code_departement,
    row_number() OVER (PARTITION BY code_departement ORDER BY count(*) DESC, code_competence)::INT
        AS place,
    code_competence, count(*) AS n_offres, n_offres / n_in_departement AS share,
    share / usual AS lift
FROM links
GROUP BY code_departement, code_competence, n_in_departement, usual
QUALIFY place <= 10
