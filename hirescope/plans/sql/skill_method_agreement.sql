WITH links AS (
    SELECT offre_id, code_competence, methode_extraction, max(score_confiance) AS score,
        (offre_id, code_competence) IN (SELECT (offre_id, code_competence) FROM {{skill_extract}})
            AS is_confirmed
    FROM competences_extraites SEMI JOIN competences_referentiel USING (code_competence)
    WHERE offre_id IN (SELECT id FROM offres)
    GROUP BY offre_id, code_competence, methode_extraction
)
SELECT methode_extraction, count(*) AS n_links, count(*) FILTER (is_confirmed) AS n_confirmed,
    avg(score) FILTER (is_confirmed) AS score_confirmed,
    avg(score) FILTER (NOT is_confirmed) AS score_unconfirmed
FROM links
GROUP BY ALL
