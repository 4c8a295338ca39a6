-- A null date_extraction stands for the time of the run.
SELECT * REPLACE (coalesce(score_confiance, 1.0) AS score_confiance)
FROM competences_extraites
WHERE offre_id IN (SELECT id FROM offres) AND code_competence IS NOT NULL
    AND methode_extraction IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY offre_id, code_competence
    ORDER BY date_extraction DESC NULLS LAST, coalesce(score_confiance, 1.0) DESC,
        methode_extraction
) = 1
