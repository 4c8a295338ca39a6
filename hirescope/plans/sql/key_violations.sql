SELECT table_name, key_1, key_2, count(*) AS n_rows,
    if(has_null, 'null_key', 'repeated') AS problem
FROM (
    SELECT 'offres' AS table_name, id AS key_1, NULL AS key_2, id IS NULL AS has_null FROM offres
    UNION ALL
    SELECT 'board_offres', id, NULL, id IS NULL FROM board_offres
    UNION ALL
    SELECT 'competences_referentiel', code_competence, NULL, code_competence IS NULL
    FROM competences_referentiel
    UNION ALL
    SELECT 'competences_extraites', offre_id, code_competence,
        offre_id IS NULL OR code_competence IS NULL
    FROM competences_extraites
)
GROUP BY table_name, key_1, key_2, has_null
HAVING has_null OR n_rows > 1
