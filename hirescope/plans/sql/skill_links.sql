SELECT DISTINCT offre_id, code_competence, code_rome, code_departement, date_publication,
    offres_manque_candidats IS TRUE AS is_hard
FROM competences_extraites JOIN offres ON id = offre_id
WHERE code_competence IS NOT NULL
