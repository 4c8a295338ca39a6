-- Without _loaded_at, which is the time of the run.
SELECT * EXCLUDE (duree_acces_emploi, rome_query, dept_query, duree_mois),
    coalesce(duree_acces_emploi, duree_mois) AS duree_acces_emploi_mois
FROM raw_stat_acces_emploi
WHERE COLUMNS(['code_rome', 'code_departement', 'taux_acces_emploi']) IS NOT NULL
