SELECT DISTINCT *, coalesce(duree_acces_emploi, duree_mois) AS months_allowed
FROM raw_stat_acces_emploi
WHERE code_rome IS NOT NULL AND code_departement IS NOT NULL AND annee IS NOT NULL
    AND taux_acces_emploi IS NOT NULL
