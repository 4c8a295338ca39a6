WITH markets AS (
    SELECT code_rome, code_departement, count(*) AS n_offres,
        count(*) FILTER (offres_manque_candidats) AS n_forte
    FROM offres
    WHERE code_rome <> '' AND code_departement <> ''
    GROUP BY ALL
), rates AS (
    SELECT code_rome, code_departement, annee, avg(taux_acces_emploi) AS taux
    FROM {{usable_statistics}}
    WHERE months_allowed = 6
    GROUP BY code_rome, code_departement, annee
    QUALIFY annee = max(annee) OVER (PARTITION BY code_rome, code_departement)
)
SELECT *, CASE WHEN taux IS NOT NULL THEN
    50 * ln(1 + n_offres) / (ln(1 + n_offres) + ln(11)) + least(greatest(taux, 0), 100) / 2
END AS tension_index
FROM markets LEFT JOIN rates USING (code_rome, code_departement)
