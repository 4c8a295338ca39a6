SELECT rome_query, dept_query, code_rome, code_departement, annee, duree_acces_emploi, type_sortie,
    count(*) AS n_arrivals,
    first(taux_acces_emploi ORDER BY fetch_id, position) AS first_taux,
    last(taux_acces_emploi ORDER BY fetch_id, position) AS last_taux,
    max(taux_acces_emploi) - min(taux_acces_emploi) AS taux_range
FROM {{stat_response_rows}}
WHERE taux_acces_emploi IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT taux_acces_emploi) > 1
