WITH kept AS (
    SELECT id, annee, taux_acces_emploi, CASE
        WHEN annee IS NULL THEN 'none'
        WHEN s.code_departement = o.code_departement THEN 'dept'
        ELSE 'national'
    END AS level
    FROM offres AS o
    LEFT JOIN {{usable_statistics}} AS s
        ON s.code_rome = o.code_rome AND months_allowed = 6 AND annee < year(date_publication)
    QUALIFY rank() OVER (PARTITION BY id ORDER BY level, annee DESC) = 1
)
SELECT id, level, annee, avg(taux_acces_emploi) AS taux FROM kept GROUP BY ALL
