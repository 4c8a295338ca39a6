WITH markets AS (
    SELECT code_departement, code_rome,
        (sum(coalesce(nombre_postes, 1)) FILTER (offres_manque_candidats))::BIGINT AS postes_forte,
        count(*) FILTER (offres_manque_candidats) AS n_forte, count(*) AS n_offres
    FROM offres
    WHERE code_rome <> '' AND code_departement <> ''
    GROUP BY ALL
)
SELECT code_departement,
    row_number() OVER (
        PARTITION BY code_departement ORDER BY postes_forte DESC, n_forte DESC, code_rome
    )::INT AS place,
    code_rome, postes_forte, n_forte, n_offres
FROM markets
WHERE n_forte > 0
QUALIFY place <= 5
