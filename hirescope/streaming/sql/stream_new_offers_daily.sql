SELECT fetched_at::DATE AS jour, secteur_activite, count(*) AS n_offres,
    count(*) FILTER (offres_manque_candidats) AS n_forte
FROM (
    FROM offer_deliveries ANTI JOIN offres USING (id)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at, seq) = 1
)
GROUP BY ALL
