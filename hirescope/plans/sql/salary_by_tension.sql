WITH pay AS (
    SELECT api_id, min(salaire_min) AS salaire_min
    FROM {{cross_source_duplicates}} JOIN {{salary_annual}} ON id = board_id
    GROUP BY api_id
)
SELECT code_rome, tension_segment, count(*) AS n_offres, avg(salaire_min) AS mean_salaire_min
FROM {{offres_tension}} JOIN pay ON id = api_id
WHERE salaire_min IS NOT NULL
GROUP BY ALL
