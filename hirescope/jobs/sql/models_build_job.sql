SELECT 'stg_offres' AS model, 'staging' AS layer, 25 AS n_columns, count(*) AS n_rows,
    count(DISTINCT code_rome) AS n_romes
FROM offres
UNION ALL
SELECT 'stg_stat_acces_emploi', 'staging', 10, count(*), count(DISTINCT code_rome)
FROM {{stg_stat_acces_emploi}}
UNION ALL
SELECT 'offres_tension', 'marts', 10, count(*), count(DISTINCT code_rome) FROM {{offres_tension}}
