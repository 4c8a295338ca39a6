SELECT * EXCLUDE (fetch_id)
FROM (FROM raw_stat_acces_emploi UNION ALL BY NAME FROM {{stream_stat_upsert}})
QUALIFY fetch_id IS NOT DISTINCT FROM max(fetch_id) OVER (
    PARTITION BY rome_query, dept_query, code_rome, code_departement, annee, duree_acces_emploi,
        type_sortie
)
