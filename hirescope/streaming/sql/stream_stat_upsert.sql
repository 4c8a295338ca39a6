SELECT * EXCLUDE (fetch_id, position), fetch_id
FROM {{stat_response_rows}}
QUALIFY row_number() OVER (
    PARTITION BY rome_query, dept_query, code_rome, code_departement, annee, duree_acces_emploi,
        type_sortie
    ORDER BY fetch_id DESC, position DESC
) = 1
