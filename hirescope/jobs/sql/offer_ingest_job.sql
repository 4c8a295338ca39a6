SELECT * EXCLUDE (run_id, sector, start_index, position)
FROM (FROM offres UNION ALL BY NAME FROM {{offer_flatten}})
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY run_id DESC NULLS LAST, sector DESC, start_index DESC, position DESC
) = 1
