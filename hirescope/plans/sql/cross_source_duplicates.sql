SELECT id_a AS board_id, id_b AS api_id, similarity, days_apart,
    count(*) OVER (PARTITION BY id_a) AS n_matches
FROM {{matching_offers}}
WHERE source_a = 'lindustrie_recrute' AND source_b = 'france_travail'
QUALIFY row_number() OVER (PARTITION BY id_a ORDER BY similarity DESC, days_apart, id_b) = 1
