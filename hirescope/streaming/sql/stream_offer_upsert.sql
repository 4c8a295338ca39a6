SELECT * EXCLUDE (seq, run_id, fetched_at), seq AS last_seq
FROM (FROM offres UNION ALL BY NAME FROM offer_deliveries)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC NULLS LAST) = 1
