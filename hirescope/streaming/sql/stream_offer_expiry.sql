SELECT id, fetched_at AS last_seen_at, code_departement, fetched_at::DATE + 8 AS expired_on,
    lead(fetched_at) OVER (PARTITION BY id ORDER BY fetched_at, seq) AS returned_at
FROM (SELECT DISTINCT seq, id, fetched_at, code_departement FROM offer_deliveries)
QUALIFY coalesce(returned_at, max(fetched_at) OVER ())::DATE >= expired_on
