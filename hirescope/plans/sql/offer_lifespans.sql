SELECT *, min(fetched_at::DATE) OVER (PARTITION BY id) AS first_day, fetched_at::DATE AS last_day
FROM offer_deliveries
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, seq DESC) = 1
