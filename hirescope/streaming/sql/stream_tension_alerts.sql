SELECT *, lag(fetched_at) OVER by_offer AS previous_at
FROM (
    SELECT DISTINCT seq, id, fetched_at,
        if(offres_manque_candidats, 'forte', 'moderee') AS tension_segment
    FROM offer_deliveries
)
WINDOW by_offer AS (PARTITION BY id ORDER BY fetched_at, seq)
QUALIFY tension_segment <> lag(tension_segment) OVER by_offer
