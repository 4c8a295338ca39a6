WITH expected AS (
    SELECT run_id, unnest(range(10, 34))::VARCHAR AS sector FROM offer_pages GROUP BY run_id
), totals AS (
    SELECT run_id, sector, count(elements) AS n_pages, sum(len(elements)) AS n_offers,
        arg_max(CASE
            WHEN has_more AND start_index = 3000 THEN 'capped'
            WHEN has_more THEN 'missing'
            WHEN elements IS NOT NULL OR status = 204 THEN 'complete'
            ELSE 'failed'
        END, start_index) AS ending
    FROM {{reached_pages}}
    GROUP BY ALL
)
SELECT run_id, sector, coalesce(n_pages, 0)::INT AS n_pages,
    coalesce(n_offers, 0)::BIGINT AS n_offers, coalesce(ending, 'missing') AS ending
FROM expected LEFT JOIN totals USING (run_id, sector)
