WITH asked AS (
    SELECT run_id, rome_query, dept_query AS territory, count(*) FILTER (
        status BETWEEN 200 AND 299 AND json_type(try_cast(body AS JSON)) IN ('ARRAY', 'OBJECT')
    ) > 0 AS answered
    FROM stat_responses
    GROUP BY ALL
)
SELECT run_id, rome_query, (count(*) FILTER (answered))::INT AS n_answered,
    (count(*) FILTER (NOT answered))::INT AS n_failed,
    (count(*) FILTER (answered IS NULL))::INT AS n_missing,
    coalesce(string_agg(territory, ',' ORDER BY territory) FILTER (answered IS NOT TRUE), '')
        AS to_retry
FROM (SELECT DISTINCT run_id, rome_query, expected.territory
    FROM asked, {{statistic_territories}} AS expected)
LEFT JOIN asked USING (run_id, rome_query, territory)
GROUP BY ALL
