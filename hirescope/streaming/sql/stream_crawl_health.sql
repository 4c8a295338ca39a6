SELECT time_bucket(INTERVAL 5 MINUTE, fetched_at) AS period_start, count(*) AS n_fetches,
    count(*) FILTER (status IN (200, 202)) AS n_answered,
    count(*) FILTER (status IN (404, 410)) AS n_gone,
    count(*) FILTER (status IN (429, 503)) AS n_throttled,
    n_fetches - n_answered - n_gone - n_throttled AS n_failed
FROM (SELECT DISTINCT fetch_id, fetched_at, status FROM board_pages)
GROUP BY period_start
