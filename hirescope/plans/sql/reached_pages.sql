-- The last try of each page that reading a sector from its start arrives at.
WITH RECURSIVE last_tries AS (
    SELECT *, if(status IN (200, 206), try_cast(body AS JSON), NULL) AS document
    FROM offer_pages
    WHERE sector IN (SELECT range::VARCHAR FROM range(10, 34))
    QUALIFY row_number() OVER (PARTITION BY run_id, sector, start_index ORDER BY fetch_id DESC) = 1
), opened AS (
    SELECT run_id, sector, start_index, status,
        CASE WHEN json_type(document) = 'OBJECT'
            AND coalesce(json_type(document, '$.resultats'), 'ARRAY') = 'ARRAY'
        THEN json_extract(document, '$.resultats[*]') END AS elements,
        coalesce(status = 206 AND len(elements) >= 150, false) AS has_more
    FROM last_tries
), reached AS (
    SELECT * FROM opened WHERE start_index = 0
    UNION ALL
    SELECT opened.* FROM reached JOIN opened USING (run_id, sector)
    WHERE reached.has_more AND opened.start_index = reached.start_index + 150
        AND opened.start_index <= 3000
)
SELECT * FROM reached
