WITH texts AS (
    SELECT *, payload ->> json_key AS written
    FROM (
        SELECT *, unnest(['dateCreation', 'dateActualisation']) AS json_key
        FROM {{offer_paged_read}}
    )
    SEMI JOIN (FROM {{offer_validate}} WHERE valid) USING (run_id, sector, start_index, position)
)
SELECT run_id, sector, start_index, position, id,
    max(written_day) FILTER (json_key = 'dateCreation') AS date_publication,
    max(instant) FILTER (json_key = 'dateCreation') AS date_creation,
    coalesce(max(instant) FILTER (json_key <> 'dateCreation'), date_creation) AS date_modification
FROM {{parsed_times}}
GROUP BY run_id, sector, start_index, position, id
