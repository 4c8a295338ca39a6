SELECT run_id, sector, start_index, position,
    if(json_type(element, '$.id') = 'VARCHAR', element ->> '$.id', NULL) AS id,
    coalesce(element::VARCHAR, 'null') AS payload
FROM (
    SELECT *, unnest(elements) AS element, unnest(range(len(elements)))::INT AS position
    FROM {{reached_pages}}
)
