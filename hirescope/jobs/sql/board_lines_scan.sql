WITH judged AS (
    SELECT line_no, try_cast(line AS JSON) AS j,
        CASE
            WHEN json_type(j) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN json_type(j, '$.id') IS DISTINCT FROM 'VARCHAR' THEN 'no_id'
            WHEN NOT regexp_full_match(j -> 'nombre_postes', '-?\d+(\.0)?|"\d+"|null')
                OR try_cast(coalesce(j ->> 'nombre_postes', '0') AS INT) IS NULL
                OR (j ->> 'alternance') NOT IN ('true', 'false')
                OR (j ->> 'accessible_th') NOT IN ('true', 'false') THEN 'bad_type'
            ELSE 'ok'
        END AS verdict,
        if(verdict = 'ok', j, NULL) AS good
    FROM board_lines
    WHERE NOT regexp_full_match(line, '[\s\p{Z}\x0b\x1c-\x1f\x85]*')
), typed AS (
    SELECT line_no, verdict, good ->> 'id' AS id,
        (good ->> 'nombre_postes')::INT AS nombre_postes,
        (good ->> 'alternance')::BOOLEAN AS alternance,
        (good ->> 'accessible_th')::BOOLEAN AS accessible_th,
        good ->> 'date_publication' AS date_publication,
        good ->> 'date_creation' AS date_creation,
        good ->> 'date_modification' AS date_modification
    FROM judged
)
SELECT line_no, verdict, id, nombre_postes, alternance, accessible_th,
    try_cast(regexp_extract(COLUMNS('^date_.*'), '^\d{4}-\d\d-\d\d$') AS DATE) AS '\0'
FROM typed
