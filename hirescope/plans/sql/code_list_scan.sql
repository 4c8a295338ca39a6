SELECT list_name, position,
    if(json_type(entry, '$.code') = 'VARCHAR', entry ->> '$.code', NULL) AS code,
    if(json_type(entry, '$.libelle') = 'VARCHAR', entry ->> '$.libelle', NULL) AS libelle,
    if(json_type(entry, '$.codeParent') = 'VARCHAR', entry ->> '$.codeParent', NULL) AS code_parent
FROM (
    SELECT list_name, unnest(entries) AS entry, unnest(range(len(entries)))::INT AS position
    FROM (SELECT *, json_extract(try_cast(body AS JSON), '$[*]') AS entries FROM code_lists)
)
