WITH known AS (
    SELECT *, unnest([
        'id', 'intitule', 'description', 'romeCode', 'romeLibelle', 'appellationLibelle', 'codeNAF',
        'secteurActivite', 'secteurActiviteLibelle', 'typeContrat', 'typeContratLibelle',
        'natureContrat', 'experienceExige', 'experienceLibelle', 'dateCreation',
        'dateActualisation', 'deplacementCode', 'deplacementLibelle', 'qualificationCode',
        'qualificationLibelle', 'offresManqueCandidats', 'accessibleTH', 'alternance',
        'nombrePostes', 'lieuTravail', 'entreprise'
    ]) AS json_key
    FROM {{offer_paged_read}}
), judged AS (
    SELECT *, coalesce(json_type(payload, '$.' || json_key), 'NULL') AS kind,
        payload ->> ('$.' || json_key) AS spelling,
        CASE
            WHEN json_key IN ('id', 'intitule') THEN kind = 'VARCHAR'
            WHEN kind = 'NULL' THEN true
            WHEN json_key IN ('lieuTravail', 'entreprise') THEN kind = 'OBJECT'
            WHEN json_key = 'nombrePostes' THEN try_cast(spelling AS INT) IS NOT NULL
                AND regexp_full_match(spelling, if(kind = 'VARCHAR', '[+-]?\d+', '-?\d+(\.0)?'))
            WHEN json_key IN ('offresManqueCandidats', 'accessibleTH', 'alternance')
                THEN regexp_full_match(lower(spelling), '0|1|true|false|t|f|yes|no|y|n|on|off')
            ELSE kind = 'VARCHAR'
        END AS is_good
    FROM known
)
SELECT run_id, sector, start_index, position, id, bool_and(is_good) AS valid,
    if(json_type(payload) = 'OBJECT',
        string_agg(json_key, ',' ORDER BY json_key) FILTER (NOT is_good), '$') AS bad_keys
FROM judged
GROUP BY run_id, sector, start_index, position, id, payload
