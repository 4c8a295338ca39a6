WITH records AS (
    SELECT line_no, try_cast(line AS JSON) AS j FROM board_lines WHERE json_type(j) = 'OBJECT'
), members AS (
    SELECT line_no, unnest([
        'id', 'source', 'titre', 'secteur', 'code_naf', 'code_rome', 'rome_libelle',
        'appellation_libelle', 'type_contrat', 'type_contrat_libelle', 'nature_contrat',
        'experience_exige', 'experience_libelle', 'nom_acheteur', 'code_departement', 'description',
        'date_publication', 'date_creation', 'date_modification'
    ]) AS json_key, j
    FROM records
), texts AS (
    SELECT line_no, json_key, CASE
        WHEN NOT json_exists(j, json_key) THEN if(json_key = 'source', 'france_travail', '')
        WHEN json_type(j, json_key) = 'VARCHAR' THEN j ->> json_key
    END AS written
    FROM members
), dates AS (
    SELECT line_no,
        max(written_day) FILTER (json_key = 'date_publication') AS date_publication,
        max(instant) FILTER (json_key = 'date_creation') AS date_creation,
        max(instant) FILTER (json_key = 'date_modification') AS date_modification
    FROM {{parsed_times}}
    GROUP BY line_no
)
SELECT * EXCLUDE (j),
    try_cast(regexp_extract(j -> 'nombre_postes', '^-?\d+(\.0)?$') AS INT) AS nombre_postes,
    try_cast(regexp_extract(coalesce(j -> 'accessible_th', 'false'), '^(true|false)') AS BOOLEAN)
        AS accessible_th,
    try_cast(
        regexp_extract(coalesce(j -> 'offres_manque_candidats', 'false'), '^(true|false)')
        AS BOOLEAN
    ) AS offres_manque_candidats,
    (j ->> 'raw_data') IS NULL AS payload_is_record,
    if(payload_is_record, j, j -> 'raw_data')::VARCHAR AS raw_data
FROM texts
PIVOT (first(written) FOR json_key IN (
    id, source, titre, secteur, code_naf, code_rome, rome_libelle, appellation_libelle,
    type_contrat, type_contrat_libelle, nature_contrat, experience_exige, experience_libelle,
    nom_acheteur, code_departement, description
))
JOIN dates USING (line_no)
JOIN records USING (line_no)
