SELECT id,
    CASE
        WHEN json_type(j) = 'OBJECT' AND NOT json_exists(j, '$.alternance') THEN false
        WHEN lower(j ->> 'alternance') IN ('true', '1', 't', 'yes', 'y', 'on') THEN true
        WHEN lower(j ->> 'alternance') IN ('false', '0', 'f', 'no', 'n', 'off') THEN false
    END AS alternance,
    if(json_type(j, '$.deplacementCode') = 'VARCHAR', j ->> '$.deplacementCode', NULL)
        AS deplacement_code,
    if(json_type(j, '$.deplacementLibelle') = 'VARCHAR', j ->> '$.deplacementLibelle', NULL)
        AS deplacement_libelle,
    if(json_type(j, '$.qualificationCode') = 'VARCHAR', j ->> '$.qualificationCode', NULL)
        AS qualification_code,
    if(json_type(j, '$.qualificationLibelle') = 'VARCHAR', j ->> '$.qualificationLibelle', NULL)
        AS qualification_libelle
FROM (SELECT id, try_cast(raw_data AS JSON) AS j FROM offres)
