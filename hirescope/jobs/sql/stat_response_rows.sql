WITH answers AS (
    SELECT DISTINCT fetch_id, rome_query, dept_query, try_cast(body AS JSON) AS j,
        CASE
            WHEN json_type(j) = 'ARRAY' THEN json_extract(j, '$[*]')
            WHEN json_exists(j, '$.resultats') THEN json_extract(j, '$.resultats[*]')
            WHEN json_type(j) = 'OBJECT' THEN [j]
        END AS elements
    FROM stat_responses
    WHERE status BETWEEN 200 AND 299
), members AS (
    SELECT fetch_id, position,
        coalesce(e -> 'codeRome', e -> 'code_rome') AS code_rome,
        coalesce(e -> 'libelleRome', e -> 'libelle_rome') AS libelle_rome,
        coalesce(e -> 'codeDepartement', e -> 'code_departement') AS code_departement,
        coalesce(e -> 'libelleDepartement', e -> 'libelle_departement') AS libelle_departement,
        e -> 'annee' AS annee,
        coalesce(e -> 'dureeAccesEmploi', e -> 'duree_acces_emploi') AS duree_acces_emploi,
        coalesce(e -> 'tauxAccesEmploi', e -> 'taux_acces_emploi') AS taux_acces_emploi,
        coalesce(e -> 'nbDemandeurs', e -> 'nb_demandeurs') AS nb_demandeurs,
        coalesce(e -> 'typeSortie', e -> 'type_sortie') AS type_sortie,
        coalesce(e -> '_rome_query', to_json(rome_query)) AS rome_query,
        coalesce(e -> '_dept_query', to_json(dept_query)) AS dept_query,
        coalesce(e -> '_duree_mois', to_json(6)) AS duree_mois
    FROM (
        SELECT *, unnest(elements) AS e, unnest(range(len(elements)))::INT AS position FROM answers
    )
    WHERE json_type(e) = 'OBJECT'
)
SELECT fetch_id, position,
    code_rome ->> '$' AS code_rome,
    libelle_rome ->> '$' AS libelle_rome,
    code_departement ->> '$' AS code_departement,
    libelle_departement ->> '$' AS libelle_departement,
    try_cast(annee ->> '$' AS INT) AS annee,
    try_cast(duree_acces_emploi ->> '$' AS INT) AS duree_acces_emploi,
    try_cast(taux_acces_emploi ->> '$' AS DOUBLE) AS taux_acces_emploi,
    try_cast(nb_demandeurs ->> '$' AS INT) AS nb_demandeurs,
    type_sortie ->> '$' AS type_sortie,
    rome_query ->> '$' AS rome_query,
    dept_query ->> '$' AS dept_query,
    try_cast(duree_mois ->> '$' AS INT) AS duree_mois
FROM members AS m
WHERE NOT list_contains(
    [json_type(v) IN ('VARCHAR', 'NULL') FOR v IN [m.code_rome, m.libelle_rome, m.code_departement,
        m.libelle_departement, m.type_sortie, m.rome_query, m.dept_query]]
    || [regexp_full_match(v ->> '$', '-?\d+(\.0)?') AND abs(try_cast(v ->> '$' AS DOUBLE)) < 2 ** 31
        FOR v IN [m.annee, m.duree_acces_emploi, m.nb_demandeurs, m.duree_mois]]
    || [regexp_full_match(m.taux_acces_emploi ->> '$', '-?\d+(\.\d+)?(e-?\d+)?')],
    false
)
