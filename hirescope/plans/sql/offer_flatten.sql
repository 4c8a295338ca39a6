SELECT run_id, sector, start_index, position, id,
    'france_travail' AS source,
    payload ->> 'intitule' AS titre,
    coalesce(nullif(payload ->> 'secteurActiviteLibelle', ''),
        nullif(payload ->> 'secteurActivite', ''), payload ->> 'codeNAF') AS secteur,
    payload ->> 'codeNAF' AS code_naf,
    payload ->> 'romeCode' AS code_rome,
    payload ->> 'romeLibelle' AS rome_libelle,
    payload ->> 'appellationLibelle' AS appellation_libelle,
    payload ->> 'typeContrat' AS type_contrat,
    payload ->> 'typeContratLibelle' AS type_contrat_libelle,
    payload ->> 'natureContrat' AS nature_contrat,
    payload ->> 'experienceExige' AS experience_exige,
    payload ->> 'experienceLibelle' AS experience_libelle,
    if(json_type(payload, '$.entreprise.nom') = 'VARCHAR', payload ->> '$.entreprise.nom', NULL)
        AS nom_acheteur,
    CASE WHEN contains(payload ->> '$.lieuTravail.libelle', ' - ') THEN regexp_replace(
        split_part(payload ->> '$.lieuTravail.libelle', ' - ', 1),
        '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'
    ) END AS code_departement,
    try_cast(payload ->> 'nombrePostes' AS INT) AS nombre_postes,
    json_exists(payload, '$.accessibleTH')
        AND lower(payload ->> 'accessibleTH') IN ('true', '1', 't', 'yes', 'y', 'on')
        AS accessible_th,
    json_exists(payload, '$.offresManqueCandidats')
        AND lower(payload ->> 'offresManqueCandidats') IN ('true', '1', 't', 'yes', 'y', 'on')
        AS offres_manque_candidats,
    payload ->> 'description' AS description,
    date_publication, date_creation, date_modification,
    payload AS raw_data,
    payload ->> 'secteurActivite' AS secteur_activite,
    payload ->> 'secteurActiviteLibelle' AS secteur_libelle
FROM {{offer_paged_read}}
JOIN {{offer_dates}} USING (run_id, sector, start_index, position, id)
