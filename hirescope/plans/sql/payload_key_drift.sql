SELECT json_key,
    CASE
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind)
    END AS json_type,
    json_key IN (
        'id', 'intitule', 'description', 'romeCode', 'romeLibelle', 'appellationLibelle', 'codeNAF',
        'secteurActivite', 'secteurActiviteLibelle', 'typeContrat', 'typeContratLibelle',
        'natureContrat', 'experienceExige', 'experienceLibelle', 'dateCreation',
        'dateActualisation', 'deplacementCode', 'deplacementLibelle', 'qualificationCode',
        'qualificationLibelle', 'offresManqueCandidats', 'accessibleTH', 'alternance',
        'nombrePostes', 'lieuTravail', 'entreprise'
    ) AS known,
    count(*) AS n_offres, min(date_publication) AS first_published,
    max(date_publication) AS last_published
FROM (
    SELECT date_publication, member.key AS json_key, member.type AS kind
    FROM (SELECT *, try_cast(raw_data AS JSON) AS j FROM offres), json_each(j) AS member
    WHERE json_type(j) = 'OBJECT'
)
GROUP BY ALL
