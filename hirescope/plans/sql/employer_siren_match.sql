WITH candidates AS (
    SELECT source, id, siret, siren, site.code_naf,
        (site.code_departement = offer.code_departement) IS TRUE AS is_nearby
    FROM {{described_offers}} AS offer LEFT JOIN {{named_sites}} AS site USING (name_key)
    QUALIFY is_nearby = bool_or(is_nearby) OVER (PARTITION BY source, id)
)
SELECT source, id, count(DISTINCT siren) AS n_sirens,
    if(n_sirens = 1, min(siren), NULL) AS siren,
    if(n_sirens = 1, arg_min(code_naf, siret), NULL) AS code_naf
FROM candidates
GROUP BY source, id
