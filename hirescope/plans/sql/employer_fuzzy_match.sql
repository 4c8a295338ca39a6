WITH sites AS {{named_sites}}, unregistered AS (
    SELECT name_key, code_departement, count(*) AS n_offres
    FROM {{described_offers}} ANTI JOIN sites USING (name_key)
    WHERE len(name_key) >= 8 AND code_departement IS NOT NULL
    GROUP BY ALL
)
SELECT u.*, siren, s.name_key AS matched_key, levenshtein(u.name_key, s.name_key)::INT AS distance
FROM unregistered AS u
LEFT JOIN sites AS s
    ON s.code_departement = u.code_departement AND levenshtein(u.name_key, s.name_key) <= 2
QUALIFY row_number() OVER (PARTITION BY u.name_key, u.code_departement ORDER BY distance, siret) = 1
