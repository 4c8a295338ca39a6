SELECT source, field, count(*) AS n_rows, count(*) - count(content) AS n_null,
    count(*) FILTER (is_blank) AS n_blank,
    count(DISTINCT content) FILTER (NOT is_blank) AS n_distinct
FROM (
    SELECT *, regexp_full_match(content, '[\s\p{Z}\x0b\x1c-\x1f\x85]*') AS is_blank
    FROM {{stacked_offers}}
    UNPIVOT INCLUDE NULLS (content FOR field IN (
        titre, description, type_contrat, experience_libelle, nom_acheteur, code_departement,
        code_rome, code_naf
    ))
)
GROUP BY ALL
