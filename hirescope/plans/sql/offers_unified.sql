WITH refined AS (
    SELECT *, regexp_replace(upper(trim(code_departement, ' ')), '^\d$', '0\0') AS code,
        regexp_extract(lieu_travail_libelle, '\((\d{5})\)', 1) AS postcode,
        CASE
            WHEN code = '20' AND postcode LIKE '20%' THEN if(postcode < '20200', '2A', '2B')
            WHEN code = '97' AND postcode LIKE '97%' THEN postcode[:3]
            ELSE code
        END AS departement
    FROM {{stacked_offers}}
), official AS (
    SELECT printf('%02d', unnest(range(1, 20) || range(21, 96) || range(971, 977))) AS departement
    UNION ALL VALUES ('2A'), ('2B')
)
SELECT source, id, titre, nom_acheteur, official.departement AS code_departement, type_contrat,
    code_rome, code_naf, nombre_postes, offres_manque_candidats, salaire_libelle, date_publication
FROM refined LEFT JOIN official USING (departement)
