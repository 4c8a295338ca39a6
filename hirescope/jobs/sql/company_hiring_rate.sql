WITH plants AS (
    SELECT siret, siren, code_departement, code_naf[:2] AS division
    FROM etablissements
    WHERE actif AND code_departement <> ''
        AND division IN (SELECT range::VARCHAR FROM range(10, 34))
), placed AS (
    SELECT code_departement, division, siren, offres_manque_candidats
    FROM {{offers_fusion_job}} JOIN plants USING (siren, code_departement)
    QUALIFY row_number() OVER (PARTITION BY source, id ORDER BY siret) = 1
), hiring AS (
    SELECT code_departement, division, count(*) AS n_offres, count(DISTINCT siren) AS n_recruiting,
        count(DISTINCT siren) FILTER (offres_manque_candidats) AS n_short
    FROM placed
    GROUP BY ALL
), registered AS (
    SELECT code_departement, division, count(*) AS n_sites, count(DISTINCT siren) AS n_companies
    FROM plants
    GROUP BY ALL
)
SELECT registered.*, coalesce(n_offres, 0) AS n_offres, coalesce(n_recruiting, 0) AS n_recruiting,
    coalesce(n_short, 0) AS n_short, coalesce(n_recruiting, 0) / n_companies AS share_recruiting
FROM registered LEFT JOIN hiring USING (code_departement, division)
