-- The exact counts that the query estimates.
WITH offers AS (
    SELECT date_trunc('month', date_publication)::DATE AS mois, nullif(employer, '') AS employer
    FROM {{described_offers}}
    WHERE date_publication IS NOT NULL
)
SELECT mois, count(*) AS n_offres, count(DISTINCT employer) AS n_employers,
    (SELECT count(DISTINCT employer) FROM offers AS earlier WHERE earlier.mois <= offers.mois)
        AS n_employers_to_date
FROM offers
GROUP BY mois
