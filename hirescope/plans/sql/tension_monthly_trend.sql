WITH monthly AS (
    SELECT code_rome, date_trunc('month', date_publication)::DATE AS mois, count(*) AS n_offres,
        count(*) FILTER (offres_manque_candidats) AS n_forte
    FROM offres
    WHERE code_rome <> '' AND date_publication IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT this.*, other.n_offres AS other_offers, other.n_forte AS other_hard,
        date_diff('month', other.mois, this.mois) AS months_back
    FROM monthly AS this JOIN monthly AS other USING (code_rome)
)
SELECT code_rome, mois, n_offres, n_forte,
    sum(other_hard) FILTER (months_back IN (0, 1, 2))
        / sum(other_offers) FILTER (months_back IN (0, 1, 2)) AS share_3m,
    coalesce(max(other_offers) FILTER (months_back = 12), 0) AS n_offres_year_before
FROM compared
GROUP BY ALL
