WITH texts AS MATERIALIZED (
    SELECT id, fetched_at, offres_manque_candidats,
        trim(regexp_replace(strip_accents(lower(description)), '[^a-z0-9]+', ' ', 'g')) AS folded
    FROM offer_deliveries
)
SELECT date_trunc('week', fetched_at)::DATE AS semaine, code_competence,
    count(DISTINCT id) AS n_offres, count(DISTINCT id) FILTER (offres_manque_candidats) AS n_forte
FROM texts JOIN {{skill_labels}} ON contains(' ' || folded || ' ', phrase)
GROUP BY ALL
