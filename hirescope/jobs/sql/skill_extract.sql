WITH texts AS MATERIALIZED (
    SELECT id,
        trim(regexp_replace(strip_accents(lower(description)), '[^a-z0-9]+', ' ', 'g')) AS folded
    FROM offres
)
SELECT id AS offre_id, code_competence, 1.0::DOUBLE AS score_confiance,
    'regex' AS methode_extraction
FROM texts JOIN {{skill_labels}} ON contains(' ' || folded || ' ', phrase)
