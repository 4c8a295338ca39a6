WITH RECURSIVE links AS MATERIALIZED {{skill_links}}, frequent AS (
    SELECT [code_competence] AS codes, list(offre_id) AS offers FROM links GROUP BY code_competence
    UNION ALL
    SELECT list_append(codes, code_competence), list(offre_id)
    FROM (SELECT codes, unnest(offers) AS offre_id FROM frequent) JOIN links USING (offre_id)
    WHERE code_competence > codes[-1] AND len(codes) < 5
    GROUP BY codes, code_competence
    HAVING count(*) >= 5 AND count(*) * 2000 >= (SELECT count(DISTINCT offre_id) FROM links)
)
SELECT array_to_string(codes, '|') AS skills, len(codes)::INT AS n_skills, len(offers) AS n_offres
FROM frequent
WHERE len(codes) >= 3
