WITH links AS (SELECT *, count(*) OVER (PARTITION BY code_competence) AS n FROM {{skill_links}})
SELECT a.code_competence AS skill_a, b.code_competence AS skill_b, count(*) AS n_both,
    a.n AS n_a, b.n AS n_b,
    count(*) * (SELECT count(DISTINCT offre_id) FROM links) / (a.n * b.n) AS lift
FROM links AS a JOIN links AS b USING (offre_id)
WHERE a.code_competence < b.code_competence
GROUP BY a.code_competence, b.code_competence, a.n, b.n
HAVING n_both >= 3
