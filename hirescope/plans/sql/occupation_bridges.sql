WITH RECURSIVE profiles AS {{skill_profile_by_rome}}, neighbours AS MATERIALIZED (
    SELECT a.code_rome, b.code_rome AS neighbour
    FROM profiles AS a JOIN profiles AS b USING (code_competence)
    GROUP BY ALL
    HAVING count(*) >= 4
), occupations AS (
    SELECT code_rome, count(*) FILTER (offres_manque_candidats) AS n_forte
    FROM offres
    WHERE code_rome <> ''
    GROUP BY ALL
), walks AS (
    SELECT code_rome, 0 AS hops, code_rome AS target
    FROM (FROM occupations WHERE n_forte > 0 ORDER BY n_forte DESC, code_rome LIMIT 5)
    UNION
    SELECT neighbour, hops + 1, target FROM walks JOIN neighbours USING (code_rome)
    WHERE hops < (SELECT count(*) FROM occupations)
)
SELECT code_rome, min(hops) AS hops, first(target ORDER BY hops, target) AS target_rome
FROM occupations LEFT JOIN walks USING (code_rome)
GROUP BY code_rome
