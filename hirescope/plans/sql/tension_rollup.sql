WITH placed AS (
    SELECT *, (
        SELECT min(code_parent) FROM {{code_list_scan}}
        WHERE list_name = 'territoires' AND code = code_departement
    ) AS code_region
    FROM offres
), by_level AS (
    SELECT *, unnest(['dept', 'region', 'all', 'dept_sector', 'region_sector', 'sector']) AS level
    FROM placed
)
SELECT level,
    if(level IN ('all', 'sector'), NULL, code_region) AS code_region,
    if(level LIKE 'dept%', code_departement, NULL) AS code_departement,
    if(level LIKE '%sector', secteur_activite, NULL) AS secteur_activite,
    count(*) AS n_offres, count(*) FILTER (offres_manque_candidats) AS n_forte,
    avg(if(offres_manque_candidats, 100, 30)) AS mean_index
FROM by_level
GROUP BY ALL
