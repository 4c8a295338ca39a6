WITH links AS (
    SELECT *, date_trunc('quarter', date_publication)::DATE AS trimestre
    FROM {{skill_links}}
    WHERE date_publication IS NOT NULL
), demand AS (
    SELECT code_competence, trimestre, count(*) AS n_offres, count(*) / (
        SELECT count(DISTINCT offre_id) FROM links AS peer WHERE peer.trimestre = links.trimestre
    ) AS share
    FROM links
    GROUP BY code_competence, trimestre
)
SELECT this.*, CASE WHEN this.trimestre - INTERVAL 3 MONTH IN (SELECT trimestre FROM demand)
    THEN coalesce(earlier.share, 0) END AS share_previous
FROM demand AS this
LEFT JOIN demand AS earlier ON earlier.code_competence = this.code_competence
    AND earlier.trimestre = this.trimestre - INTERVAL 3 MONTH
