WITH links AS {{skill_links}}, skills AS (
    SELECT code_competence, count(*) AS n_offres, count(*) FILTER (is_hard) AS n_forte
    FROM links
    GROUP BY ALL
)
SELECT code_competence, libelle, categorie, n_offres, n_forte, n_forte / n_offres AS share_forte,
    share_forte / nullif(
        (SELECT count(DISTINCT offre_id) FILTER (is_hard) / count(DISTINCT offre_id) FROM links), 0
    ) AS lift,
    rank() OVER (ORDER BY n_forte DESC) AS place
FROM skills LEFT JOIN competences_referentiel USING (code_competence)
