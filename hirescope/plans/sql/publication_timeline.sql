SELECT date_publication, count(*) AS nb_offres
FROM board_offres
WHERE date_publication IS NOT NULL
GROUP BY ALL
ORDER BY date_publication
