SELECT qualification_libelle, experience_libelle, count(*) AS nb_offres
FROM board_offres
WHERE qualification_libelle IS NOT NULL AND experience_libelle IS NOT NULL
GROUP BY ALL
