SELECT type_contrat_libelle, count(*) AS nb_offres, count(*) / sum(count(*)) OVER () AS share
FROM board_offres
GROUP BY type_contrat_libelle
