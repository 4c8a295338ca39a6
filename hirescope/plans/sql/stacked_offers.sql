SELECT * REPLACE ('france_travail' AS source) FROM offres
UNION ALL BY NAME
SELECT * REPLACE ('lindustrie_recrute' AS source) FROM board_offres
