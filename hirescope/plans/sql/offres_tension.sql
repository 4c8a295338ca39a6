SELECT id, titre, code_rome, code_naf, secteur_activite, secteur_libelle, offres_manque_candidats,
    date_creation AS date_parution,
    if(offres_manque_candidats, 100, 30) AS tension_index,
    if(offres_manque_candidats, 'forte', 'moderee') AS tension_segment
FROM offres
