SELECT id, secteur_activite, secteur_libelle, code_naf, titre, code_rome, code_departement,
    date_publication
FROM offres
WHERE secteur_activite IN (SELECT range::VARCHAR FROM range(10, 34))
