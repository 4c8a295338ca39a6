-- Without date_extraction, which is the time of the run.
SELECT id, source, titre, description, code_rome, rome_libelle, code_naf, secteur_activite,
    secteur_libelle, nom_acheteur, type_contrat AS type_contract, type_contrat_libelle,
    experience_exige, code_departement, offres_manque_candidats, date_creation AS date_parution
FROM offres
WHERE source IS NOT NULL AND titre IS NOT NULL
