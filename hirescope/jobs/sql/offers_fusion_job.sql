WITH copies AS {{cross_source_duplicates}}
SELECT o.source, o.id, titre, nom_acheteur, code_departement, type_contrat,
    coalesce(nullif(o.code_rome, ''), job_name.code_rome) AS code_rome, siren,
    coalesce(nullif(o.code_naf, ''), company.code_naf) AS code_naf,
    offres_manque_candidats, date_publication,
    (SELECT count(*) FROM copies WHERE api_id = o.id AND o.source = 'france_travail')
        AS n_board_copies
FROM {{offers_unified}} AS o
JOIN {{employer_siren_match}} AS company USING (source, id)
LEFT JOIN {{rome_match_by_title}} AS job_name
    ON job_name.id = o.id AND o.source = 'lindustrie_recrute'
WHERE o.source = 'france_travail' OR o.id NOT IN (SELECT board_id FROM copies)
