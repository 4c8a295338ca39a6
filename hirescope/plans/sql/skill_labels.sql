SELECT code_competence,
    ' ' || trim(regexp_replace(strip_accents(lower(libelle)), '[^a-z0-9]+', ' ', 'g')) || ' '
        AS phrase
FROM competences_referentiel
WHERE trim(phrase) <> ''
