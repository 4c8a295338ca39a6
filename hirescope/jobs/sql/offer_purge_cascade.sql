SELECT * FROM competences_extraites
WHERE offre_id IN (
    SELECT id FROM offres
    WHERE (coalesce(date_modification, date_creation) < TIMESTAMP '2025-04-01') IS NOT TRUE
)
