WITH sightings AS (
    SELECT DISTINCT id, fetched_at, seq,
        struct_pack(titre, type_contrat, code_departement, nombre_postes, offres_manque_candidats)
            AS tracked
    FROM offer_deliveries
), compared AS (
    SELECT *, tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY id ORDER BY fetched_at, seq)
        AS opens
    FROM sightings
), numbered AS (
    SELECT *, (count(*) FILTER (opens) OVER (PARTITION BY id ORDER BY fetched_at, seq))::INT
        AS version
    FROM compared
), versions AS (
    SELECT id, version, tracked, min(fetched_at) AS valid_from, count(*) AS n_sightings
    FROM numbered
    GROUP BY ALL
)
SELECT id, version, tracked.*, valid_from,
    lead(valid_from) OVER (PARTITION BY id ORDER BY version) AS valid_to, n_sightings
FROM versions
