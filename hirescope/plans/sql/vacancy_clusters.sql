WITH RECURSIVE links AS MATERIALIZED {{matching_offers}}, reached AS (
    SELECT source, id, source AS other_source, id AS other_id FROM {{stacked_offers}}
    UNION
    SELECT source, id, source_b, id_b
    FROM reached JOIN links ON source_a = other_source AND id_a = other_id
)
SELECT source, id, min(other_source) AS cluster_source,
    first(other_id ORDER BY other_source, other_id) AS cluster_id, count(*) AS cluster_size
FROM reached
GROUP BY source, id
