-- The unified offers with the values that they are compared by.
SELECT *,
    trim(regexp_replace(strip_accents(lower(nom_acheteur)), '[^a-z0-9]+', ' ', 'g')) AS employer,
    nullif(array_to_string([
        word FOR word IN split(employer, ' ') IF word NOT IN ('sa', 'sas', 'sasu', 'sarl', 'eurl')
    ], ' '), '') AS name_key,
    list_distinct([
        word FOR word IN regexp_extract_all(strip_accents(lower(titre)), '[a-z0-9]+')
        IF word NOT IN ('h', 'f')
    ]) AS words
FROM {{offers_unified}}
