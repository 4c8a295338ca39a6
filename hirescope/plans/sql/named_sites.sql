SELECT *, nullif(array_to_string([
    word FOR word IN regexp_extract_all(strip_accents(lower(denomination)), '[a-z0-9]+')
    IF word NOT IN ('sa', 'sas', 'sasu', 'sarl', 'eurl')
], ' '), '') AS name_key
FROM etablissements
