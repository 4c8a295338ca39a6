WITH entries AS (
    SELECT code_rome, appellation_libelle, count(*) AS weight, list_distinct([
        word FOR word IN regexp_extract_all(strip_accents(lower(appellation_libelle)), '[a-z0-9]+')
        IF word NOT IN ('h', 'f')
    ]) AS words
    FROM offres
    WHERE code_rome <> '' AND appellation_libelle <> ''
    GROUP BY code_rome, appellation_libelle
), closest AS (
    SELECT id, e.code_rome, appellation_libelle,
        len(list_intersect(o.words, e.words)) / nullif(list_unique(o.words || e.words), 0)
            AS similarity
    FROM {{described_offers}} AS o JOIN entries AS e ON list_has_any(o.words, e.words)
    WHERE source = 'lindustrie_recrute' AND similarity >= 0.5
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY similarity DESC, weight DESC, e.code_rome, appellation_libelle
    ) = 1
)
SELECT * FROM (SELECT id FROM board_offres) LEFT JOIN closest USING (id)
