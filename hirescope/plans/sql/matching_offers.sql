WITH offers AS {{described_offers}}
SELECT a.source AS source_a, a.id AS id_a, b.source AS source_b, b.id AS id_b,
    len(list_intersect(a.words, b.words)) / nullif(list_unique(a.words || b.words), 0)
        AS similarity,
    abs(a.date_publication - b.date_publication)::INT AS days_apart
FROM offers AS a JOIN offers AS b USING (code_departement, employer)
WHERE employer <> '' AND days_apart <= 14 AND similarity >= 0.6
