WITH RECURSIVE offers AS (FROM {{described_offers}} WHERE name_key IS NOT NULL), spellings AS (
    SELECT name_key, count(*) AS n_offres FROM offers GROUP BY name_key
), placed AS (
    SELECT DISTINCT name_key, code_departement FROM offers WHERE len(name_key) >= 8
), links AS MATERIALIZED (
    SELECT a.name_key AS other, b.name_key AS further
    FROM placed AS a JOIN placed AS b USING (code_departement)
    WHERE levenshtein(a.name_key, b.name_key) <= 2
), reached AS (
    SELECT name_key, n_offres, name_key AS other FROM spellings
    UNION
    SELECT name_key, n_offres, further FROM reached JOIN links USING (other)
)
SELECT reached.name_key, reached.n_offres,
    first(other ORDER BY spellings.n_offres DESC, other) AS canonical_key, count(*) AS n_names
FROM reached JOIN spellings ON spellings.name_key = other
GROUP BY reached.name_key, reached.n_offres
