WITH used AS (
    SELECT id, appellation_libelle, code_rome,
        trim(regexp_replace(strip_accents(lower(appellation_libelle)), '[^a-z0-9]+', ' ', 'g'))
            AS job_name
    FROM offres
    WHERE job_name <> '' AND code_rome <> ''
), usual AS (
    SELECT job_name, code_rome AS expected_rome, count(*) AS n_expected,
        sum(count(*)) OVER (PARTITION BY job_name)::BIGINT AS n_name
    FROM used
    GROUP BY job_name, code_rome
)
SELECT id, appellation_libelle, code_rome, expected_rome, n_name, n_expected
FROM used JOIN usual USING (job_name)
WHERE 2 * n_expected > n_name AND code_rome <> expected_rome
