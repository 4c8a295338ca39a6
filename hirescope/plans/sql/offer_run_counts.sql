WITH checked AS {{offer_validate}}, first_runs AS (
    SELECT min(run_id) AS run_id FROM checked ANTI JOIN offres USING (id) WHERE valid GROUP BY id
)
SELECT runs.run_id, count(valid) AS n_raw, count(*) FILTER (valid) AS n_valid,
    count(*) FILTER (NOT valid) AS n_rejected, count(DISTINCT id) FILTER (valid) AS n_ids,
    (SELECT count(*) FROM first_runs WHERE first_runs.run_id = runs.run_id) AS n_new,
    (SELECT count(*) FROM first_runs WHERE first_runs.run_id <= runs.run_id)
        + (SELECT count(*) FROM offres) AS n_stored
FROM (SELECT DISTINCT run_id FROM offer_pages) AS runs LEFT JOIN checked USING (run_id)
GROUP BY runs.run_id
