SELECT jour, code_departement, count(*) AS n_open, count(*) FILTER (jour = first_day) AS n_opened,
    count(*) FILTER (jour = last_day) AS n_closed
FROM (
    SELECT *, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS jour
    FROM {{offer_lifespans}}
)
GROUP BY ALL
