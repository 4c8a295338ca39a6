SELECT code_rome, if(offres_manque_candidats, 'forte', 'moderee') AS tension_segment,
    count(*) AS n_offres, avg(last_day - first_day + 1) AS mean_days,
    median(last_day - first_day + 1) AS median_days,
    count(*) FILTER (latest_day - last_day <= 7) AS n_still_open
FROM (SELECT *, max(last_day) OVER () AS latest_day FROM {{offer_lifespans}})
GROUP BY ALL
