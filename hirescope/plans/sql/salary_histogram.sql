WITH figures AS (
    SELECT type_contrat_libelle,
        try_cast(regexp_extract(salaire_libelle, '\d+') AS BIGINT)::HUGEINT AS figure
    FROM board_offres
), binned AS (
    SELECT *, min(figure) OVER () AS low, max(figure) OVER () - low AS span,
        if(span = 0, 1, least(1 + 10 * (figure - low) // span, 10))::INT AS bin
    FROM figures
    WHERE figure IS NOT NULL
)
SELECT type_contrat_libelle, bin, low + (bin - 1) * span / 10 AS bin_low,
    low + bin * span / 10 AS bin_high, count(*) AS nb_offres
FROM binned
GROUP BY ALL
