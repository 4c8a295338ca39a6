WITH worded AS (
    SELECT id, regexp_replace(
        regexp_replace(lower(salaire_libelle), '[\s\p{Z}\x0b\x1c-\x1f\x85]+', ' ', 'g'),
        'sur \d+ mois', '', 'g'
    ) AS wording
    FROM board_offres
), read AS (
    SELECT id,
        -- Every run of digits is closed with a mark, so that a group of exactly three can be told.
        regexp_extract_all(
            regexp_replace(wording, '\d+', '\0¦', 'g'), '\d+¦( \d{3}¦)*([.,]\d+¦)?( ?k)?'
        )[:2] AS amounts,
        CASE
            WHEN coalesce(len(amounts), 0) = 0 THEN NULL
            WHEN regexp_matches(wording, 'heure|horaire') THEN 'hour'
            WHEN regexp_matches(wording, 'mois|mensuel') THEN 'month'
            ELSE 'year'
        END AS periode
    FROM worded
), yearly AS (
    SELECT *, [
        translate(amount, ', ¦k', '.')::DOUBLE * if(contains(amounts::VARCHAR, 'k'), 1000, 1)
            * CASE periode WHEN 'hour' THEN 1820 WHEN 'month' THEN 12 ELSE 1 END
        FOR amount IN amounts
    ] AS pay
    FROM read
)
SELECT id, periode, list_min(pay) AS salaire_min, list_max(pay) AS salaire_max FROM yearly
