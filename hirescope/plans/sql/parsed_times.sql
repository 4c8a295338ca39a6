-- The rows of the enclosing statement's texts, with the day and UTC instant that each has written.
SELECT *, try_cast(concat_ws('-', p.y, p.mo, p.d) AS DATE) AS written_day,
    written_day::TIMESTAMP
        + to_seconds(('0' || p.h)::INT * 3600 + ('0' || p.mi)::INT * 60 + ('0' || p.s)::INT)
        + to_microseconds(rpad(p.fraction, 6, '0')::INT)
        - to_minutes((p.sign || '0' || p.east_h)::INT * 60 + (p.sign || '0' || p.east_mi)::INT)
        AS instant
FROM (
    SELECT *, regexp_extract(
        written,
        '^(\d{4})-?(\d\d)-?(\d\d)(?:[T ]([01]\d|2[0-3]):?([0-5]\d)(?::?([0-5]\d)(?:[.,](\d+))?)?'
            || '(?:Z|([+-])(\d\d):?(\d\d)?)?)?$',
        ['y', 'mo', 'd', 'h', 'mi', 's', 'fraction', 'sign', 'east_h', 'east_mi']
    ) AS p
    FROM texts
)
