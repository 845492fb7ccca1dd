-- Every date text of the inputs that is an instant, with that instant.
WITH texts AS (
    SELECT published_date AS date_text FROM raw_layer
    UNION SELECT published_date FROM feed_records
    UNION SELECT mark_text FROM load_documents
), parts AS (
    SELECT date_text, unnest(regexp_extract(date_text,
        '^(\d{4}-\d\d-\d\d)(?:[T ](\d\d):([0-5]\d)(?::([0-5]\d)(?:\.(\d{1,6}))?)?(?:Z|([+-])(\d\d):([0-5]\d))?)?$',
        ['day', 'h', 'm', 's', 'fraction', 'sign', 'zone_h', 'zone_m']))
    FROM texts
), numbers AS (
    SELECT date_text, try_cast(day AS DATE) AS on_day, rpad(coalesce(fraction, ''), 6, '0')::INT AS micros, sign,
        concat('0', h)::INT * 3600 + concat('0', m)::INT * 60 + concat('0', s)::INT AS clock,
        concat('0', zone_h)::INT * 3600 + concat('0', zone_m)::INT * 60 AS shift
    FROM parts
)
SELECT date_text,
    (on_day + to_seconds(clock + CASE sign WHEN '-' THEN shift ELSE -shift END) + to_microseconds(micros))
        AT TIME ZONE 'UTC' AS instant
FROM numbers
WHERE on_day >= DATE '0001-01-01' AND clock < 86400 AND shift <= 18 * 3600
