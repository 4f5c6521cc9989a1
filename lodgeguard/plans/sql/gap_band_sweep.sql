-- Hotels flagged and bookings kept and removed for each gap band.
WITH hotel_text AS (
    SELECT try(decode(value)) AS txt
    FROM hotel_messages
    WHERE topic = 'hotels' AND value IS NOT NULL
),
hotel_elements AS (
    SELECT unnest(json_extract('[' || txt || ']', '$[*]')) AS e
    FROM hotel_text
    WHERE txt IS NOT NULL AND json_valid('[' || txt || ']')
),
hotels AS (
    SELECT TRY_CAST(json_extract_string(e, '$.Id') AS BIGINT) AS Id,
           json_extract_string(e, '$.Name') AS Name,
           json_extract_string(e, '$.Country') AS Country,
           json_extract_string(e, '$.City') AS City,
           json_extract_string(e, '$.Address') AS Address,
           TRY_CAST(json_extract_string(e, '$.Latitude') AS DOUBLE) AS Latitude,
           TRY_CAST(json_extract_string(e, '$.Longitude') AS DOUBLE) AS Longitude,
           json_extract_string(e, '$.GeoHash') AS GeoHash
    FROM hotel_elements
    WHERE json_type(e) = 'OBJECT'
      AND regexp_full_match(json_extract_string(e, '$.Id'), '-?[0-9]+')
      AND TRY_CAST(json_extract_string(e, '$.Id') AS BIGINT) IS NOT NULL
),
ordered AS (
    SELECT *, lag(srch_ci) OVER (PARTITION BY hotel_id ORDER BY srch_ci ASC NULLS FIRST, id) AS previous_check_in
    FROM bookings
),
gaps AS (
    SELECT *, CAST(date_diff('day', CASE WHEN regexp_full_match(previous_check_in, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(previous_check_in, '%Y-%m-%d')::DATE END, CASE WHEN regexp_full_match(srch_ci, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(srch_ci, '%Y-%m-%d')::DATE END) AS INT) AS idle_days
    FROM ordered
),
bands AS (
    SELECT lo.v AS min_gap, hi.v AS max_gap
    FROM (VALUES (1), (2), (3), (7)) lo(v), (VALUES (14), (30), (60), (90)) hi(v)
),
band_flags AS (
    SELECT DISTINCT b.min_gap, b.max_gap, g.hotel_id
    FROM bands b JOIN gaps g ON g.idle_days >= b.min_gap AND g.idle_days < b.max_gap
    WHERE g.hotel_id IN (SELECT Id FROM hotels)
)
SELECT CAST(b.min_gap AS INT) AS min_gap, CAST(b.max_gap AS INT) AS max_gap,
       (SELECT count(*) FROM band_flags f WHERE f.min_gap = b.min_gap AND f.max_gap = b.max_gap) AS flagged_hotel_count,
       (SELECT count(*) FROM bookings x WHERE NOT EXISTS (SELECT 1 FROM band_flags f WHERE f.min_gap = b.min_gap AND f.max_gap = b.max_gap AND f.hotel_id = x.hotel_id)) AS kept_booking_count,
       (SELECT count(*) FROM bookings x WHERE EXISTS (SELECT 1 FROM band_flags f WHERE f.min_gap = b.min_gap AND f.max_gap = b.max_gap AND f.hotel_id = x.hotel_id)) AS removed_booking_count
FROM bands b
