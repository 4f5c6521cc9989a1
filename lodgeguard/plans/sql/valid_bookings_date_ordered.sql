-- Validated bookings with check-ins ordered by calendar date, not text.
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
dated AS (
    SELECT *, CASE WHEN regexp_full_match(srch_ci, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(srch_ci, '%Y-%m-%d')::DATE END AS ci_date FROM bookings
),
gaps AS (
    SELECT *, CAST(date_diff('day', lag(ci_date) OVER (PARTITION BY hotel_id ORDER BY ci_date ASC NULLS FIRST, srch_ci ASC NULLS FIRST, id), ci_date) AS INT) AS idle_days
    FROM dated
),
flagged AS (
    SELECT DISTINCT hotel_id FROM gaps
    WHERE idle_days >= 2 AND idle_days < 30 AND hotel_id IN (SELECT Id FROM hotels)
),
valid AS (
    SELECT b.*, CAST(year(CASE WHEN regexp_full_match(b.srch_ci, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(b.srch_ci, '%Y-%m-%d')::DATE END) AS INT) AS check_in_year
    FROM bookings b WHERE NOT EXISTS (SELECT 1 FROM flagged f WHERE f.hotel_id = b.hotel_id)
)
SELECT * FROM valid
