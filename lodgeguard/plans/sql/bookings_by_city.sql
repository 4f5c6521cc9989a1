-- Valid enriched rows per hotel Country and City.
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
enriched AS (
    SELECT g.*, h.Name, h.Country, h.City, h.Address, h.Latitude, h.Longitude, h.GeoHash
    FROM gaps g JOIN hotels h ON g.hotel_id = h.Id
),
flagged AS (
    SELECT DISTINCT hotel_id FROM gaps
    WHERE idle_days >= 2 AND idle_days < 30 AND hotel_id IN (SELECT Id FROM hotels)
),
valid_enriched AS (
    SELECT * FROM enriched e WHERE NOT EXISTS (SELECT 1 FROM flagged f WHERE f.hotel_id = e.hotel_id)
)
SELECT Country, City, count(*) AS booking_count FROM valid_enriched GROUP BY Country, City
