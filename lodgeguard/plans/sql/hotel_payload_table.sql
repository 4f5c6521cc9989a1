-- Hotel rows decoded from every hotel payload.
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
)
SELECT * FROM hotels
