-- Hotel messages that yield no hotel row, with the reason.
WITH decoded AS (
    SELECT partition, "offset", value, try(decode(value)) AS txt FROM hotel_messages WHERE topic = 'hotels'
),
classified AS (
    SELECT partition, "offset", value, txt,
           txt IS NOT NULL AND json_valid('[' || txt || ']') AS parses
    FROM decoded
),
element_counts AS (
    SELECT partition, "offset",
           json_array_length('[' || txt || ']') AS elements,
           (SELECT count(*) FROM (SELECT unnest(json_extract('[' || txt || ']', '$[*]')) AS e) x
            WHERE json_type(e) = 'OBJECT'
              AND regexp_full_match(json_extract_string(e, '$.Id'), '-?[0-9]+')
              AND TRY_CAST(json_extract_string(e, '$.Id') AS BIGINT) IS NOT NULL) AS hotels
    FROM classified WHERE parses
)
SELECT partition, "offset", 'tombstone' AS reason FROM classified WHERE value IS NULL
UNION ALL SELECT partition, "offset", 'unparseable' FROM classified WHERE value IS NOT NULL AND NOT parses
UNION ALL SELECT partition, "offset", 'empty' FROM element_counts WHERE elements = 0
UNION ALL SELECT partition, "offset", 'no_id' FROM element_counts WHERE elements > 0 AND hotels = 0
