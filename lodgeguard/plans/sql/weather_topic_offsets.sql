-- Per partition offset range, message count, time range and tombstones of the weather topic.
WITH weather AS (SELECT * FROM weather_messages WHERE topic = 'weather')
SELECT partition, count(*) AS message_count, min("offset") AS min_offset, max("offset") AS max_offset,
       min(timestamp) AS min_timestamp, max(timestamp) AS max_timestamp,
       count(*) FILTER (WHERE value IS NULL) AS tombstone_count
FROM weather GROUP BY partition
