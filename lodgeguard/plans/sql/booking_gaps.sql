-- Every booking with the previous check-in at its hotel and the idle days since it.
WITH ordered AS (
    SELECT *, lag(srch_ci) OVER (PARTITION BY hotel_id ORDER BY srch_ci ASC NULLS FIRST, id) AS previous_check_in
    FROM bookings
),
gaps AS (
    SELECT *, CAST(date_diff('day', CASE WHEN regexp_full_match(previous_check_in, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(previous_check_in, '%Y-%m-%d')::DATE END, CASE WHEN regexp_full_match(srch_ci, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(srch_ci, '%Y-%m-%d')::DATE END) AS INT) AS idle_days
    FROM ordered
)
SELECT * FROM gaps
