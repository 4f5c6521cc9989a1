-- Bookings with missing, malformed or inconsistent date text, one row per problem.
WITH checked AS (
    SELECT id, srch_ci, srch_co, CASE WHEN regexp_full_match(srch_ci, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(srch_ci, '%Y-%m-%d')::DATE END AS ci_date, CASE WHEN regexp_full_match(srch_co, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(srch_co, '%Y-%m-%d')::DATE END AS co_date FROM bookings
)
SELECT id, srch_ci, srch_co, 'check_in_missing' AS problem FROM checked WHERE srch_ci IS NULL
UNION ALL SELECT id, srch_ci, srch_co, 'check_in_not_date' FROM checked WHERE srch_ci IS NOT NULL AND ci_date IS NULL
UNION ALL SELECT id, srch_ci, srch_co, 'check_in_unpadded' FROM checked WHERE ci_date IS NOT NULL AND length(srch_ci) <> 10
UNION ALL SELECT id, srch_ci, srch_co, 'check_out_missing' FROM checked WHERE srch_co IS NULL
UNION ALL SELECT id, srch_ci, srch_co, 'check_out_not_date' FROM checked WHERE srch_co IS NOT NULL AND co_date IS NULL
UNION ALL SELECT id, srch_ci, srch_co, 'check_out_before_check_in' FROM checked WHERE ci_date IS NOT NULL AND co_date IS NOT NULL AND co_date < ci_date
