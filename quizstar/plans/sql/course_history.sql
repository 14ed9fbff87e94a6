-- Reads the history warehouse CTEs of history_warehouse.sql.
SELECT course_id, title, price, effective_date, end_date, is_current
FROM dim_course ORDER BY course_id, effective_date, course_key
