-- Reads the history warehouse CTEs of history_warehouse.sql.
SELECT * FROM dim_course ORDER BY course_key
