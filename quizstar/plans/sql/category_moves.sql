-- Reads the history warehouse CTEs of history_warehouse.sql.
, v AS (SELECT course_id, effective_date, category,
               lag(category) OVER (PARTITION BY course_id ORDER BY effective_date, course_key) AS old_category,
               lag(course_key) OVER (PARTITION BY course_id ORDER BY effective_date, course_key) AS prev_key FROM dim_course)
SELECT course_id, effective_date AS change_date, old_category, category AS new_category
FROM v WHERE prev_key IS NOT NULL AND category IS DISTINCT FROM old_category ORDER BY 1, 2
