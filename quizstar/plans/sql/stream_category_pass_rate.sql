-- Reads the history warehouse CTEs of history_warehouse.sql.
SELECT dc.category, CAST(count(*) AS BIGINT) AS total_attempts, CAST(sum(f.pass_flag) AS BIGINT) AS passed_attempts
FROM fact_quiz_attempt f JOIN dim_course dc ON dc.course_key = f.course_key
GROUP BY dc.category ORDER BY dc.category
