-- Reads the history warehouse CTEs of history_warehouse.sql.
SELECT CAST(date_trunc('week', strptime(CAST(date_key AS VARCHAR), '%Y%m%d')) AS DATE) AS week_start,
       CAST(count(DISTINCT student_key) AS BIGINT) AS active_students, CAST(count(*) AS BIGINT) AS attempts
FROM fact_quiz_attempt GROUP BY 1 ORDER BY 1
