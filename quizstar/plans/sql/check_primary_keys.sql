-- Reads the history warehouse CTEs of history_warehouse.sql.
, k AS (SELECT 'dim_student' AS t, student_key AS key FROM dim_student UNION ALL
        SELECT 'dim_instructor', instructor_key FROM dim_instructor UNION ALL
        SELECT 'dim_quiz', quiz_key FROM dim_quiz UNION ALL
        SELECT 'dim_course', course_key FROM dim_course UNION ALL
        SELECT 'dim_date', date_key FROM dim_date UNION ALL
        SELECT 'fact_quiz_attempt', attempt_key FROM fact_quiz_attempt),
names AS (SELECT * FROM (VALUES ('dim_student'), ('dim_instructor'), ('dim_quiz'), ('dim_course'), ('dim_date'), ('fact_quiz_attempt')) v(t))
SELECT names.t AS table_name, 'primary_key' AS check_name,
       CAST(coalesce((SELECT count(*) FILTER (WHERE key IS NULL) + count(key) - count(DISTINCT key) FROM k WHERE k.t = names.t), 0) AS BIGINT) AS violations
FROM names ORDER BY 1
