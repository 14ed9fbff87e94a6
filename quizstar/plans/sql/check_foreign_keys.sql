-- Reads the history warehouse CTEs of history_warehouse.sql.
SELECT 'fact_quiz_attempt' AS table_name, c AS check_name, CAST(v AS BIGINT) AS violations FROM (
 SELECT 'fk_dim_student' AS c, count(*) FILTER (WHERE student_key IS NULL OR student_key NOT IN (SELECT student_key FROM dim_student)) AS v FROM fact_quiz_attempt UNION ALL
 SELECT 'fk_dim_course', count(*) FILTER (WHERE course_key IS NULL OR course_key NOT IN (SELECT course_key FROM dim_course)) FROM fact_quiz_attempt UNION ALL
 SELECT 'fk_dim_instructor', count(*) FILTER (WHERE instructor_key IS NULL OR instructor_key NOT IN (SELECT instructor_key FROM dim_instructor)) FROM fact_quiz_attempt UNION ALL
 SELECT 'fk_dim_quiz', count(*) FILTER (WHERE quiz_key IS NULL OR quiz_key NOT IN (SELECT quiz_key FROM dim_quiz)) FROM fact_quiz_attempt UNION ALL
 SELECT 'fk_dim_date', count(*) FILTER (WHERE date_key IS NULL OR date_key NOT IN (SELECT date_key FROM dim_date)) FROM fact_quiz_attempt)
