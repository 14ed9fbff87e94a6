-- Reads the history warehouse CTEs of history_warehouse.sql.
SELECT 'dim_student' AS table_name, 'not_null:student_key' AS check_name, CAST(count(*) FILTER (WHERE student_key IS NULL) AS BIGINT) AS violations FROM dim_student
UNION ALL
SELECT 'dim_student' AS table_name, 'not_null:student_id' AS check_name, CAST(count(*) FILTER (WHERE student_id IS NULL) AS BIGINT) AS violations FROM dim_student
UNION ALL
SELECT 'dim_student' AS table_name, 'not_null:name' AS check_name, CAST(count(*) FILTER (WHERE name IS NULL) AS BIGINT) AS violations FROM dim_student
UNION ALL
SELECT 'dim_student' AS table_name, 'not_null:signup_cohort' AS check_name, CAST(count(*) FILTER (WHERE signup_cohort IS NULL) AS BIGINT) AS violations FROM dim_student
UNION ALL
SELECT 'dim_student', 'max_length:name', CAST(count(*) FILTER (WHERE length(name) > 100) AS BIGINT) FROM dim_student
UNION ALL
SELECT 'dim_student', 'max_length:signup_cohort', CAST(count(*) FILTER (WHERE length(signup_cohort) > 7) AS BIGINT) FROM dim_student
UNION ALL
SELECT 'dim_instructor' AS table_name, 'not_null:instructor_key' AS check_name, CAST(count(*) FILTER (WHERE instructor_key IS NULL) AS BIGINT) AS violations FROM dim_instructor
UNION ALL
SELECT 'dim_instructor' AS table_name, 'not_null:instructor_id' AS check_name, CAST(count(*) FILTER (WHERE instructor_id IS NULL) AS BIGINT) AS violations FROM dim_instructor
UNION ALL
SELECT 'dim_instructor' AS table_name, 'not_null:name' AS check_name, CAST(count(*) FILTER (WHERE name IS NULL) AS BIGINT) AS violations FROM dim_instructor
UNION ALL
SELECT 'dim_instructor', 'max_length:name', CAST(count(*) FILTER (WHERE length(name) > 100) AS BIGINT) FROM dim_instructor
UNION ALL
SELECT 'dim_quiz' AS table_name, 'not_null:quiz_key' AS check_name, CAST(count(*) FILTER (WHERE quiz_key IS NULL) AS BIGINT) AS violations FROM dim_quiz
UNION ALL
SELECT 'dim_quiz' AS table_name, 'not_null:quiz_id' AS check_name, CAST(count(*) FILTER (WHERE quiz_id IS NULL) AS BIGINT) AS violations FROM dim_quiz
UNION ALL
SELECT 'dim_quiz' AS table_name, 'not_null:quiz_title' AS check_name, CAST(count(*) FILTER (WHERE quiz_title IS NULL) AS BIGINT) AS violations FROM dim_quiz
UNION ALL
SELECT 'dim_quiz' AS table_name, 'not_null:max_score' AS check_name, CAST(count(*) FILTER (WHERE max_score IS NULL) AS BIGINT) AS violations FROM dim_quiz
UNION ALL
SELECT 'dim_quiz', 'max_length:quiz_title', CAST(count(*) FILTER (WHERE length(quiz_title) > 200) AS BIGINT) FROM dim_quiz
UNION ALL
SELECT 'dim_date' AS table_name, 'not_null:date_key' AS check_name, CAST(count(*) FILTER (WHERE date_key IS NULL) AS BIGINT) AS violations FROM dim_date
UNION ALL
SELECT 'dim_date' AS table_name, 'not_null:full_date' AS check_name, CAST(count(*) FILTER (WHERE full_date IS NULL) AS BIGINT) AS violations FROM dim_date
UNION ALL
SELECT 'dim_date' AS table_name, 'not_null:day' AS check_name, CAST(count(*) FILTER (WHERE day IS NULL) AS BIGINT) AS violations FROM dim_date
UNION ALL
SELECT 'dim_date' AS table_name, 'not_null:month' AS check_name, CAST(count(*) FILTER (WHERE month IS NULL) AS BIGINT) AS violations FROM dim_date
UNION ALL
SELECT 'dim_date' AS table_name, 'not_null:quarter' AS check_name, CAST(count(*) FILTER (WHERE quarter IS NULL) AS BIGINT) AS violations FROM dim_date
UNION ALL
SELECT 'dim_date' AS table_name, 'not_null:year' AS check_name, CAST(count(*) FILTER (WHERE year IS NULL) AS BIGINT) AS violations FROM dim_date
UNION ALL
SELECT 'dim_course' AS table_name, 'not_null:course_key' AS check_name, CAST(count(*) FILTER (WHERE course_key IS NULL) AS BIGINT) AS violations FROM dim_course
UNION ALL
SELECT 'dim_course' AS table_name, 'not_null:course_id' AS check_name, CAST(count(*) FILTER (WHERE course_id IS NULL) AS BIGINT) AS violations FROM dim_course
UNION ALL
SELECT 'dim_course' AS table_name, 'not_null:title' AS check_name, CAST(count(*) FILTER (WHERE title IS NULL) AS BIGINT) AS violations FROM dim_course
UNION ALL
SELECT 'dim_course' AS table_name, 'not_null:price' AS check_name, CAST(count(*) FILTER (WHERE price IS NULL) AS BIGINT) AS violations FROM dim_course
UNION ALL
SELECT 'dim_course' AS table_name, 'not_null:effective_date' AS check_name, CAST(count(*) FILTER (WHERE effective_date IS NULL) AS BIGINT) AS violations FROM dim_course
UNION ALL
SELECT 'dim_course' AS table_name, 'not_null:is_current' AS check_name, CAST(count(*) FILTER (WHERE is_current IS NULL) AS BIGINT) AS violations FROM dim_course
UNION ALL
SELECT 'dim_course', 'max_length:title', CAST(count(*) FILTER (WHERE length(title) > 200) AS BIGINT) FROM dim_course
UNION ALL
SELECT 'dim_course', 'max_length:category', CAST(count(*) FILTER (WHERE length(category) > 100) AS BIGINT) FROM dim_course
UNION ALL
SELECT 'dim_course', 'price_range', CAST(count(*) FILTER (WHERE price IS NOT NULL AND (abs(price) >= 10000 OR price <> round(price, 2))) AS BIGINT) FROM dim_course
UNION ALL
SELECT 'fact_quiz_attempt' AS table_name, 'not_null:attempt_key' AS check_name, CAST(count(*) FILTER (WHERE attempt_key IS NULL) AS BIGINT) AS violations FROM fact_quiz_attempt
UNION ALL
SELECT 'fact_quiz_attempt' AS table_name, 'not_null:student_key' AS check_name, CAST(count(*) FILTER (WHERE student_key IS NULL) AS BIGINT) AS violations FROM fact_quiz_attempt
UNION ALL
SELECT 'fact_quiz_attempt' AS table_name, 'not_null:course_key' AS check_name, CAST(count(*) FILTER (WHERE course_key IS NULL) AS BIGINT) AS violations FROM fact_quiz_attempt
UNION ALL
SELECT 'fact_quiz_attempt' AS table_name, 'not_null:instructor_key' AS check_name, CAST(count(*) FILTER (WHERE instructor_key IS NULL) AS BIGINT) AS violations FROM fact_quiz_attempt
UNION ALL
SELECT 'fact_quiz_attempt' AS table_name, 'not_null:quiz_key' AS check_name, CAST(count(*) FILTER (WHERE quiz_key IS NULL) AS BIGINT) AS violations FROM fact_quiz_attempt
UNION ALL
SELECT 'fact_quiz_attempt' AS table_name, 'not_null:date_key' AS check_name, CAST(count(*) FILTER (WHERE date_key IS NULL) AS BIGINT) AS violations FROM fact_quiz_attempt
UNION ALL
SELECT 'fact_quiz_attempt' AS table_name, 'not_null:score' AS check_name, CAST(count(*) FILTER (WHERE score IS NULL) AS BIGINT) AS violations FROM fact_quiz_attempt
UNION ALL
SELECT 'fact_quiz_attempt' AS table_name, 'not_null:max_score' AS check_name, CAST(count(*) FILTER (WHERE max_score IS NULL) AS BIGINT) AS violations FROM fact_quiz_attempt
UNION ALL
SELECT 'fact_quiz_attempt' AS table_name, 'not_null:time_spent_seconds' AS check_name, CAST(count(*) FILTER (WHERE time_spent_seconds IS NULL) AS BIGINT) AS violations FROM fact_quiz_attempt
UNION ALL
SELECT 'fact_quiz_attempt' AS table_name, 'not_null:attempt_number' AS check_name, CAST(count(*) FILTER (WHERE attempt_number IS NULL) AS BIGINT) AS violations FROM fact_quiz_attempt
UNION ALL
SELECT 'fact_quiz_attempt' AS table_name, 'not_null:pass_flag' AS check_name, CAST(count(*) FILTER (WHERE pass_flag IS NULL) AS BIGINT) AS violations FROM fact_quiz_attempt
