-- Column types and nullability as the source tables declare them; counts from the data.
SELECT * FROM (
SELECT 'category' AS table_name, 1 AS ordinal_position, 'category_id' AS column_name, 'bigint' AS data_type, 'NO' AS is_nullable, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE category_id IS NULL) AS BIGINT) AS null_count FROM category
UNION ALL
SELECT 'category' AS table_name, 2 AS ordinal_position, 'category_name' AS column_name, 'string' AS data_type, 'YES' AS is_nullable, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE category_name IS NULL) AS BIGINT) AS null_count FROM category
UNION ALL
SELECT 'skill' AS table_name, 1 AS ordinal_position, 'skill_id' AS column_name, 'bigint' AS data_type, 'NO' AS is_nullable, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE skill_id IS NULL) AS BIGINT) AS null_count FROM skill
UNION ALL
SELECT 'skill' AS table_name, 2 AS ordinal_position, 'skill_name' AS column_name, 'string' AS data_type, 'YES' AS is_nullable, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE skill_name IS NULL) AS BIGINT) AS null_count FROM skill
UNION ALL
SELECT 'instructor' AS table_name, 1 AS ordinal_position, 'instructor_id' AS column_name, 'bigint' AS data_type, 'NO' AS is_nullable, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE instructor_id IS NULL) AS BIGINT) AS null_count FROM instructor
UNION ALL
SELECT 'instructor' AS table_name, 2 AS ordinal_position, 'name' AS column_name, 'string' AS data_type, 'NO' AS is_nullable, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE name IS NULL) AS BIGINT) AS null_count FROM instructor
UNION ALL
SELECT 'student' AS table_name, 1 AS ordinal_position, 'student_id' AS column_name, 'bigint' AS data_type, 'NO' AS is_nullable, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE student_id IS NULL) AS BIGINT) AS null_count FROM student
UNION ALL
SELECT 'student' AS table_name, 2 AS ordinal_position, 'name' AS column_name, 'string' AS data_type, 'NO' AS is_nullable, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE name IS NULL) AS BIGINT) AS null_count FROM student
UNION ALL
SELECT 'student' AS table_name, 3 AS ordinal_position, 'signup_date' AS column_name, 'date' AS data_type, 'NO' AS is_nullable, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE signup_date IS NULL) AS BIGINT) AS null_count FROM student
UNION ALL
SELECT 'course' AS table_name, 1 AS ordinal_position, 'course_id' AS column_name, 'bigint' AS data_type, 'NO' AS is_nullable, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE course_id IS NULL) AS BIGINT) AS null_count FROM course
UNION ALL
SELECT 'course' AS table_name, 2 AS ordinal_position, 'title' AS column_name, 'string' AS data_type, 'NO' AS is_nullable, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE title IS NULL) AS BIGINT) AS null_count FROM course
UNION ALL
SELECT 'course' AS table_name, 3 AS ordinal_position, 'category_id' AS column_name, 'bigint' AS data_type, 'YES' AS is_nullable, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE category_id IS NULL) AS BIGINT) AS null_count FROM course
UNION ALL
SELECT 'course' AS table_name, 4 AS ordinal_position, 'instructor_id' AS column_name, 'bigint' AS data_type, 'YES' AS is_nullable, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE instructor_id IS NULL) AS BIGINT) AS null_count FROM course
UNION ALL
SELECT 'course' AS table_name, 5 AS ordinal_position, 'price' AS column_name, 'decimal(6,2)' AS data_type, 'NO' AS is_nullable, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE price IS NULL) AS BIGINT) AS null_count FROM course
UNION ALL
SELECT 'course_snapshot' AS table_name, 1 AS ordinal_position, 'snapshot_date' AS column_name, 'date' AS data_type, 'NO' AS is_nullable, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE snapshot_date IS NULL) AS BIGINT) AS null_count FROM course_snapshot
UNION ALL
SELECT 'course_snapshot' AS table_name, 2 AS ordinal_position, 'course_id' AS column_name, 'bigint' AS data_type, 'NO' AS is_nullable, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE course_id IS NULL) AS BIGINT) AS null_count FROM course_snapshot
UNION ALL
SELECT 'course_snapshot' AS table_name, 3 AS ordinal_position, 'title' AS column_name, 'string' AS data_type, 'NO' AS is_nullable, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE title IS NULL) AS BIGINT) AS null_count FROM course_snapshot
UNION ALL
SELECT 'course_snapshot' AS table_name, 4 AS ordinal_position, 'category_id' AS column_name, 'bigint' AS data_type, 'YES' AS is_nullable, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE category_id IS NULL) AS BIGINT) AS null_count FROM course_snapshot
UNION ALL
SELECT 'course_snapshot' AS table_name, 5 AS ordinal_position, 'instructor_id' AS column_name, 'bigint' AS data_type, 'YES' AS is_nullable, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE instructor_id IS NULL) AS BIGINT) AS null_count FROM course_snapshot
UNION ALL
SELECT 'course_snapshot' AS table_name, 6 AS ordinal_position, 'price' AS column_name, 'decimal(6,2)' AS data_type, 'NO' AS is_nullable, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE price IS NULL) AS BIGINT) AS null_count FROM course_snapshot
UNION ALL
SELECT 'course_module' AS table_name, 1 AS ordinal_position, 'module_id' AS column_name, 'bigint' AS data_type, 'NO' AS is_nullable, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE module_id IS NULL) AS BIGINT) AS null_count FROM course_module
UNION ALL
SELECT 'course_module' AS table_name, 2 AS ordinal_position, 'course_id' AS column_name, 'bigint' AS data_type, 'NO' AS is_nullable, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE course_id IS NULL) AS BIGINT) AS null_count FROM course_module
UNION ALL
SELECT 'course_module' AS table_name, 3 AS ordinal_position, 'sequence' AS column_name, 'int' AS data_type, 'YES' AS is_nullable, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE sequence IS NULL) AS BIGINT) AS null_count FROM course_module
UNION ALL
SELECT 'quiz' AS table_name, 1 AS ordinal_position, 'quiz_id' AS column_name, 'bigint' AS data_type, 'NO' AS is_nullable, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE quiz_id IS NULL) AS BIGINT) AS null_count FROM quiz
UNION ALL
SELECT 'quiz' AS table_name, 2 AS ordinal_position, 'module_id' AS column_name, 'bigint' AS data_type, 'YES' AS is_nullable, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE module_id IS NULL) AS BIGINT) AS null_count FROM quiz
UNION ALL
SELECT 'quiz' AS table_name, 3 AS ordinal_position, 'title' AS column_name, 'string' AS data_type, 'YES' AS is_nullable, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE title IS NULL) AS BIGINT) AS null_count FROM quiz
UNION ALL
SELECT 'quiz' AS table_name, 4 AS ordinal_position, 'max_score' AS column_name, 'int' AS data_type, 'YES' AS is_nullable, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE max_score IS NULL) AS BIGINT) AS null_count FROM quiz
UNION ALL
SELECT 'course_skill_tag' AS table_name, 1 AS ordinal_position, 'course_id' AS column_name, 'bigint' AS data_type, 'NO' AS is_nullable, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE course_id IS NULL) AS BIGINT) AS null_count FROM course_skill_tag
UNION ALL
SELECT 'course_skill_tag' AS table_name, 2 AS ordinal_position, 'skill_id' AS column_name, 'bigint' AS data_type, 'NO' AS is_nullable, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE skill_id IS NULL) AS BIGINT) AS null_count FROM course_skill_tag
UNION ALL
SELECT 'enrollment' AS table_name, 1 AS ordinal_position, 'enrollment_id' AS column_name, 'bigint' AS data_type, 'NO' AS is_nullable, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE enrollment_id IS NULL) AS BIGINT) AS null_count FROM enrollment
UNION ALL
SELECT 'enrollment' AS table_name, 2 AS ordinal_position, 'student_id' AS column_name, 'bigint' AS data_type, 'NO' AS is_nullable, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE student_id IS NULL) AS BIGINT) AS null_count FROM enrollment
UNION ALL
SELECT 'enrollment' AS table_name, 3 AS ordinal_position, 'course_id' AS column_name, 'bigint' AS data_type, 'YES' AS is_nullable, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE course_id IS NULL) AS BIGINT) AS null_count FROM enrollment
UNION ALL
SELECT 'enrollment' AS table_name, 4 AS ordinal_position, 'enrolled_at' AS column_name, 'timestamp_ntz' AS data_type, 'NO' AS is_nullable, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE enrolled_at IS NULL) AS BIGINT) AS null_count FROM enrollment
UNION ALL
SELECT 'quiz_attempt' AS table_name, 1 AS ordinal_position, 'attempt_id' AS column_name, 'bigint' AS data_type, 'NO' AS is_nullable, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE attempt_id IS NULL) AS BIGINT) AS null_count FROM quiz_attempt
UNION ALL
SELECT 'quiz_attempt' AS table_name, 2 AS ordinal_position, 'student_id' AS column_name, 'bigint' AS data_type, 'NO' AS is_nullable, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE student_id IS NULL) AS BIGINT) AS null_count FROM quiz_attempt
UNION ALL
SELECT 'quiz_attempt' AS table_name, 3 AS ordinal_position, 'quiz_id' AS column_name, 'bigint' AS data_type, 'NO' AS is_nullable, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE quiz_id IS NULL) AS BIGINT) AS null_count FROM quiz_attempt
UNION ALL
SELECT 'quiz_attempt' AS table_name, 4 AS ordinal_position, 'attempt_date' AS column_name, 'timestamp_ntz' AS data_type, 'YES' AS is_nullable, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE attempt_date IS NULL) AS BIGINT) AS null_count FROM quiz_attempt
UNION ALL
SELECT 'quiz_attempt' AS table_name, 5 AS ordinal_position, 'score' AS column_name, 'int' AS data_type, 'NO' AS is_nullable, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE score IS NULL) AS BIGINT) AS null_count FROM quiz_attempt
UNION ALL
SELECT 'quiz_attempt' AS table_name, 6 AS ordinal_position, 'time_spent_seconds' AS column_name, 'int' AS data_type, 'NO' AS is_nullable, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE time_spent_seconds IS NULL) AS BIGINT) AS null_count FROM quiz_attempt
UNION ALL
SELECT 'quiz_attempt' AS table_name, 7 AS ordinal_position, 'attempt_number' AS column_name, 'int' AS data_type, 'NO' AS is_nullable, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE attempt_number IS NULL) AS BIGINT) AS null_count FROM quiz_attempt
) ORDER BY table_name, ordinal_position
