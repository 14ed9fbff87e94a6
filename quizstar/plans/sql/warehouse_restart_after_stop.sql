WITH dim_course AS (
    SELECT row_number() OVER (ORDER BY c.course_id) AS course_key, c.course_id, DATE '2000-01-01' AS effective_date
    FROM course c JOIN category cat ON cat.category_id = c.category_id),
fact AS (
    SELECT 1 FROM quiz_attempt qa JOIN quiz q ON q.quiz_id = qa.quiz_id
    JOIN course_module m ON m.module_id = q.module_id JOIN course c ON c.course_id = m.course_id
    JOIN dim_course dc ON dc.course_id = c.course_id AND CAST(qa.attempt_date AS DATE) >= dc.effective_date)
SELECT * FROM (VALUES
    ('dim_student', (SELECT CAST(count(*) AS BIGINT) FROM student)),
    ('dim_instructor', (SELECT CAST(count(*) AS BIGINT) FROM instructor)),
    ('dim_quiz', (SELECT CAST(count(*) AS BIGINT) FROM quiz q JOIN course_module m ON m.module_id = q.module_id)),
    ('dim_date', (SELECT CAST(date_diff('day', min(CAST(attempt_date AS DATE)), max(CAST(attempt_date AS DATE))) + 1 AS BIGINT) FROM quiz_attempt)),
    ('dim_course', (SELECT CAST(count(*) AS BIGINT) FROM dim_course)),
    ('fact_quiz_attempt', (SELECT CAST(count(*) AS BIGINT) FROM fact))
) v(table_name, row_count)
