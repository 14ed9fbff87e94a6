WITH bounds AS (SELECT min(snapshot_date) AS first_date, max(snapshot_date) AS last_date FROM course_snapshot),
early AS (
    SELECT DISTINCT s.course_id, s.title, c.category_name AS category, s.price
    FROM course_snapshot s JOIN category c ON c.category_id = s.category_id, bounds b
    WHERE s.snapshot_date = b.first_date
),
today AS (
    SELECT s.course_id, s.title, c.category_name AS category, s.price
    FROM course s JOIN category c ON c.category_id = s.category_id
),
moves AS (
    SELECT t.course_id, e.course_id IS NULL AS is_new,
           coalesce(t.price <> e.price OR t.title <> e.title OR t.category <> e.category, false) AS changed
    FROM today t LEFT JOIN early e ON e.course_id = t.course_id
),
versions AS (
    SELECT e.course_id, DATE '2000-01-01' AS effective_date,
           CASE WHEN m.changed THEN CAST(b.last_date - INTERVAL 1 DAY AS DATE) END AS end_date
    FROM early e LEFT JOIN moves m ON m.course_id = e.course_id, bounds b
    UNION ALL
    SELECT m.course_id, CASE WHEN m.is_new THEN DATE '2000-01-01' ELSE b.last_date END, NULL
    FROM moves m, bounds b WHERE m.is_new OR m.changed
),
-- From 2000 on, a course in the dimension has one version on each day.
fact AS (
    SELECT 1 FROM quiz_attempt
    WHERE attempt_date >= DATE '2000-01-01' AND quiz_id IN (
        SELECT quiz_id FROM quiz WHERE module_id IN (
            SELECT module_id FROM course_module
            WHERE course_id IN (SELECT course_id FROM course INTERSECT SELECT course_id FROM versions)))
)
SELECT * FROM (VALUES
    ('dim_student', (SELECT CAST(count(*) AS BIGINT) FROM student)),
    ('dim_instructor', (SELECT CAST(count(*) AS BIGINT) FROM instructor)),
    ('dim_quiz', (SELECT CAST(count(*) AS BIGINT) FROM quiz q JOIN course_module m ON m.module_id = q.module_id)),
    ('dim_date', (SELECT CAST(date_diff('day', min(CAST(attempt_date AS DATE)), max(CAST(attempt_date AS DATE))) + 1 AS BIGINT) FROM quiz_attempt)),
    ('dim_course', (SELECT CAST(count(*) AS BIGINT) FROM versions)),
    ('fact_quiz_attempt', (SELECT CAST(count(*) AS BIGINT) FROM fact))
) v(table_name, row_count)
