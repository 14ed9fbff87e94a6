WITH u AS (SELECT DISTINCT ON (attempt_id) * FROM quiz_attempt),
a AS (SELECT u.student_id, m.course_id FROM u JOIN quiz q ON q.quiz_id = u.quiz_id JOIN course_module m ON m.module_id = q.module_id
      WHERE m.course_id IN (SELECT course_id FROM course)),
e AS (SELECT DISTINCT student_id, course_id FROM enrollment WHERE course_id IS NOT NULL)
SELECT a.course_id, CAST(count(*) AS BIGINT) AS attempts, CAST(count(*) FILTER (WHERE e.student_id IS NULL) AS BIGINT) AS unenrolled_attempts
FROM a LEFT JOIN e ON e.student_id = a.student_id AND e.course_id = a.course_id GROUP BY 1 ORDER BY 1
