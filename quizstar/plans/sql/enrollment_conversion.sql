WITH e AS (SELECT DISTINCT student_id, course_id FROM enrollment WHERE course_id IS NOT NULL),
a AS (SELECT DISTINCT qa.student_id, m.course_id FROM quiz_attempt qa JOIN quiz q ON q.quiz_id = qa.quiz_id
      JOIN course_module m ON m.module_id = q.module_id),
per AS (SELECT e.course_id, count(*) AS n, count(a.student_id) AS k FROM e LEFT JOIN a ON a.student_id = e.student_id AND a.course_id = e.course_id GROUP BY 1)
SELECT c.course_id, CAST(coalesce(per.n, 0) AS BIGINT) AS enrolled_students, CAST(coalesce(per.k, 0) AS BIGINT) AS converted_students,
       (CASE WHEN CAST(coalesce(per.n, 0) AS HUGEINT) = 0 THEN NULL ELSE CAST((CASE WHEN ((CAST(per.k AS HUGEINT) * 1000) < 0) <> (CAST(coalesce(per.n, 0) AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs((CAST(per.k AS HUGEINT) * 1000)) + abs(CAST(coalesce(per.n, 0) AS HUGEINT))) // (2 * abs(CAST(coalesce(per.n, 0) AS HUGEINT)))) AS DOUBLE) / 10 END) AS conversion_pct
FROM course c LEFT JOIN per ON per.course_id = c.course_id ORDER BY 1
