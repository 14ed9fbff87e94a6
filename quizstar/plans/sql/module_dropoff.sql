WITH r AS (SELECT m.course_id, m.sequence, count(DISTINCT qa.student_id) AS n
           FROM quiz_attempt qa JOIN quiz q ON q.quiz_id = qa.quiz_id JOIN course_module m ON m.module_id = q.module_id
           WHERE m.sequence IS NOT NULL AND m.course_id IN (SELECT course_id FROM course) GROUP BY 1, 2)
SELECT course_id, CAST(sequence AS INTEGER) AS sequence, CAST(n AS BIGINT) AS students,
       (CASE WHEN CAST(first_value(n) OVER (PARTITION BY course_id ORDER BY sequence) AS HUGEINT) = 0 THEN NULL ELSE CAST((CASE WHEN ((CAST(n AS HUGEINT) * 1000) < 0) <> (CAST(first_value(n) OVER (PARTITION BY course_id ORDER BY sequence) AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs((CAST(n AS HUGEINT) * 1000)) + abs(CAST(first_value(n) OVER (PARTITION BY course_id ORDER BY sequence) AS HUGEINT))) // (2 * abs(CAST(first_value(n) OVER (PARTITION BY course_id ORDER BY sequence) AS HUGEINT)))) AS DOUBLE) / 10 END) AS pct_of_first
FROM r ORDER BY 1, 2
