WITH s AS (SELECT student_id, strftime(signup_date, '%Y-%m') AS cohort, year(signup_date) * 12 + month(signup_date) AS sm FROM student),
sizes AS (SELECT cohort, count(*) AS size FROM s GROUP BY 1),
act AS (SELECT DISTINCT s.cohort, s.student_id, CAST(year(qa.attempt_date) * 12 + month(qa.attempt_date) - s.sm AS INTEGER) AS k
        FROM quiz_attempt qa JOIN s ON s.student_id = qa.student_id WHERE qa.attempt_date IS NOT NULL)
SELECT act.cohort AS signup_cohort, act.k AS months_since_signup, CAST(sizes.size AS BIGINT) AS cohort_size,
       CAST(count(*) AS BIGINT) AS active_students, (CASE WHEN CAST(sizes.size AS HUGEINT) = 0 THEN NULL ELSE CAST((CASE WHEN ((CAST(count(*) AS HUGEINT) * 10000) < 0) <> (CAST(sizes.size AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs((CAST(count(*) AS HUGEINT) * 10000)) + abs(CAST(sizes.size AS HUGEINT))) // (2 * abs(CAST(sizes.size AS HUGEINT)))) AS DOUBLE) / 10000 END) AS active_share
FROM act JOIN sizes ON sizes.cohort = act.cohort WHERE act.k >= 0 GROUP BY act.cohort, act.k, sizes.size ORDER BY 1, 2
