WITH u AS (SELECT DISTINCT ON (attempt_id) * FROM quiz_attempt),
c AS (SELECT CASE WHEN u.attempt_date IS NULL THEN 'null_date'
                  WHEN CAST(u.attempt_date AS DATE) < DATE '2000-01-01' THEN 'before_initial_date'
                  WHEN CAST(u.attempt_date AS DATE) < s.signup_date THEN 'before_signup'
                  WHEN s.student_id IS NULL THEN 'unknown_student' ELSE 'ok' END AS anomaly
      FROM u LEFT JOIN student s ON s.student_id = u.student_id)
SELECT l.anomaly, CAST(count(c.anomaly) AS BIGINT) AS attempts
FROM (VALUES ('null_date', 1), ('before_initial_date', 2), ('before_signup', 3), ('unknown_student', 4), ('ok', 5)) l(anomaly, pos)
LEFT JOIN c ON c.anomaly = l.anomaly GROUP BY l.anomaly, l.pos ORDER BY l.pos
