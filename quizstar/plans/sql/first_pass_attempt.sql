WITH u AS (SELECT DISTINCT ON (attempt_id) * FROM quiz_attempt WHERE attempt_date IS NOT NULL),
g AS (SELECT student_id, quiz_id, min(attempt_date) AS first_attempt_at, min(attempt_date) FILTER (WHERE score >= 60) AS first_pass_at FROM u GROUP BY 1, 2)
SELECT g.student_id, g.quiz_id, g.first_attempt_at, g.first_pass_at,
       CASE WHEN g.first_pass_at IS NULL THEN NULL ELSE CAST((SELECT count(*) FROM u WHERE u.student_id = g.student_id AND u.quiz_id = g.quiz_id AND u.attempt_date <= g.first_pass_at) AS BIGINT) END AS attempts_to_pass,
       CAST(date_diff('day', CAST(g.first_attempt_at AS DATE), CAST(g.first_pass_at AS DATE)) AS INTEGER) AS days_to_pass
FROM g ORDER BY 1, 2
