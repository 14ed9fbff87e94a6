WITH u AS (SELECT DISTINCT ON (attempt_id) * FROM quiz_attempt WHERE attempt_date IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(attempt_date) OVER w IS NULL
                      OR attempt_date - lag(attempt_date) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS brk
      FROM u WINDOW w AS (PARTITION BY student_id ORDER BY attempt_date, attempt_id)),
s AS (SELECT *, sum(brk) OVER (PARTITION BY student_id ORDER BY attempt_date, attempt_id) AS sid FROM g)
SELECT student_id, min(attempt_date) AS session_start, max(attempt_date) AS session_end,
       CAST(count(*) AS BIGINT) AS attempts, CAST(count(DISTINCT quiz_id) AS BIGINT) AS quizzes
FROM s GROUP BY student_id, sid ORDER BY 1, 2
