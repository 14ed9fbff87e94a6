WITH u AS (SELECT DISTINCT ON (attempt_id) * FROM quiz_attempt)
SELECT student_id, quiz_id, CAST(count(*) AS BIGINT) AS attempts, min(attempt_number) AS min_number, max(attempt_number) AS max_number,
       CAST(count(DISTINCT attempt_number) AS BIGINT) AS distinct_numbers
FROM u GROUP BY 1, 2
HAVING NOT (min(attempt_number) = 1 AND max(attempt_number) = count(*) AND count(DISTINCT attempt_number) = count(*))
ORDER BY 1, 2
