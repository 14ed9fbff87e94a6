SELECT attempt_id, CAST(count(*) AS BIGINT) AS copies FROM quiz_attempt GROUP BY 1 HAVING count(*) > 1 ORDER BY 1
