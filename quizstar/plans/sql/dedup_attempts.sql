SELECT DISTINCT * FROM quiz_attempt ORDER BY attempt_id
