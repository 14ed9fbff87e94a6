-- Reads the history warehouse CTEs of history_warehouse.sql.
SELECT * FROM fact_quiz_attempt ORDER BY attempt_key LIMIT 5
