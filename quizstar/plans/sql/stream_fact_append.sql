-- Reads the history warehouse CTEs of history_warehouse.sql.
SELECT student_key, course_key, instructor_key, quiz_key, date_key, score, max_score, time_spent_seconds,
       attempt_number, pass_flag
FROM fact_quiz_attempt
