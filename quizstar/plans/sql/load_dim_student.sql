SELECT student_id AS student_key, student_id, name, strftime(signup_date, '%Y-%m') AS signup_cohort FROM student ORDER BY 1
