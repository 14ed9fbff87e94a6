SELECT q.quiz_id AS quiz_key, q.quiz_id, q.title AS quiz_title, m.sequence AS module_number, q.max_score
FROM quiz q JOIN course_module m ON m.module_id = q.module_id ORDER BY 1
