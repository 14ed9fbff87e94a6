SELECT instructor_id AS instructor_key, instructor_id, name FROM instructor ORDER BY 1
