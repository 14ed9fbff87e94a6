SELECT CAST(row_number() OVER (ORDER BY c.course_id) AS BIGINT) AS course_key, c.course_id, c.title, cat.category_name AS category,
       c.price, DATE '2000-01-01' AS effective_date, CAST(NULL AS DATE) AS end_date, true AS is_current
FROM course c JOIN category cat ON cat.category_id = c.category_id ORDER BY 1
