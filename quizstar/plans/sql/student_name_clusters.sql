WITH n AS (
    SELECT student_id, name, lower(regexp_replace(trim(nfc_normalize(name), ' \t\n\r\f\v'), '\s+', ' ', 'g')) AS norm_name
    FROM student WHERE name IS NOT NULL
)
SELECT norm_name, CAST(count(DISTINCT student_id) AS BIGINT) AS students, CAST(count(DISTINCT name) AS BIGINT) AS spellings
FROM n GROUP BY norm_name HAVING count(DISTINCT student_id) >= 2 ORDER BY norm_name
