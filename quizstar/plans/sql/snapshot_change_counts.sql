WITH r AS (SELECT DISTINCT * FROM course_snapshot),
d AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS i FROM (SELECT DISTINCT snapshot_date FROM r)),
x AS (SELECT d.i, r.* FROM r JOIN d USING (snapshot_date))
SELECT d.snapshot_date,
  (SELECT count(*) FROM x WHERE x.i = d.i) AS courses,
  (SELECT count(*) FROM x WHERE x.i = d.i AND NOT EXISTS (SELECT 1 FROM x y WHERE y.course_id = x.course_id AND y.i < d.i)) AS new_courses,
  (SELECT count(*) FROM x WHERE x.i = d.i AND NOT EXISTS (SELECT 1 FROM x y WHERE y.course_id = x.course_id AND y.i = d.i - 1)
      AND EXISTS (SELECT 1 FROM x y WHERE y.course_id = x.course_id AND y.i < d.i - 1)) AS returned_courses,
  (SELECT count(*) FROM x JOIN x y ON y.course_id = x.course_id AND y.i = d.i - 1 WHERE x.i = d.i
      AND (x.title IS DISTINCT FROM y.title OR x.category_id IS DISTINCT FROM y.category_id
           OR x.instructor_id IS DISTINCT FROM y.instructor_id OR x.price IS DISTINCT FROM y.price)) AS changed_courses,
  (SELECT count(*) FROM x WHERE x.i = d.i - 1 AND NOT EXISTS (SELECT 1 FROM x y WHERE y.course_id = x.course_id AND y.i = d.i)) AS missing_courses
FROM d WHERE d.i > 1 ORDER BY 1
