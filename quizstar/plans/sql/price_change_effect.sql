-- Reads the history warehouse CTEs of history_warehouse.sql.
, v AS (SELECT course_id, course_key, effective_date, price,
               lag(price) OVER (PARTITION BY course_id ORDER BY effective_date, course_key) AS old_price,
               lag(course_key) OVER (PARTITION BY course_id ORDER BY effective_date, course_key) AS prev_key FROM dim_course),
ch AS (SELECT course_id, effective_date AS change_date, old_price, price AS new_price FROM v
       WHERE prev_key IS NOT NULL AND price <> old_price),
ff AS (SELECT dc.course_id, CAST(strptime(CAST(f.date_key AS VARCHAR), '%Y%m%d') AS DATE) AS d, f.pass_flag
       FROM fact_quiz_attempt f JOIN dim_course dc ON dc.course_key = f.course_key),
w AS (SELECT ch.course_id, ch.change_date, ch.old_price, ch.new_price,
             count(*) FILTER (WHERE ff.d >= ch.change_date - 90 AND ff.d < ch.change_date) AS nb,
             sum(ff.pass_flag) FILTER (WHERE ff.d >= ch.change_date - 90 AND ff.d < ch.change_date) AS pb,
             count(*) FILTER (WHERE ff.d >= ch.change_date AND ff.d <= ch.change_date + 89) AS na,
             sum(ff.pass_flag) FILTER (WHERE ff.d >= ch.change_date AND ff.d <= ch.change_date + 89) AS pa
      FROM ch LEFT JOIN ff ON ff.course_id = ch.course_id GROUP BY 1, 2, 3, 4)
SELECT course_id, change_date, old_price, new_price, CAST(nb AS BIGINT) AS attempts_before, CAST(na AS BIGINT) AS attempts_after,
       (CASE WHEN CAST(nb AS HUGEINT) = 0 THEN NULL ELSE CAST((CASE WHEN ((CAST(pb AS HUGEINT) * 1000) < 0) <> (CAST(nb AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs((CAST(pb AS HUGEINT) * 1000)) + abs(CAST(nb AS HUGEINT))) // (2 * abs(CAST(nb AS HUGEINT)))) AS DOUBLE) / 10 END) AS pass_rate_before, (CASE WHEN CAST(na AS HUGEINT) = 0 THEN NULL ELSE CAST((CASE WHEN ((CAST(pa AS HUGEINT) * 1000) < 0) <> (CAST(na AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs((CAST(pa AS HUGEINT) * 1000)) + abs(CAST(na AS HUGEINT))) // (2 * abs(CAST(na AS HUGEINT)))) AS DOUBLE) / 10 END) AS pass_rate_after
FROM w ORDER BY 1, 2
