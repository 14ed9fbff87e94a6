-- Reads the history warehouse CTEs of history_warehouse.sql.
, v AS (SELECT student_key, quiz_key, attempt_number, CAST(sum(score) AS DECIMAL(38,0)) / count(*) AS val
        FROM fact_quiz_attempt GROUP BY 1, 2, 3),
p AS (SELECT b.attempt_number, b.val - a.val AS gain FROM v b JOIN v a
      ON a.student_key = b.student_key AND a.quiz_key = b.quiz_key AND a.attempt_number = b.attempt_number - 1
      WHERE b.attempt_number >= 2)
SELECT CAST(attempt_number AS INTEGER) AS attempt_number, CAST(count(*) AS BIGINT) AS pairs,
       round(sum(gain) / count(*), 1) AS avg_gain, (CASE WHEN CAST(count(*) AS HUGEINT) = 0 THEN NULL ELSE CAST((CASE WHEN ((CAST(count(*) FILTER (WHERE gain > 0) AS HUGEINT) * 1000) < 0) <> (CAST(count(*) AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs((CAST(count(*) FILTER (WHERE gain > 0) AS HUGEINT) * 1000)) + abs(CAST(count(*) AS HUGEINT))) // (2 * abs(CAST(count(*) AS HUGEINT)))) AS DOUBLE) / 10 END) AS improved_pct
FROM p GROUP BY 1 ORDER BY 1
