WITH u AS (SELECT DISTINCT ON (attempt_id) * FROM quiz_attempt),
per AS (SELECT quiz_id, count(*) AS n FROM u GROUP BY 1),
tot AS (SELECT count(*) AS t FROM u)
SELECT per.quiz_id, q.title, CAST(per.n AS BIGINT) AS attempts, (CASE WHEN CAST(tot.t AS HUGEINT) = 0 THEN NULL ELSE CAST((CASE WHEN ((CAST(per.n AS HUGEINT) * 10000) < 0) <> (CAST(tot.t AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs((CAST(per.n AS HUGEINT) * 10000)) + abs(CAST(tot.t AS HUGEINT))) // (2 * abs(CAST(tot.t AS HUGEINT)))) AS DOUBLE) / 100 END) AS share_pct
FROM per JOIN quiz q ON q.quiz_id = per.quiz_id, tot
ORDER BY per.n DESC, per.quiz_id LIMIT 20
