SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date,
       CAST(day(d) AS INTEGER) AS day, CAST(month(d) AS INTEGER) AS month,
       CAST(quarter(d) AS INTEGER) AS quarter, CAST(year(d) AS INTEGER) AS year
FROM (SELECT min(CAST(attempt_date AS DATE)) AS lo, max(CAST(attempt_date AS DATE)) AS hi FROM quiz_attempt) b,
     generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS g(d)
WHERE b.lo IS NOT NULL ORDER BY 1
