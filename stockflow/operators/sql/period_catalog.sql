-- Weeks, months and years holding data, with their picker labels.
WITH d AS (SELECT DISTINCT date FROM stock_obs WHERE date IS NOT NULL)
SELECT DISTINCT 'week' AS grain, CAST(date_trunc('week', date) AS DATE) AS period_start,
       'W ' || strftime(CAST(date_trunc('week', date) AS DATE) + 6, '%Y-%m-%d') AS label FROM d
UNION ALL
SELECT DISTINCT 'month', CAST(date_trunc('month', date) AS DATE), strftime(date, '%B %Y') FROM d
UNION ALL
SELECT DISTINCT 'year', CAST(date_trunc('year', date) AS DATE), strftime(date, '%Y') FROM d
