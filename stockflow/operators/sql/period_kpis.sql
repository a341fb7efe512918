-- Revenue, units, mean revenue per period with rows, and mean price at four grains.
WITH t AS (
  SELECT coalesce(sum(units_sold * price), 0)::DOUBLE AS rev, coalesce(sum(units_sold), 0)::BIGINT AS units,
         avg(price)::DOUBLE AS avg_price,
         count(DISTINCT date) AS nd, count(DISTINCT date_trunc('week', date)) AS nw,
         count(DISTINCT date_trunc('month', date)) AS nm, count(DISTINCT year(date)) AS ny
  FROM stock_obs WHERE date IS NOT NULL)
SELECT 'day' AS grain, rev AS total_revenue, units AS total_units, rev / nd AS avg_period_revenue, avg_price FROM t
UNION ALL SELECT 'week', rev, units, rev / nw, avg_price FROM t
UNION ALL SELECT 'month', rev, units, rev / nm, avg_price FROM t
UNION ALL SELECT 'year', rev, units, rev / ny, avg_price FROM t
