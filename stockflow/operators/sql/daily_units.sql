-- Units sold and ordered per day of the window, with the mean daily units sold.
WITH d AS (
  SELECT date, coalesce(sum(units_sold), 0)::BIGINT AS units_sold, coalesce(sum(units_ordered), 0)::BIGINT AS units_ordered
  FROM stock_obs
  WHERE date BETWEEN (SELECT max(date) FROM stock_obs) - 30 AND (SELECT max(date) FROM stock_obs)
  GROUP BY date)
SELECT date, units_sold, units_ordered, avg(units_sold) OVER () AS mean_daily_sold FROM d
