-- Count, mean, sample std, min, exact interpolated quartiles and max per measure column.
WITH v AS (SELECT 'inventory_level' AS "column", CAST(inventory_level AS DOUBLE) AS value FROM stock_obs
  UNION ALL SELECT 'units_sold', CAST(units_sold AS DOUBLE) FROM stock_obs
  UNION ALL SELECT 'units_ordered', CAST(units_ordered AS DOUBLE) FROM stock_obs
  UNION ALL SELECT 'demand_forecast', CAST(demand_forecast AS DOUBLE) FROM stock_obs
  UNION ALL SELECT 'price', CAST(price AS DOUBLE) FROM stock_obs
  UNION ALL SELECT 'discount', CAST(discount AS DOUBLE) FROM stock_obs
  UNION ALL SELECT 'competitor_pricing', CAST(competitor_pricing AS DOUBLE) FROM stock_obs)
SELECT "column", count(value)::BIGINT AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
       max(value) AS max
FROM v GROUP BY "column"
