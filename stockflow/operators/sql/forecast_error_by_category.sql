-- Mean absolute error and bias of the given forecast per category.
SELECT category, count(*)::BIGINT AS rows,
       avg(abs(demand_forecast - units_sold))::DOUBLE AS mae, avg(demand_forecast - units_sold)::DOUBLE AS bias
FROM stock_obs
WHERE category IS NOT NULL AND units_sold IS NOT NULL AND demand_forecast IS NOT NULL
GROUP BY category
