-- Stock and forecast per day of the 31-day window ending on the latest date.
SELECT date, coalesce(sum(inventory_level), 0)::BIGINT AS total_inventory,
       coalesce(sum(demand_forecast), 0)::DECIMAL(38,6) AS total_forecast,
       100::BIGINT AS reorder_point, 45::BIGINT AS safety_stock
FROM stock_obs
WHERE date BETWEEN (SELECT max(date) FROM stock_obs) - 30 AND (SELECT max(date) FROM stock_obs)
GROUP BY date
