-- Days observed, days out of stock and their ratio per store and product.
WITH d AS (
  SELECT store_id, product_id, date, max(CASE WHEN inventory_level = 0 THEN 1 ELSE 0 END) AS out
  FROM stock_obs WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND date IS NOT NULL
  GROUP BY ALL)
SELECT store_id, product_id, count(*)::BIGINT AS days_observed, sum(out)::BIGINT AS stockout_days,
       sum(out) / count(*) AS stockout_rate
FROM d GROUP BY ALL
