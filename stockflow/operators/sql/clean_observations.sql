-- One category per product, one region per store, each observation once.
WITH k AS (SELECT *, nullif(trim(category, e' \t\n\r\f\x0b'), '') AS c, nullif(trim(region, e' \t\n\r\f\x0b'), '') AS r
  FROM stock_obs WHERE date IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL),
pc AS (SELECT product_id, lower(c) AS meant FROM k WHERE c IS NOT NULL GROUP BY product_id, lower(c) QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, lower(c)) = 1),
cs AS (SELECT lower(c) AS meant, c AS spelling FROM k WHERE c IS NOT NULL GROUP BY lower(c), c QUALIFY row_number() OVER (PARTITION BY lower(c) ORDER BY count(*) DESC, c) = 1),
sr AS (SELECT store_id, lower(r) AS meant FROM k WHERE r IS NOT NULL GROUP BY store_id, lower(r) QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY count(*) DESC, lower(r)) = 1),
rs AS (SELECT lower(r) AS meant, r AS spelling FROM k WHERE r IS NOT NULL GROUP BY lower(r), r QUALIFY row_number() OVER (PARTITION BY lower(r) ORDER BY count(*) DESC, r) = 1),
n AS (SELECT k.* EXCLUDE (c, r) REPLACE (cs.spelling AS category, rs.spelling AS region)
  FROM k LEFT JOIN pc ON pc.product_id = k.product_id LEFT JOIN cs ON cs.meant = pc.meant LEFT JOIN sr ON sr.store_id = k.store_id LEFT JOIN rs ON rs.meant = sr.meant)
SELECT min(row_id) AS row_id, date, store_id, product_id, category, region, inventory_level, units_sold, units_ordered, demand_forecast, price, discount,
  weather_condition, holiday_promotion, competitor_pricing, seasonality FROM n GROUP BY ALL
