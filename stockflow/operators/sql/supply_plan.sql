-- Needs and spare units of a product meet in the order of their size; each store's part follows from its place.
WITH pos AS (SELECT store_id, product_id, inventory_level FROM stock_obs WHERE store_id IS NOT NULL AND product_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY store_id, product_id ORDER BY date DESC NULLS LAST, row_id DESC) = 1),
daily AS (SELECT store_id, product_id, date, arg_max(units_sold, row_id) AS units FROM stock_obs
  WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND date IS NOT NULL AND units_sold IS NOT NULL GROUP BY ALL),
points AS (SELECT store_id, product_id, round(avg(units) * 7 + 1.65 * stddev_samp(units) * sqrt(7))::BIGINT AS point FROM daily GROUP BY ALL),
coming AS (SELECT store_id, product_id, coalesce(sum(quantity), 0)::BIGINT AS quantity FROM orders_in_transit GROUP BY ALL),
level AS (SELECT pos.*, coalesce(point, 100) AS target, greatest(0, coalesce(point, 100) - inventory_level - coalesce(quantity, 0)) AS need
  FROM pos LEFT JOIN points USING (store_id, product_id) LEFT JOIN coming USING (store_id, product_id) WHERE inventory_level IS NOT NULL),
spare AS (SELECT *, CASE WHEN need = 0 THEN greatest(0, inventory_level - target) ELSE 0 END AS spare FROM level),
placed AS (SELECT *, sum(need) OVER (PARTITION BY product_id ORDER BY need DESC, store_id) - need AS needed_before, sum(need) OVER (PARTITION BY product_id) AS needed,
  sum(spare) OVER (PARTITION BY product_id ORDER BY spare DESC, store_id) - spare AS given_before, sum(spare) OVER (PARTITION BY product_id) AS given FROM spare),
moved AS (SELECT *, greatest(0, least(need, given - needed_before))::BIGINT AS received, greatest(0, least(spare, needed - given_before))::BIGINT AS sent FROM placed),
vendors AS (SELECT store_id, product_id, vendor FROM order_history QUALIFY row_number() OVER (PARTITION BY store_id, product_id ORDER BY logged_at DESC, request_id DESC) = 1)
SELECT store_id, product_id, target, need, received, sent, need - received AS order_quantity, vendor
FROM moved LEFT JOIN vendors USING (store_id, product_id) WHERE need > 0 OR sent > 0
