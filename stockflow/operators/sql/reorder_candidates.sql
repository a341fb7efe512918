-- Latest positions under the reorder point with nothing in transit.
WITH pos AS (SELECT * FROM stock_obs WHERE store_id IS NOT NULL AND product_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY store_id, product_id ORDER BY date DESC NULLS LAST, row_id DESC) = 1)
SELECT store_id, product_id, inventory_level, demand_forecast FROM pos
WHERE inventory_level < 100
  AND NOT EXISTS (SELECT 1 FROM orders_in_transit t WHERE t.store_id = pos.store_id AND t.product_id = pos.product_id)
