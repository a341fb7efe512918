-- Accepted requests with the first stock row's category, level and price.
WITH d AS (SELECT DISTINCT * FROM order_requests),
v AS (SELECT *, count(*) OVER (PARTITION BY request_id) AS n FROM d),
f AS (
  SELECT store_id, product_id, category, inventory_level, price FROM stock_obs
  WHERE store_id IS NOT NULL AND product_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY store_id, product_id ORDER BY row_id) = 1),
c AS (
  SELECT v.*, f.category, f.inventory_level AS current_inventory, f.price AS unit_price,
         CASE WHEN n > 1 THEN 'conflicting_duplicate'
              WHEN v.store_id IS NULL OR v.product_id IS NULL THEN 'missing_key'
              WHEN f.store_id IS NULL THEN 'unknown_pair'
              WHEN quantity IS NULL OR quantity < 1 THEN 'bad_quantity'
              WHEN vendor IS NULL OR vendor NOT IN ('Vendor A', 'Vendor B', 'Vendor C', 'Preferred Supplier', 'Local Supplier') THEN 'bad_vendor'
              WHEN delivery_date < requested_on THEN 'past_delivery' END AS reason
  FROM v LEFT JOIN f ON v.store_id = f.store_id AND v.product_id = f.product_id)
SELECT request_id, requested_on, store_id, product_id, category, quantity, vendor,
       coalesce(delivery_date, requested_on + 7) AS delivery_date, special_instructions, current_inventory, unit_price
FROM c WHERE reason IS NULL
