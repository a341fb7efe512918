-- Latest positions with units in transit and the projected level.
WITH pos AS (SELECT * FROM stock_obs WHERE store_id IS NOT NULL AND product_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY store_id, product_id ORDER BY date DESC NULLS LAST, row_id DESC) = 1),
i AS (SELECT store_id, product_id, sum(quantity) AS q FROM orders_in_transit GROUP BY ALL)
SELECT pos.store_id, pos.product_id, inventory_level, coalesce(i.q, 0)::BIGINT AS inbound_quantity,
       inventory_level + coalesce(i.q, 0)::BIGINT AS projected_level
FROM pos LEFT JOIN i ON pos.store_id = i.store_id AND pos.product_id = i.product_id
