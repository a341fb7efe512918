-- Order proposals for latest positions under 20 units.
WITH pos AS (SELECT * FROM stock_obs WHERE store_id IS NOT NULL AND product_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY store_id, product_id ORDER BY date DESC NULLS LAST, row_id DESC) = 1)
SELECT store_id, product_id, inventory_level, demand_forecast,
       CASE WHEN demand_forecast IS NOT NULL
            THEN greatest(0, CAST(ceil(demand_forecast - inventory_level + 20) AS BIGINT)) END AS order_quantity
FROM pos WHERE inventory_level < 20
