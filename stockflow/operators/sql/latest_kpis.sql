-- Stock KPIs over the latest position of every store and product.
WITH pos AS (SELECT * FROM stock_obs WHERE store_id IS NOT NULL AND product_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY store_id, product_id ORDER BY date DESC NULLS LAST, row_id DESC) = 1)
SELECT count(DISTINCT store_id)::BIGINT AS total_stores,
       count(DISTINCT product_id)::BIGINT AS total_products,
       coalesce(sum(inventory_level), 0)::BIGINT AS total_inventory,
       count(*) FILTER (WHERE inventory_level < 100)::BIGINT AS low_stock,
       count(*) FILTER (WHERE inventory_level = 0)::BIGINT AS out_of_stock,
       coalesce(sum(units_sold * price), 0)::DOUBLE AS total_revenue
FROM pos
