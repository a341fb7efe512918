-- The whole latest row per store and product (latest date, then higher row_id).
SELECT * FROM stock_obs WHERE store_id IS NOT NULL AND product_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY store_id, product_id ORDER BY date DESC NULLS LAST, row_id DESC) = 1
