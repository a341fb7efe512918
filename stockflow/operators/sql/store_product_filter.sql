-- Rows of the hub store, any product.
SELECT * FROM stock_obs WHERE store_id = 'S0001'
