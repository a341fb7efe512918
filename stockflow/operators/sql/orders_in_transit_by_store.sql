-- Shipments under way for the hub store.
SELECT * FROM orders_in_transit WHERE store_id = 'S0001'
