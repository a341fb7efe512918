-- Orders, units and value per vendor and UTC month of logging.
WITH h AS (SELECT DISTINCT * FROM order_history)
SELECT vendor, strftime(timezone('UTC', logged_at), '%Y-%m') AS month, count(*)::BIGINT AS orders,
       coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(quantity * unit_price), 0)::DOUBLE AS order_value
FROM h GROUP BY ALL
