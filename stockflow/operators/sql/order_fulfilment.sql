-- Ordered, shipped and open quantity per logged order.
WITH o AS (SELECT request_id, max(quantity) AS ordered_quantity FROM order_history GROUP BY request_id),
s AS (SELECT request_id, sum(quantity) AS q, count(*) AS n FROM orders_in_transit GROUP BY request_id)
SELECT o.request_id, ordered_quantity, coalesce(s.q, 0)::BIGINT AS shipped_quantity, coalesce(s.n, 0)::BIGINT AS shipments,
       greatest(0, ordered_quantity - coalesce(s.q, 0))::BIGINT AS open_quantity
FROM o LEFT JOIN s ON o.request_id = s.request_id
