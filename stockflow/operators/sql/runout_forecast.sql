-- Every day is tried until the stock no longer suffices.
WITH last AS (SELECT max(date) AS day FROM stock_obs),
pos AS (SELECT store_id, product_id, inventory_level FROM stock_obs WHERE store_id IS NOT NULL AND product_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY store_id, product_id ORDER BY date DESC NULLS LAST, row_id DESC) = 1),
daily AS (SELECT store_id, product_id, date, arg_max(units_sold, row_id) AS units FROM stock_obs
  WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND date IS NOT NULL AND units_sold IS NOT NULL GROUP BY ALL),
demand AS (SELECT store_id, product_id, sum(units)::BIGINT AS units, count(*) AS days FROM daily GROUP BY ALL HAVING sum(units) > 0),
coming AS (SELECT store_id, product_id, delivery_date - (SELECT day FROM last) AS k, coalesce(quantity, 0) AS quantity
  FROM orders_in_transit WHERE delivery_date > (SELECT day FROM last)),
base AS (SELECT pos.store_id, pos.product_id, inventory_level, units, days,
    coalesce((SELECT sum(greatest(quantity, 0)) FROM coming c WHERE c.store_id = pos.store_id AND c.product_id = pos.product_id), 0)::BIGINT AS most
  FROM pos JOIN demand ON demand.store_id = pos.store_id AND demand.product_id = pos.product_id WHERE inventory_level IS NOT NULL),
tried AS (SELECT *, unnest(generate_series(1, greatest(0, (inventory_level + most) * days // units) + 1)) AS k FROM base),
arrived AS (SELECT t.store_id, t.product_id, t.k, coalesce(sum(c.quantity), 0)::BIGINT AS units_in
  FROM tried t LEFT JOIN coming c ON c.store_id = t.store_id AND c.product_id = t.product_id AND c.k <= t.k GROUP BY ALL)
SELECT t.store_id, t.product_id, inventory_level, units / days AS mean_units, units_in AS arriving_units, t.k - 1 AS days_left
FROM tried t JOIN arrived a ON a.store_id = t.store_id AND a.product_id = t.product_id AND a.k = t.k
WHERE (inventory_level + units_in) * days < t.k * units
QUALIFY row_number() OVER (PARTITION BY t.store_id, t.product_id ORDER BY t.k) = 1
